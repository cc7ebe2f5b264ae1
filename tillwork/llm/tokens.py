"""Tokenization with a ``tokenizers`` vocabulary, caching token ids to avoid re-encoding repeated words."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tillwork.llm.arrays import (
    to_binary_array,
    flatten_strings,
    is_whitespace,
    lengths_to_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# Cache the first words seen, which tend to be the most frequent, up to this many bytes of text.
_MAX_CACHE_BYTES = 2**23
_WORDS_PER_TEXT = 128
_BYTES_PER_CALL = 2**13
# Synthetic text that covers every kind of word boundary.
_PROBE_TEXT = "It's 42.5%, Ünïcödé café  words.\nNext line; (a) b,c... d!? e:\t\r\n\n f 1 23 -- the quixotic end. "


class Encoder:
    """Encode texts to the same ids as the underlying tokenizer, without special tokens, padding or truncation.

    Most tokenizers never merge across whitespace, or between a letter and trailing punctuation. For those, texts are
    split at these boundaries and words are looked up in a cache, which is several times faster. For uncased tokenizers,
    capitalised words share the lowercase cache entry. Each optimisation is enabled only if it leaves the ids of a probe
    text unchanged.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core, so extra threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        # Words containing only a-z can skip normalisation, which is slower than the tokenization itself.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._ends_word = _build_word_end_mask(self._tokenizer)
        self._known = self._known_ids = pa.array([], pa.large_binary())
        expected_ids = self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        for optimisations in ((True, True), (True, False), (False, False)):
            self._cuts_words, self._folds_starts = optimisations
            if self(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids:
                break

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offsets into it."""
        if not self._cuts_words:
            return _encode(self._tokenizer, texts)
        data, offsets = flatten_strings(texts)
        data = _normalise_word_starts(data) if self._folds_starts else data
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, word_offsets = flatten_strings(
            self._look_up(to_binary_array(data, boundaries))
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[boundaries.searchsorted(offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, encoding cache misses and updating the cache."""
        num_cached = len(self._known)
        indexed = pa.concat_arrays([self._known, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [
                self._known_ids,
                self._encode_words(
                    indexed.dictionary[num_cached:].cast(pa.large_string())
                ),
            ]
        )
        cache_size = (
            flatten_strings(indexed.dictionary)[1].searchsorted(_MAX_CACHE_BYTES) - 1
        )
        self._known, self._known_ids = indexed.dictionary[:cache_size], ids[:cache_size]
        return ids.take(indexed.indices[num_cached:])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        stripped = pc.if_else(
            pc.starts_with(words, " "), pc.utf8_slice_codeunits(words, 1), ""
        )
        kinds = np.asarray(pc.utf8_is_alpha(stripped), int) + np.asarray(
            pc.match_substring_regex(stripped, "^[a-z]+$")
        )
        parts = [
            _encode(self._tokenizer, words.filter(kinds == 0)),
            self._encode_together(self._tokenizer, words.filter(kinds == 1)),
            self._encode_together(self._bare, words.filter(kinds == 2)),
        ]
        by_kind = pa.concat_arrays(
            [
                to_binary_array(ids, offsets * TOKEN_ID_DTYPE.itemsize)
                for ids, offsets in parts
            ]
        )
        return by_kind.take(kinds.argsort(kind="stable").argsort())

    def _encode_together(
        self, tokenizer: Tokenizer, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words, concatenating them to reduce overhead if the vocabulary marks word endings."""
        if self._ends_word.any():
            data, offsets = flatten_strings(words)
            ids, _ = _encode(
                tokenizer,
                to_binary_array(
                    data, np.append(offsets[:-1:_WORDS_PER_TEXT], len(data))
                ),
            )
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return ids, np.append(0, word_ends + 1)
        return _encode(self._tokenizer, words)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    split_indices = (
        np.flatnonzero(np.diff(flatten_strings(texts)[1][:-1] // _BYTES_PER_CALL)) + 1
    )
    ids = [
        encoding.ids
        for batch in np.split(
            texts.cast(pa.large_string()).to_numpy(zero_copy_only=False), split_indices
        )
        for encoding in tokenizer.encode_batch_fast(
            batch.tolist(), add_special_tokens=False
        )
    ]
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), lengths_to_offsets(
        list(map(len, ids))
    )


def _build_word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of word-final ids; empty if there is no end-of-word suffix or added tokens could split words."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not suffix or any(token.content.strip()[:1].isalpha() for token in added_tokens):
        return np.zeros(0, bool)
    vocabulary = tokenizer.get_vocab()
    return (
        np.bincount(
            list(vocabulary.values()), [token.endswith(suffix) for token in vocabulary]
        )
        > 0
    )


def _normalise_word_starts(data: np.ndarray) -> np.ndarray:
    """Replace line feeds with spaces in UTF-8 text and lowercase capitals between a space and a lowercase letter."""
    data = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
    previous = data[:-2]
    first = data[1:-1]
    second = data[2:]
    first[
        (previous == ord(" ")) & (first - ord("A") < 26) & (second - ord("a") < 26)
    ] += ord("a") - ord("A")
    return data


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark positions in UTF-8 text before whitespace, or between a lowercase letter and a comma or full stop.

    Whitespace is a boundary only after a visible ASCII character or a two-byte character from U+00C0 onwards, since
    other characters may themselves be whitespace.
    """
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    after_visible = ((prev > 32) & (prev < 127)) | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    mask = np.zeros(len(data) + 1, bool)
    mask[2:-1] = (after_visible & is_whitespace(current)) | (
        after_letter & ((current == ord(",")) | (current == ord(".")))
    )
    return mask
