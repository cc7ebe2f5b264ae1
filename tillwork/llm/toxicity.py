"""Toxicity scoring with a bidirectional GRU over sliding windows of text.

Each word is represented by its word embedding concatenated with its max-pooled character n-gram embeddings, which
handles out-of-vocabulary spellings. A document's score is the maximum over its windows, so a single insult in a long
text is not diluted.

Labels are per document, so training uses multiple-instance learning: it alternates between selecting each document's
highest-scoring window under the current weights and fitting those windows to the labels.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tillwork.llm import arrays
from tillwork.llm.corpus import sanitize_text, select_texts
from tillwork.llm.recurrent import GruForwardPass, init_weights
from tillwork.llm.training import (
    MAX_SAMPLE_BYTES,
    Adam,
    Model,
    sample_labelled_examples,
    probability,
    sigmoid,
)

WINDOW_WORDS = 32
STRIDE_WORDS = 24
MAX_SAMPLE_ROWS = 2000
THRESHOLD = 0.5

_NGRAM_BYTES = (5, 6)
_BUCKET_BITS = 18
_EMBEDDING_DIM = 4
_HIDDEN_UNITS = 12
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_SELECTION_ROUNDS = 3
_STEPS_PER_ROUND = 80
_LEARNING_RATE = 0.005
_EMBEDDING_LEARNING_RATE = 0.003
# Minimum number of occurrences in the sample for a feature to get an embedding.
_MIN_FEATURE_COUNT = 3
# G-statistic range over which a feature's weight ramps from 0 (chance association) to 1 (significant).
_SIGNIFICANCE_THRESHOLDS = (16.0, 40.0)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_SAMPLE_ROWS,
    max_bytes: int = MAX_SAMPLE_BYTES,
    seed: int = 0,
) -> Model:
    """Train the classifier on ``labels``, which has ``doc_id`` and ``label`` (1 for toxic, 0 for clean, or null).

    Training uses only the text of a sample of untruncated documents, limited to ``max_rows`` (half per label) and
    ``max_bytes``. If either class is missing, the returned model classifies nothing as toxic.
    """
    sample = sample_labelled_examples(
        select_texts(documents),
        labels,
        max_rows=max_rows,
        max_bytes=max_bytes,
        balanced=True,
    )
    return _fit(sample, np.random.default_rng(seed))


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates and null ids.

    Texts are never truncated. A null, empty or blank text is treated as a single empty word. Other columns are
    ignored, and empty input returns an empty result. No shuffle is required.
    """
    return documents.select("doc_id", _score(documents, model).alias("score"))


def drop_toxic(
    documents: DataFrame, model: Model, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, preserving all columns."""
    return documents.filter(_score(documents, model) < threshold)


def _score(documents: DataFrame, model: Model) -> Column:
    return probability(
        documents.sparkSession, model, _max_window_logits, text=sanitize_text("text")
    )


class _Windows:
    """Sliding word windows over a batch of texts, with hashed features for each distinct word."""

    def __init__(self, texts: pa.Array):
        words = arrays.split_words(texts)
        terms = pc.ascii_trim(
            pc.utf8_lower(words.spellings), string.punctuation
        ).dictionary_encode()
        self.spellings = terms.dictionary
        data, offsets = arrays.flatten_strings(
            pc.binary_join_element_wise("<", terms.dictionary.cast("string"), ">", "")
        )
        self.word_hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
        ngram_counts = np.maximum(1, np.diff(offsets) - min(_NGRAM_BYTES) + 1)
        self.gram_word, ngram_idx = arrays.ragged_indices(ngram_counts)
        self.first_grams = arrays.lengths_to_offsets(ngram_counts)[:-1]
        starts = offsets[self.gram_word] + ngram_idx
        lengths = np.minimum(
            offsets[self.gram_word + 1] - starts, np.array(_NGRAM_BYTES)[:, None]
        )
        self.gram_hashes = arrays.mix64(
            arrays.pack_span_prefixes(data, starts, lengths)
        )

        window_counts = 1 + np.maximum(
            0, -((WINDOW_WORDS - np.diff(words.offsets)) // STRIDE_WORDS)
        )
        self.text, window_idx = arrays.ragged_indices(window_counts)
        self.first_windows = arrays.lengths_to_offsets(window_counts)[:-1]
        positions = (
            words.offsets[self.text]
            + window_idx * STRIDE_WORDS
            + np.arange(WINDOW_WORDS)[:, None]
        )
        self.mask = positions < words.offsets[self.text + 1]
        self.codes = terms.indices.to_numpy()[words.codes][positions * self.mask]


class _Embedding:
    """Embedding layer that computes an input vector for each distinct word in a batch of windows."""

    def __init__(self, model: Model, windows: _Windows):
        self._table = model["embeddings"]
        self._windows = windows
        self._word_rows = _lookup_embedding_rows(model, windows.word_hashes)
        self._gram_rows = _lookup_embedding_rows(model, windows.gram_hashes)
        self._grams = self._table.take(self._gram_rows, 0).sum(0)
        self._strongest = np.maximum.reduceat(self._grams, windows.first_grams)
        self.vectors = np.hstack([self._table[self._word_rows], self._strongest])

    def descend(self, grad_inputs: np.ndarray, learning_rate: float) -> None:
        """Apply an SGD step to the embeddings that were used. Row 0 is reserved for unknown features and stays zero."""
        grad_vectors = np.zeros_like(self.vectors)
        np.add.at(grad_vectors, self._windows.codes, grad_inputs * learning_rate)
        grad_words, grad_pooled = np.hsplit(grad_vectors, 2)
        word_idx = self._windows.gram_word
        is_max = self._grams == self._strongest[word_idx]
        grad_ngrams = (
            is_max
            * (grad_pooled / np.add.reduceat(is_max, self._windows.first_grams))[
                word_idx
            ]
        )
        for rows, update in [
            (self._word_rows, grad_words),
            *((rows, grad_ngrams) for rows in self._gram_rows),
        ]:
            np.subtract.at(self._table, rows, update.astype(self._table.dtype))
        self._table[0] = 0


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)


def _lookup_embedding_rows(model: Model, hashes: np.ndarray) -> np.ndarray:
    """Return each feature's embedding row, or 0 on a hash mismatch so collisions never reuse a toxic embedding."""
    buckets = _hash_to_buckets(hashes)
    return buckets * (model["owners"][buckets] == hashes)


def _window_logits(model: Model, windows: _Windows) -> np.ndarray:
    vectors = _Embedding(model, windows).vectors
    split_indices = range(
        _INFERENCE_BATCH_SIZE, len(windows.text), _INFERENCE_BATCH_SIZE
    )
    batches = zip(
        np.hsplit(windows.codes, split_indices), np.hsplit(windows.mask, split_indices)
    )
    return np.concatenate(
        [
            GruForwardPass(model, vectors.take(codes, 0), mask).logits
            for codes, mask in batches
        ]
    )


def _max_window_logits(model: Model, examples: pa.RecordBatch) -> np.ndarray:
    windows = _Windows(examples["text"])
    return np.maximum.reduceat(_window_logits(model, windows), windows.first_windows)


def _select_top_windows(model: Model, sample: pa.Table) -> pa.Array:
    """Return the text of each example's highest-scoring window."""
    texts = []
    for batch in arrays.slice_batches(sample.to_batches()):
        windows = _Windows(batch["text"])
        top_idx = np.lexsort((-_window_logits(model, windows), windows.text))[
            windows.first_windows
        ]
        for codes, mask in zip(windows.codes.T[top_idx], windows.mask.T[top_idx]):
            texts.append(" ".join(windows.spellings.take(codes[mask]).to_pylist()))
    return pa.array(texts)


def _count_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature hashes and their frequencies, counting each word once per text."""
    features = np.empty(0, np.uint64)
    counts = np.empty(0)
    for batch in arrays.slice_batches([pa.record_batch({"text": texts})]):
        windows = _Windows(batch["text"])
        num_words = len(windows.word_hashes)
        doc_freqs = np.bincount(
            np.unique((windows.text * num_words + windows.codes)[windows.mask])
            % num_words,
            minlength=num_words,
        )
        hashes = np.concatenate([features, windows.word_hashes, *windows.gram_hashes])
        features, inverse = np.unique(hashes, return_inverse=True)
        ngram_freqs = np.tile(doc_freqs[windows.gram_word], len(_NGRAM_BYTES))
        counts = np.bincount(inverse, np.concatenate([counts, doc_freqs, ngram_freqs]))
    return features, counts


def _init_embeddings(
    model: Model, clean_texts: pa.Array, toxic_texts: pa.Array
) -> None:
    """Assign features to hash buckets and set embedding dimension 0 from the significance-weighted log-count ratio.

    With this initialisation (Wang and Manning, ACL 2012), a few dozen toxic examples are enough. Log ratios below 1
    are ignored, since differences in topic or language alone can produce them.
    """
    class_counts = [_count_features(clean_texts), _count_features(toxic_texts)]
    features = np.union1d(
        *(hashes[counts >= _MIN_FEATURE_COUNT] for hashes, counts in class_counts)
    )
    observed = np.full((2, len(features)), 1e-9)
    totals = np.array([[counts.sum()] for _, counts in class_counts])
    for row, (hashes, counts) in zip(observed, class_counts):
        _, feature_idx, hash_idx = np.intersect1d(
            features, hashes, assume_unique=True, return_indices=True
        )
        row[feature_idx] = counts[hash_idx]
    expected = observed.sum(0) * totals / totals.sum()
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(0)
    clean_rate, toxic_rate = observed / totals + 1 / totals.sum()
    scores = np.maximum(0, np.log(toxic_rate / clean_rate) - 1) * np.interp(
        g_statistic, _SIGNIFICANCE_THRESHOLDS, (0, 1)
    )

    ranking = np.lexsort((-observed.sum(0), -scores))
    buckets, top_idx = np.unique(_hash_to_buckets(features[ranking]), return_index=True)
    model["owners"][buckets] = features[ranking[top_idx]]
    model["embeddings"][buckets, 0] = (
        2 * scores[ranking[top_idx]] / scores.max(initial=1)
    )
    model["embeddings"][0] = 0


def _fit(sample: pa.Table, rng: np.random.Generator) -> Model:
    model = init_weights(2 * _EMBEDDING_DIM, _HIDDEN_UNITS, rng) | {
        "bias": np.full(1, -3, np.float32),
        "owners": np.zeros(2**_BUCKET_BITS, np.uint64),
        "embeddings": np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32),
    }
    labels = sample["label"].to_numpy().astype(np.float32)
    if len(set(labels)) < 2:
        return model
    _init_embeddings(
        model, *(sample["text"].filter(labels == label).unique() for label in (0, 1))
    )
    # Initialise one unit per direction to track the log-count ratios, so the first windows selected are informative.
    model["input"][:, -_HIDDEN_UNITS, ::_EMBEDDING_DIM] = 0.5
    model["attention"][::_HIDDEN_UNITS] = model["output"][::_HIDDEN_UNITS] = 4

    optimiser = Adam(model, _LEARNING_RATE)
    for _ in range(_SELECTION_ROUNDS):
        top_windows = _select_top_windows(model, sample)
        for indices in rng.integers(
            len(sample), size=(_STEPS_PER_ROUND, _TRAIN_BATCH_SIZE)
        ):
            windows = _Windows(top_windows.take(indices))
            embedding = _Embedding(model, windows)
            forward = GruForwardPass(
                model, embedding.vectors[windows.codes], windows.mask
            )
            grad_weights, grad_inputs = forward.gradients(
                (sigmoid(forward.logits) - labels[indices]) / len(indices)
            )
            optimiser.step(grad_weights)
            embedding.descend(grad_inputs, _EMBEDDING_LEARNING_RATE)
    return model
