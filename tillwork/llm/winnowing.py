"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Every k-gram of ``gram`` characters is hashed, and the minimum hash in each sliding window of ``window`` k-grams is
selected along with its position. A common substring of at least ``gram + window - 1`` characters is guaranteed to
produce a shared hash, and matches shorter than ``gram`` are never reported. Whitespace and case are ignored.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import to_list_array, mix64
from tillwork.llm.corpus import sanitize_text

KGRAM_SIZE = 20
WINDOW_SIZE = 31

# Any odd number is invertible modulo 2**64 and can serve as the polynomial hash base. This is the 64-bit FNV prime.
_HASH_BASE = 0x100000001B3
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# The sliding minimum packs each hash's window offset into its low bits, which limits the window size.
_POSITION_BITS = 8
MAX_WINDOW_SIZE = 2**_POSITION_BITS
_BLOCK_SYMBOLS = 2**18
_WHITESPACE_CODE_POINTS = [
    code_point for code_point in range(0x3001) if chr(code_point).isspace()
]


def fingerprint_documents(
    documents: DataFrame, *, gram: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return each document's ``doc_id`` and full-text ``fingerprint``, without a shuffle.

    Produces one row per input row, including duplicates and null ids. Other columns are ignored.
    """
    return documents.select(
        "doc_id", fingerprint("text", gram=gram, window=window).alias("fingerprint")
    )


def fingerprint(
    text: Column | str, *, gram: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> Column:
    """Return a text's selected ``hashes`` in order, with their k-grams' ``positions`` as 0-based code point offsets.

    Ties within a window go to the rightmost hash. A text shorter than one window yields its minimum hash, and one
    shorter than a k-gram is hashed whole. Null, empty or blank text yields no hashes. Long texts are never truncated.
    """
    if gram < 1 or not 1 <= window <= MAX_WINDOW_SIZE:
        raise ValueError(
            f"A gram needs at least one character, and a window 1 to {MAX_WINDOW_SIZE} grams."
        )

    @F.arrow_udf("hashes array<long>, positions array<int>")
    def winnow_texts(texts: pa.Array) -> pa.Array:
        is_non_whitespace = np.ones(sys.maxunicode + 1, bool)
        is_non_whitespace[_WHITESPACE_CODE_POINTS] = False
        hashes, positions = [], []
        for lowercased in pc.utf8_lower(texts):
            code_points = np.frombuffer(
                lowercased.as_py().encode("utf-32-le"), np.uint32
            )
            offsets = np.flatnonzero(is_non_whitespace[code_points])
            selected_hashes, indices = winnow_in_blocks(
                code_points[offsets], min(gram, len(offsets) or 1), window
            )
            hashes.append(selected_hashes)
            positions.append(offsets[indices].astype(np.int32))
        list_arrays = [
            to_list_array(hashes, np.int64),
            to_list_array(positions, np.int32),
        ]
        return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

    return winnow_texts(sanitize_text(text))


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, from 0 to 1. Two empty fingerprints score 1."""
    intersection_size = F.size(F.array_intersect(first["hashes"], second["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(first["hashes"], second["hashes"]))
        ),
        F.lit(1.0),
    )


def match_positions(first: Column, second: Column) -> Column:
    """Return the earliest position of each shared hash in the ``first`` and the ``second`` text."""

    def find_position(fingerprint_col: Column, hash_value: Column) -> Column:
        return F.get(
            fingerprint_col["positions"],
            F.array_position(fingerprint_col["hashes"], hash_value).cast("int") - 1,
        )

    return F.transform(
        F.array_intersect(first["hashes"], second["hashes"]),
        lambda h: F.struct(
            find_position(first, h).alias("first"),
            find_position(second, h).alias("second"),
        ),
    )


def winnow_in_blocks(
    symbols: np.ndarray, gram: int, window: int, block_size: int = _BLOCK_SYMBOLS
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``winnow`` to a sequence's ``rolling_hashes``, using overlapping blocks to bound memory on long inputs."""
    overlap = gram + window - 2
    if len(symbols) <= block_size + overlap:
        return winnow(rolling_hashes(symbols, gram), window)
    starts = range(0, len(symbols) - overlap, block_size)
    results = [
        winnow(
            rolling_hashes(symbols[start : start + block_size + overlap], gram), window
        )
        for start in starts
    ]
    indices, first_seen = np.unique(
        np.concatenate([idx + start for start, (_, idx) in zip(starts, results)]),
        return_index=True,
    )
    return np.concatenate([hashes for hashes, _ in results])[first_seen], indices


def rolling_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    """Compute an unsigned 64-bit hash of every k-gram of ``gram`` symbols, in time independent of ``gram``.

    A k-gram's polynomial is the difference of two prefix sums, divided by the power of the base at its start.
    """
    num_grams = max(0, len(symbols) - gram + 1)
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(
        symbols.astype(np.uint64)
        * np.full(len(symbols), _HASH_BASE, np.uint64).cumprod(),
        out=prefix_sums[1:],
    )
    return mix64(
        (prefix_sums[gram:] - prefix_sums[:num_grams])
        * np.full(num_grams, _HASH_BASE_INVERSE, np.uint64).cumprod()
    )


def winnow(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's rightmost minimum hash and its index, deduplicated by index. Uses the upper 56 bits only."""
    is_selected = np.zeros(len(hashes), bool)
    is_selected[_window_argmin(hashes, min(window, len(hashes)))] = True
    return _select_hashes(hashes, is_selected)


def winnow_batch(
    symbols: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``winnow`` to the ``rolling_hashes`` of many sequences at once. Indices refer to the concatenated input."""
    hashes = rolling_hashes(symbols, gram)
    gram_counts = np.diff(offsets) - gram + 1
    min_indices = _window_argmin(hashes, min(window, len(hashes)))
    window_counts = np.maximum(gram_counts - window + 1, 0)
    run_lengths = np.column_stack(
        [window_counts, np.diff(offsets) - window_counts]
    ).ravel()
    is_within_sequence = np.repeat(
        np.tile([True, False], len(gram_counts)), run_lengths
    )
    is_selected = np.zeros(len(hashes), bool)
    is_selected[min_indices[is_within_sequence[: len(min_indices)]]] = True
    for short_idx in np.flatnonzero((gram_counts > 0) & (gram_counts < window)):
        is_selected[
            offsets[short_idx]
            + winnow(hashes[offsets[short_idx] :][: gram_counts[short_idx]], window)[1]
        ] = True
    return _select_hashes(hashes, is_selected)


def _window_argmin(hashes: np.ndarray, window: int) -> np.ndarray:
    position_mask = MAX_WINDOW_SIZE - 1
    minima, span = hashes | position_mask, 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:] - step)
        span += step
    return np.arange(len(minima)) + (~minima & position_mask).view(np.int64)


def _select_hashes(
    hashes: np.ndarray, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.flatnonzero(is_selected)
    return (hashes[indices] >> _POSITION_BITS).view(np.int64), indices
