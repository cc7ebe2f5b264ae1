"""Executor-side NumPy and Arrow helpers shared by the operators.

A ragged array is stored as one flat array with *offsets*: item ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
MAX_SLICE_BYTES = 2**21

# The multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = MAX_SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` exceeds ``max_bytes`` by at most one value."""
    for batch in filter(len, batches):
        _release_unused_memory()
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        split_points = np.flatnonzero(np.diff(byte_offsets // max_bytes)) + 1
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Release unused memory. Spark reuses Python workers, where Arrow and NumPy would each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's item index and position within that item, given the item lengths."""
    item_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        item_indices,
        np.arange(len(item_indices)) - lengths_to_offsets(lengths)[item_indices],
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For large integer arrays, sorting is faster than hash-based ``np.unique``."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def to_list_array(items: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per input array."""
    flat = np.concatenate([np.empty(0, dtype), *items], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(item) for item in items]), flat
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``strings``, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_ragged(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack a ragged array into one binary value per item, which Spark copies whole instead of element by element."""
    return to_binary_array(values.view(np.uint8), offsets * values.itemsize).cast(
        pa.binary()
    )


def unpack_ragged(items: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array and offsets. Inverse of ``pack_ragged``."""
    data, offsets = flatten_strings(items)
    return data.view(dtype), offsets // dtype.itemsize


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end of each run of non-whitespace bytes. Runs never cross item boundaries."""
    in_word = np.pad(~is_whitespace(data), 1)
    continues_word = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    return np.flatnonzero(in_word[1:] & ~continues_word), np.flatnonzero(
        in_word[:-1] & ~continues_word
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values that decorrelates similar inputs."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack the first eight bytes of each span into an unsigned 64-bit integer, zero-padding shorter spans."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    return uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each byte span. Spans can be of any length."""

    def hash_lanes(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            pack_span_prefixes(data, positions, remaining)
            + (remaining + 1).astype(np.uint64) * _GOLDEN
        )

    # A span's hash is the sum of its eight-byte lane hashes. Most words fit in a single lane.
    lengths = ends - starts
    hashes = hash_lanes(starts, lengths)
    long_spans = np.flatnonzero(lengths >= 8)
    item_indices, lane_indices = ragged_indices(lengths[long_spans] // 8)
    span_indices = long_spans[item_indices]
    lane_offsets = 8 * (lane_indices + 1)
    np.add.at(
        hashes,
        span_indices,
        hash_lanes(
            starts[span_indices] + lane_offsets, lengths[span_indices] - lane_offsets
        ),
    )
    return hashes


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. ``codes`` index into the distinct words in ``spellings``."""

    spellings: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace and dictionary-encode the words. A blank text produces one empty word."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    encoded = lists.flatten().dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(lists.value_lengths().to_numpy()),
    )
