"""Pack tokenised documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001)."""

from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
    ragged_indices,
)
from tillwork.llm.corpus import select_texts
from tillwork.llm.tokens import TOKEN_ID_DTYPE, Encoder

MAX_SEQUENCE_LENGTH = 4096
MAX_OPEN_SEQUENCES = 256

# A sequence id has the partition id in its high bits and a per-partition counter in this many low bits.
_SEQUENCE_BITS = 36
# Each slice incurs one scan of the word cache, so slices are larger than usual to amortise that cost.
_MAX_SLICE_BYTES = 2**22
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class BestFitPacker:
    """Online best-fit bin packing with a bounded number of open bins.

    Bit ``n`` of a bitset is set if an open bin has exactly ``n`` free slots, so an item's best fit is the lowest set
    bit at or above its length. When a new bin is needed and the open bin limit is reached, the fullest bin is closed.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._spare_bins = max_open_bins
        self._bitset = 0
        self._bins_by_free: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Add an item and return its bin id and its offset within that bin."""
        if candidate_bits := self._bitset >> length:
            free_slots = length + _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_slots)
        else:
            if not self._spare_bins and length < self._capacity:
                self._take(_lowest_set_bit(self._bitset))
            free_slots, bin_id = self._capacity, self._opened
            self._opened += 1
        if free_slots > length:
            self._bins_by_free[free_slots - length].append(bin_id)
            self._bitset |= 1 << (free_slots - length)
            self._spare_bins -= 1
        return bin_id, self._capacity - free_slots

    def _take(self, free_slots: int) -> int:
        bins = self._bins_by_free[free_slots]
        if len(bins) == 1:
            self._bitset ^= 1 << free_slots
        self._spare_bins += 1
        return bins.pop()


def _lowest_set_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    capacity: int = MAX_SEQUENCE_LENGTH,
    open_sequences: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Tokenise documents, append ``eos_token_id`` to each, and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. Returns one row per piece:
    ``doc_id``, a zero-based ``piece`` index, its ``start`` in the document, its ``length``, its token ``ids`` as
    little-endian unsigned 32-bit integers, its ``sequence_id`` and its ``offset`` within that sequence.

    Each partition is packed in one streaming pass in row order, so no shuffle is needed and an earlier global shuffle
    is preserved. Task retries are deterministic if rows arrive in the same order, as they do from files.
    ``tokenizer_file`` is read on the driver and broadcast, so executors need no local copy.

    Null or empty text yields only ``eos_token_id``. Every row is packed, including duplicates and null ids. Best-fit
    ties go to the most recently used sequence. Other columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1 or open_sequences < 1:
        raise ValueError(
            "The capacity and the number of open sequences must be at least 1."
        )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        packer = BestFitPacker(capacity, open_sequences)
        for batch in slice_batches(batches, max_bytes=_MAX_SLICE_BYTES):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            ids, offsets = encoder(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_token_id)
            doc_lengths = np.diff(offsets) + 1
            row_idx, piece_idx = ragged_indices(-(-doc_lengths // capacity))
            lengths = np.minimum(capacity, doc_lengths[row_idx] - piece_idx * capacity)
            bin_ids, bin_offsets = np.array(
                [packer.place(length) for length in lengths.tolist()]
            ).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        ids, lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
                    ).cast(pa.binary()),
                    "sequence_id": bin_ids
                    + (batch["partition"][0].as_py() << _SEQUENCE_BITS),
                    "offset": bin_offsets,
                }
            )

    return select_texts(
        documents, F.spark_partition_id().alias("partition")
    ).mapInArrow(pack_partition, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` in order per ``sequence_id``, with ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.expr("parts.offset offsets"),
    )
