"""Link each occurrence of a seed to its first occurrence in the corpus, without a Spark row per seed.

Documents are grouped into *blocks* of bounded size. Each block emits only its own first occurrence of each seed, so the
cost of a seed found in every document scales with the number of blocks, not documents. These records are packed and
shuffled by seed hash. For seeds shared by multiple documents, the global first occurrence is shuffled back to the
blocks that contain the seed.

Each shuffle sends one row per pair of block and hash *bucket*. If both had a fixed size, the row count would grow
quadratically with corpus size. Instead, both their number and their size scale with its square root, as memory allows.

A *place* (as in ``Seeds.places``) is a word offset within a batch, and a *position* is a word offset within a document.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from math import isqrt
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm import arrays
from tillwork.operators.joins import estimated_bytes
from tillwork.sources.scratch import materialize, drop_materialized

ANCHOR_DTYPE = np.dtype(
    [("position", "<i4"), ("source_position", "<i4"), ("source_id", "<i8")]
)
PARTITION_OFFSET_SCHEMA = "lot long, bytes_before long"

_OCCURRENCE_DTYPE = np.dtype(
    [
        ("seed", "<i8"),
        ("position", "<i4"),
        ("span", "u1"),
        ("is_shared", "?"),
        ("doc_id", "<i8"),
    ]
)
_SEEDS_PER_ROW = 2**9
# Caps blocks and buckets so that they fit in memory. Reached at 2 billion seeds; beyond that, rows hold fewer seeds.
_MAX_SEEDS_PER_GROUP = 2**20
_LOW_32_MASK = 2**32 - 1


class Seeds(NamedTuple):
    """Seed occurrences in a batch.

    A nonzero span is the offset to a seed's second endpoint. Only occurrences flagged in ``are_wanted`` get anchors.
    """

    hashes: np.ndarray
    places: np.ndarray
    spans: np.ndarray | int = 0
    are_wanted: np.ndarray | bool = True


SeedExtractor = Callable[[pa.RecordBatch], Iterable[Seeds]]


def in_lots(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Add ``lot``, the partition's first ``doc_id``, and ``bytes_before``, the size of ``column`` in preceding rows.

    Once materialized, the rows can be split into blocks of any size without a shuffle.
    """
    partition_key, total_bytes = None, 0
    for batch in filter(len, batches):
        partition_key = (
            batch["doc_id"][0].as_py() if partition_key is None else partition_key
        )
        offsets = total_bytes + arrays.lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy()
        )
        total_bytes = offsets[-1]
        bytes_before = pa.array(offsets[:-1])
        yield batch.append_column(
            "lot", pa.repeat(partition_key, len(batch))
        ).append_column("bytes_before", bytes_before)


def word_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return each document's starting word offset in the batch, followed by the last document's end offset."""
    return arrays.lengths_to_offsets(batch["length"].to_numpy())


def find_anchors(
    documents: DataFrame, seeds_of: SeedExtractor, seeds_per_byte: float
) -> DataFrame:
    """Link each later occurrence of a seed shared by multiple documents to the position of its first occurrence.

    ``documents`` must be stored with the columns added by ``in_lots``, plus ``doc_id``, the ``length`` in words and any
    columns that ``seeds_of`` reads. For each document with anchors, returns ``doc_id``, ``length`` and the distinct
    ``anchors``, packed as ``ANCHOR_DTYPE`` and sorted by position. ``seeds_per_byte`` is an estimate used to size
    blocks and buckets and never affects the result.
    """
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets, block_seeds = _plan_buckets(
        int(estimated_bytes(documents) * seeds_per_byte), num_partitions
    )
    block_index = F.expr(f"bytes_before div {int(block_seeds / seeds_per_byte)}")
    documents = documents.withColumn("block", F.xxhash64("lot", block_index)).drop(
        "lot", "bytes_before"
    )
    emit_occurrences = partial(
        _emit_occurrences, seeds_of=seeds_of, buckets=buckets, block_seeds=block_seeds
    )
    occurrences = documents.mapInArrow(
        emit_occurrences, "bucket long, block long, reports binary"
    )
    shared_seeds = materialize(
        occurrences.groupBy("bucket").applyInArrow(
            _resolve_shared_seeds, "block long, firsts binary"
        )
    )
    blocks = documents.groupBy("block").cogroup(shared_seeds.groupBy("block"))
    schema = "doc_id long, length int, anchors binary"
    anchors = materialize(
        blocks.applyInArrow(
            lambda block, shared: _build_anchors(block, shared, seeds_of), schema
        )
    )
    drop_materialized(shared_seeds)
    return anchors


def _plan_buckets(num_seeds: int, num_partitions: int) -> tuple[int, int]:
    """Return the number of buckets and the seeds per block needed to fill one row per bucket, up to the memory cap."""
    buckets = num_partitions + max(
        isqrt(num_seeds // _SEEDS_PER_ROW), num_seeds // _MAX_SEEDS_PER_GROUP
    )
    return buckets, min(buckets * _SEEDS_PER_ROW, _MAX_SEEDS_PER_GROUP)


def _find_first_occurrences(
    seeds: np.ndarray, *sort_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct seed's first occurrence index by ``sort_keys``, and each occurrence's dictionary code."""
    encoded = pa.array(seeds).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    candidates = np.arange(len(seeds))
    for key in sort_keys:
        min_values = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
        groups = codes[candidates]
        values = key[candidates]
        np.minimum.at(min_values, groups, values)
        candidates = candidates[values == min_values[groups]]
    first_idx = np.empty(len(encoded.dictionary), np.int64)
    first_idx[codes[candidates]] = candidates
    return first_idx, codes


def _emit_occurrences(
    batches: Iterator[pa.RecordBatch],
    seeds_of: SeedExtractor,
    buckets: int,
    block_seeds: int,
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        for records in _buffer_occurrences(
            (_deduplicate_block_seeds(block, seeds) for seeds in seeds_of(block)),
            block_seeds,
        ):
            bucket = (records["seed"] % buckets).astype(np.min_scalar_type(buckets))
            order = np.argsort(bucket, kind="stable")
            offsets = arrays.run_offsets(bucket[order])
            keys = [
                bucket[order[offsets[:-1]]].astype(np.int64),
                pa.repeat(block["block"][0], len(offsets) - 1),
            ]
            packed = arrays.pack_ragged(records.take(order), offsets)
            yield pa.record_batch([*keys, packed], ["bucket", "block", "reports"])


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the consecutive rows of each block, merged across input batches and sorted by ``doc_id``."""
    runs = (
        batch.slice(start, stop - start)
        for batch in batches
        for start, stop in pairwise(arrays.run_offsets(batch["block"].to_numpy()))
    )
    for _, block_runs in groupby(runs, lambda run: run["block"][0].as_py()):
        yield from pa.Table.from_batches(block_runs).sort_by(
            "doc_id"
        ).combine_chunks().to_batches()


def _buffer_occurrences(
    chunks: Iterable[np.ndarray], min_records: int
) -> Iterator[np.ndarray]:
    """Buffer occurrences into arrays of at least ``min_records``; the last may be smaller.

    Chunks are concatenated as raw bytes, which is faster.
    """
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk.view(np.uint8))
        count += len(chunk)
        if count >= min_records:
            records = np.concatenate(buffer).view(_OCCURRENCE_DTYPE)
            buffer = []
            count = 0
            yield records
    if count:
        yield np.concatenate(buffer).view(_OCCURRENCE_DTYPE)


def _deduplicate_block_seeds(block: pa.RecordBatch, seeds: Seeds) -> np.ndarray:
    """Return a record of each distinct seed's first occurrence. The block must be sorted by ``doc_id``."""
    offsets = word_offsets(block)
    sort_key = seeds.places << 8 | seeds.spans
    first_idx, codes = _find_first_occurrences(seeds.hashes, sort_key)
    row_idx = offsets.searchsorted(seeds.places[first_idx], "right") - 1
    records = np.zeros(len(first_idx), _OCCURRENCE_DTYPE)
    records["seed"], records["doc_id"] = (
        seeds.hashes[first_idx],
        block["doc_id"].to_numpy()[row_idx],
    )
    records["position"], records["span"] = (
        seeds.places[first_idx] - offsets[row_idx],
        sort_key[first_idx] & 255,
    )
    records["is_shared"][codes[seeds.places >= offsets[row_idx + 1][codes]]] = True
    return records


def _resolve_shared_seeds(bucket: pa.Table) -> pa.Table:
    """For each block, return the global first occurrences of its seeds that are shared by multiple documents."""
    records, offsets = arrays.unpack_ragged(
        bucket["reports"].combine_chunks(), _OCCURRENCE_DTYPE
    )
    doc_ids = records["doc_id"].copy()
    sort_key = records["position"].astype(np.int64) << 8 | records["span"]
    first_idx, codes = _find_first_occurrences(
        records["seed"].copy(), doc_ids, sort_key
    )
    is_shared = np.zeros(len(first_idx), bool)
    is_shared[codes[records["is_shared"] | (doc_ids != doc_ids[first_idx][codes])]] = (
        True
    )
    shared_idx = np.flatnonzero(is_shared[codes])
    packed = arrays.pack_ragged(
        records.take(first_idx[codes[shared_idx]]), shared_idx.searchsorted(offsets)
    )
    return pa.table({"block": bucket["block"], "firsts": packed}).filter(
        pc.greater(pc.binary_length(packed), 0)
    )


def _build_anchors(
    documents: pa.Table, shared_seeds: pa.Table, seeds_of: SeedExtractor
) -> pa.Table:
    (block,) = documents.combine_chunks().to_batches()
    first_records, _ = arrays.unpack_ragged(
        shared_seeds["firsts"].combine_chunks(), _OCCURRENCE_DTYPE
    )
    first_records = first_records.take(
        _find_first_occurrences(first_records["seed"].copy())[0]
    )
    seed_lookup = pd.Index(first_records["seed"].copy())
    # Dictionary-encode the endpoints of the first occurrences so that a link fits in one integer: its batch word offset
    # in the high 32 bits and its endpoint code in the low 32 bits.
    source_ids, source_codes = np.unique(first_records["doc_id"], return_inverse=True)
    starts = source_codes << 32 | first_records["position"]
    endpoints, endpoint_codes = np.unique(
        np.concatenate([starts, starts + first_records["span"]]), return_inverse=True
    )
    links = [np.empty(0, np.int64)]
    for seeds in seeds_of(block):
        first_idx = seed_lookup.get_indexer(seeds.hashes)
        is_linked = (first_idx >= 0) & seeds.are_wanted
        seed_offsets = seeds.places[is_linked]
        first_idx = first_idx[is_linked]
        links.append(arrays.distinct(seed_offsets << 32 | endpoint_codes[first_idx]))
        if np.any(seeds.spans):
            links.append(
                arrays.distinct(
                    (seed_offsets + seeds.spans[is_linked]) << 32
                    | endpoint_codes[len(first_records) + first_idx]
                )
            )

    links = arrays.distinct(np.concatenate(links))
    offsets = word_offsets(block)
    row_idx = offsets.searchsorted(links >> 32, "right") - 1
    endpoints = endpoints[links & _LOW_32_MASK]
    anchors = np.empty(len(links), ANCHOR_DTYPE)
    anchors["position"] = (links >> 32) - offsets[row_idx]
    anchors["source_id"], anchors["source_position"] = (
        source_ids[endpoints >> 32],
        endpoints & _LOW_32_MASK,
    )
    is_cross_document = anchors["source_id"] != block["doc_id"].to_numpy()[row_idx]
    repeat_idx = np.flatnonzero(
        is_cross_document | (anchors["source_position"] != anchors["position"])
    )
    packed = arrays.pack_ragged(
        anchors.take(repeat_idx),
        row_idx[repeat_idx].searchsorted(np.arange(len(offsets))),
    )
    docs_with_anchors = documents.select(["doc_id", "length"]).append_column(
        "anchors", packed
    )
    return docs_with_anchors.filter(pc.greater(pc.binary_length(packed), 0))
