"""Near-duplicate detection with SimHash (Charikar, STOC 2002), using exact tiled comparison of fingerprints.

Distinct fingerprints are sorted by popcount and split into tiles. Fingerprints within Hamming distance ``radius`` have
popcounts that differ by at most ``radius``, so tile pairs with a larger gap are pruned. The remaining pairs are
compared with XOR and popcount, and each emits a spanning forest rather than every matching edge.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillwork.llm.arrays import to_list_array
from tillwork.llm.corpus import nest_rows, deduplicate_by_key
from tillwork.operators.components import connected_components
from tillwork.operators.joins import lookup
from tillwork.sources.scratch import materialize, materialize_with_cleanup

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
HASH_SEED = 42
TILE_SIZE = 8192
# Comparison within a bucket is quadratic, so inputs with more fingerprints than this are split into multiple buckets.
BUCKET_SIZE = 1_000_000
# Bucketing adds overhead, so splitting continues until the mean bucket is this many times smaller than the limit.
_MIN_SPLIT_GAIN = 32
# More blocks would replicate each fingerprint across many more buckets, for little gain.
_MAX_SHARED_BLOCKS = 4
# Comparing this many fingerprints against a tile fits in the CPU cache.
_ROWS_PER_STRIP = 16


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    shelf_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Fingerprints are connected if their Hamming distance is at most ``radius``. The search is exact: ``tile_size`` and
    the bucket size, ``shelf_size``, only affect performance. Texts are not truncated; null, empty and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows are preserved. Rows with a null id are excluded from
    matching and get a null component. Other columns are ignored, and empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= radius <= 32:
        raise ValueError(
            "A shingle needs at least one word, and the radius must be 0 to 32 bits."
        )
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(F.col("doc_id").cast("long"), fingerprint)
    )
    has_id = F.col("doc_id").isNotNull()
    find_ids = partial(
        _find_component_ids, fingerprints.filter(has_id), radius, tile_size, shelf_size
    )
    grouped = lookup(
        fingerprints,
        materialize_with_cleanup(documents.sparkSession, find_ids),
        "fingerprint",
        "left",
    )
    component_id = F.when(has_id, F.coalesce("first_id", "doc_id"))
    return grouped.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``.

    All columns are preserved. Rows that share an id count as one document. Rows with a null id are always kept.
    """
    documents = deduplicate_by_key(documents, "doc_id", "text")

    def find_duplicate_ids() -> DataFrame:
        groups = find_near_duplicate_groups(
            documents, shingle_words=shingle_words, radius=radius
        )
        return groups.filter("doc_id != component_id").select("doc_id")

    duplicate_ids = materialize_with_cleanup(documents.sparkSession, find_duplicate_ids)
    return lookup(
        nest_rows(documents, "doc_id"), duplicate_ids, "doc_id", "anti"
    ).select("row.*")


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a bigint: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Shingles are space-joined words, weighted by frequency.
    A text with fewer than ``shingle_words`` words is a single shingle, and a text with no words hashes to 0.
    """

    def compute_fingerprint(data: bytes | None) -> int:
        words = (data or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @F.arrow_udf("long")
    def simhash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(data.as_py())
                for data in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return simhash_texts(text)


def build_fingerprint_edges(
    distinct_df: DataFrame,
    *,
    radius: int = HAMMING_RADIUS,
    tile_size: int = TILE_SIZE,
    shelf_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges ``a``-``b`` over distinct ``fingerprint`` values with the connectivity of the full match graph."""
    masks = _build_bucket_masks(distinct_df.count(), radius, shelf_size)
    bucketed = distinct_df.select(
        "fingerprint", F.explode(F.lit(masks)).alias("mask")
    ).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias(
            "shelf"
        ),
        F.bit_count("fingerprint").alias("ones"),
        "fingerprint",
    )
    ordered = bucketed.repartitionByRange(*bucketed.columns).sortWithinPartitions(
        *bucketed.columns
    )
    schema = "shelf long, head long, fewest int, most int, members array<long>"
    tiles = materialize(
        ordered.mapInArrow(partial(_split_into_tiles, tile_size=tile_size), schema)
    )

    # Pair each tile with itself and later tiles in its bucket whose minimum popcount is within radius of its maximum.
    candidate_popcounts = F.explode(F.sequence("fewest", F.col("most") + radius)).alias(
        "other_fewest"
    )
    pairs = (
        tiles.select("shelf", "head", "fewest", candidate_popcounts)
        .join(
            tiles.selectExpr("shelf", "head other_head", "fewest other_fewest"),
            ["shelf", "other_fewest"],
        )
        .filter("fewest < other_fewest OR head <= other_head")
        .join(tiles.select("shelf", "head", "members"), ["shelf", "head"])
        .join(
            tiles.selectExpr("shelf", "head other_head", "members others"),
            ["shelf", "other_head"],
        )
    )
    # Tile pairs are small but CPU-intensive, so set the partition count to stop AQE from coalescing by size.
    num_partitions = int(
        distinct_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = pairs.repartition(
        num_partitions, "shelf", "head", "other_head"
    ).select("members", "others")
    return repartitioned.mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    ).distinct()


def _find_component_ids(
    prints: DataFrame, radius: int, tile_size: int, shelf_size: int
) -> DataFrame:
    """Map each ``fingerprint`` that has an exact or near duplicate to its component's smallest id, ``first_id``."""
    distinct_df = materialize(
        prints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("rows")
        )
    )
    edges = build_fingerprint_edges(
        distinct_df, radius=radius, tile_size=tile_size, shelf_size=shelf_size
    )
    matched = materialize(
        connected_components(edges)
        .toDF("fingerprint", "component")
        .join(distinct_df, "fingerprint")
    )
    min_ids = matched.groupBy("component").agg(F.min("first_id").alias("first_id"))
    exact_only = distinct_df.filter("rows > 1").join(matched, "fingerprint", "anti")
    return (
        lookup(matched.drop("first_id"), min_ids, "component")
        .drop("component")
        .unionByName(exact_only)
        .drop("rows")
    )


def _build_bucket_masks(
    num_fingerprints: int, radius: int, shelf_size: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Equal masked values form a bucket. When split into ``radius + n`` bit blocks, matching fingerprints share at least
    ``n`` blocks. The smallest ``n`` that makes the mean bucket small enough is used; with 0, all fingerprints share one
    bucket. A skewed bucket just produces more tiles.
    """
    num_shared, mean_bucket_size = 0, num_fingerprints
    while num_shared < _MAX_SHARED_BLOCKS and mean_bucket_size > shelf_size / (
        _MIN_SPLIT_GAIN if num_shared else 1
    ):
        num_shared += 1
        mean_bucket_size = num_fingerprints / 2 ** (
            64 * num_shared / (radius + num_shared)
        )
    blocks = [
        sum(1 << bit for bit in range(start, 64, radius + num_shared))
        for start in range(radius + num_shared)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, num_shared)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], tile_size: int
) -> Iterator[pa.RecordBatch]:
    """Split sorted fingerprints into tiles, keyed by bucket and first fingerprint, with their popcount ranges."""
    for batch in filter(len, batches):
        buckets, popcounts, fingerprints = (
            column.to_numpy() for column in batch.columns
        )
        bounds = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1), len(batch)]
        offsets = np.array(
            [
                *(
                    i
                    for start, stop in pairwise(bounds)
                    for i in range(start, stop, tile_size)
                ),
                bounds[-1],
            ]
        )
        first_idx = offsets[:-1]
        last_idx = offsets[1:] - 1
        columns = [
            buckets[first_idx],
            fingerprints[first_idx],
            popcounts[first_idx],
            popcounts[last_idx],
        ]
        members = pa.ListArray.from_arrays(offsets, fingerprints)
        yield pa.record_batch(
            [*columns, members], ["shelf", "head", "fewest", "most", "members"]
        )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        tile_pairs = (
            [tile.values.to_numpy().view(np.uint64) for tile in pair]
            for pair in zip(*batch.columns)
        )
        endpoints = zip(
            *(_find_spanning_edges(left, right, radius) for left, right in tile_pairs)
        )
        yield pa.record_batch(
            [to_list_array(nodes, np.int64).values for nodes in endpoints], ["a", "b"]
        )


def _find_spanning_edges(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare two tiles in strips and return spanning forest edges as arrays of fingerprints and their roots."""
    nodes = np.concatenate([left, right])
    roots = np.arange(len(nodes))
    right_popcounts = np.bitwise_count(right).astype(np.int64)
    for start in range(0, len(left), _ROWS_PER_STRIP):
        strip = left[start : start + _ROWS_PER_STRIP]
        low, high = right_popcounts.searchsorted(
            [strip[0].bit_count() - radius, strip[-1].bit_count() + radius + 1]
        )
        distances = np.bitwise_count(strip[:, None] ^ right[low:high])
        if distances.min(initial=64) <= radius:
            row, column = np.divmod(np.flatnonzero(distances <= radius), high - low)
            roots = _union_components(roots, start + row, len(left) + low + column)
    is_child = nodes != nodes[roots]
    return nodes[is_child], nodes[roots[is_child]]


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``src``-``dst`` pair (union-find) and return every node's root."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
