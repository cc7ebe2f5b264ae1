"""Approximate nearest neighbours using stable projections and a kd-tree (Sun, Wang, Qin, Zhang and Lin, VLDB 2014).

Vectors are projected onto a few random Gaussian directions, so the ratio of projected to true squared distance follows
a chi-square distribution. A search reads candidates from the tree in order of projected distance and rescores each
using the original vector. It stops once that distribution implies, with the given confidence, that any vector closer
than the current ``k``-th best would already have been visited.

Inner product search is reduced to distance search by adding a coordinate that gives all indexed vectors the same norm.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillwork.llm.arrays import to_list_array
from tillwork.llm.corpus import deduplicate_by_key

NUM_PROJECTIONS = 12
CONFIDENCE = 0.97
# A task holds one shard of vectors and one block of queries, each with about this many scalar values.
SHARD_VALUES = 2**20
BLOCK_VALUES = 2**20

_LEAF_SIZE = 64
# Initial and maximum candidate batch sizes. The maximum still fits in the CPU cache.
_FIRST_BATCH, _LARGEST_BATCH = 64, 2048
# Lets vectors tied with the k-th best pass the stopping test despite rounding error.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    projections: int = NUM_PROJECTIONS,
    confidence: float = CONFIDENCE,
    shard_values: int = SHARD_VALUES,
    block_values: int = BLOCK_VALUES,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query, excluding the query's own id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, a one-based
    ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties go to the smaller id. Each true neighbour is
    found with a probability of at least ``confidence``, and a query with at most ``k`` candidates returns all of them.

    Every vector is indexed, sharded by id so that duplicate vectors do not cause skew. Each block of queries searches
    all shards, and the per-shard results are merged.

    A row is dropped if its id is null, or its vector is null, empty, all zeros, contains a null or non-finite value, or
    differs from the most common indexed dimension. Rows are deduplicated by id. Empty input returns an empty result.
    """
    if k < 1 or projections < 2 or projections % 2 or not 0 < confidence < 1:
        raise ValueError(
            "k must be positive, projections even and positive, and confidence between 0 and 1."
        )
    spark = vectors.sparkSession
    vectors, queries = _select_valid_vectors(vectors), _select_valid_vectors(queries)
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    dimensions, num_vectors = dimension_counts.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    vectors, queries = (
        df.filter(F.size("vector") == dimensions) for df in (vectors, queries)
    )

    num_shards = max(1, math.ceil(num_vectors * dimensions / shard_values))
    num_blocks = math.ceil(
        max(
            queries.count() * dimensions / block_values,
            spark.sparkContext.defaultParallelism / num_shards,
        )
    )
    num_partitions = min(
        num_shards * num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def group_by_task(df: DataFrame, task_ids: Column) -> GroupedData:
        """Replicate rows to their tasks and group by task.

        Tasks are few and slow, so they are assigned to partitions round-robin rather than by hash or size.
        """
        df = df.withColumn("task", F.explode(task_ids)).withColumn(
            "turn", (F.col("task") % num_partitions).cast("int")
        )
        return df.repartitionById(num_partitions, "turn").groupBy("turn", "task")

    shard_id, block_id = (
        F.pmod(F.xxhash64("vec_id"), F.lit(count)) for count in (num_shards, num_blocks)
    )
    vector_groups = group_by_task(
        vectors,
        F.sequence(shard_id * num_blocks, shard_id * num_blocks + num_blocks - 1),
    )
    query_groups = group_by_task(
        queries,
        F.sequence(block_id, F.lit(num_shards * num_blocks - 1), F.lit(num_blocks)),
    )
    directions = np.random.default_rng(seed).standard_normal(
        (dimensions + 1, projections)
    )
    search = partial(
        _search_shard,
        k=k,
        directions=directions,
        limit=chi_square_quantile(confidence, projections),
    )
    shard_results = query_groups.cogroup(vector_groups).applyInArrow(
        lambda block, shard: search(block, shard),
        "query_id long, vec_id array<long>, score array<double>",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        shard_results.select("query_id", F.inline(F.arrays_zip("vec_id", "score")))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection. The number of degrees of freedom, ``dof``, must be even."""

    def cdf(value: float) -> float:
        log_terms = (
            i * math.log(value / 2) - value / 2 - math.lgamma(i + 1)
            for i in range(dof // 2)
        )
        return 1 - sum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * dof + 100
    while high - low > _ROUNDING_TOLERANCE:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree with equal-size leaves, built by recursive median splits on the highest-variance dimension."""

    def __init__(self, points: np.ndarray):
        order = np.concatenate(list(self._leaves(points, np.arange(len(points)))))
        self._members = np.pad(order, (0, -len(order) % _LEAF_SIZE)).reshape(
            -1, _LEAF_SIZE
        )
        # Pad the last leaf with NaN, which never passes a distance threshold.
        padded = np.full((self._members.size, points.shape[1]), np.nan)
        padded[: len(order)] = points[order]
        leaves = padded.reshape(*self._members.shape, -1)
        self._low = np.nanmin(leaves, 1)
        self._high = np.nanmax(leaves, 1)
        # Append each point's squared norm so that its distance can be computed with a single inner product.
        self._points = np.dstack([leaves, np.square(leaves).sum(2)])

    @classmethod
    def _leaves(cls, points: np.ndarray, indices: np.ndarray) -> Iterator[np.ndarray]:
        if len(indices) <= _LEAF_SIZE:
            yield indices
            return
        middle = math.ceil(len(indices) / _LEAF_SIZE) // 2 * _LEAF_SIZE
        indices = indices[
            points[indices, points[indices].var(0).argmax()].argpartition(middle)
        ]
        yield from cls._leaves(points, indices[:middle])
        yield from cls._leaves(points, indices[middle:])

    def nearest_first(
        self, target: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all points by ascending squared distance from the target, as batches of indices and distances.

        Leaves are visited in order of bounding box distance. A point is yielded once no unvisited leaf can contain a
        closer one.
        """
        lower_bounds = np.square(np.clip(target, self._low, self._high) - target).sum(1)
        unvisited = lower_bounds.argsort()
        step = 4
        coeffs = np.append(-2 * target, 1)
        indices = np.empty(0, np.int64)
        distances = np.empty(0)
        while len(unvisited):
            leaf_ids = unvisited[:step]
            unvisited = unvisited[step:]
            step = step * 4
            indices = np.append(indices, self._members[leaf_ids])
            distances = np.append(
                distances,
                self._points[leaf_ids].reshape(-1, len(coeffs)) @ coeffs
                + target @ target,
            )
            is_ready = distances <= (
                lower_bounds[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(is_ready)[distances[is_ready].argsort()]
            batch_size = _FIRST_BATCH
            while len(ready):
                yield indices[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = min(2 * batch_size, _LARGEST_BATCH)
            indices = indices[~is_ready]
            distances = distances[~is_ready]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector``, deduplicate by id, and drop null ids and invalid vectors."""
    is_finite = F.forall(
        "vector", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    df = df.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    df = deduplicate_by_key(df.filter("vec_id IS NOT NULL"), "vec_id", "vector")
    return df.filter(is_finite & F.exists("vector", lambda value: value != 0))


def _to_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, directions: np.ndarray, limit: float
) -> pa.Table:
    """Index one shard and return its top ``k`` ids and scores for each query."""
    queries = queries.slice(0, len(queries) if len(shard) else 0)
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard, len(directions) - 1)
    result_ids, result_scores = [], []
    if len(queries):
        norms = np.hypot.reduce(np.abs(vectors), 1)
        max_norm = norms.max()
        # A float32 prefilter avoids the exact inner product for most vectors. The tolerance bounds its error.
        vectors_f32 = (vectors / max_norm).astype(np.float32)
        tolerance = len(directions) * 2.0**-22
        tree = KdTree(
            np.column_stack(
                [vectors / max_norm, np.sqrt(1 - np.square(norms / max_norm))]
            )
            @ directions
        )
    for query_id, query in zip(
        queries["vec_id"].to_numpy(), _to_matrix(queries, len(directions) - 1)
    ):
        query_norm = math.hypot(*query)
        query_f32 = (query / query_norm).astype(np.float32)
        top_ids = ids[:0]
        scores = np.empty(0)
        kth_score = -np.inf
        max_distance = np.inf
        for indices, distances in tree.nearest_first(
            query / query_norm @ directions[:-1]
        ):
            indices = indices[: distances.searchsorted(max_distance, "right")]
            indices = indices[
                vectors_f32.take(indices, 0) @ query_f32 >= kth_score - tolerance
            ]
            if len(indices := indices[ids[indices] != query_id]):
                top_ids = np.append(top_ids, ids[indices])
                scores = np.append(scores, (vectors[indices] * query).sum(1))
                order = np.lexsort((top_ids, -scores))[:k]
                top_ids, scores = top_ids[order], scores[order]
                if len(top_ids) == k:
                    kth_score = scores[-1] / query_norm / max_norm
                    max_distance = limit * (2 - 2 * kth_score + _ROUNDING_TOLERANCE)
            if distances[-1] > max_distance:
                break
        result_ids.append(top_ids)
        result_scores.append(scores)
    columns = [
        queries["vec_id"],
        to_list_array(result_ids, np.int64),
        to_list_array(result_scores, np.float64),
    ]
    return pa.table(columns, ["query_id", "vec_id", "score"])
