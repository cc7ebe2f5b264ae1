"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import load_rows, collect_rows
from tillwork.llm import neighbours, queries

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids, k):
    """Assert that scores and ranking are correct, then return mean recall@k."""
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: float(np.dot(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        top_k = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: row["rank"],
        )
        assert [row["rank"] for row in top_k] == list(range(1, k + 1))
        assert [row["score"] for row in top_k] == pytest.approx(
            [scores[row["vec_id"]] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row["score"], row["vec_id"]))
        hits += len(
            {row["vec_id"] for row in top_k} & set(sorted(scores, key=scores.get)[-k:])
        )
    return hits / k / len(query_ids)


def test_recall_on_sample_data(spark, sample_source):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in load_rows(sample_source, "embeddings")
    }
    results = collect_rows(queries.embedding_neighbours(spark, sample_source))
    assert (
        compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_varying_vector_norms(spark):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(rng.normal(size=(3000, 32)) * rng.lognormal(0, 0.5, (3000, 1)))
    )
    vectors_df = spark.createDataFrame(
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()], VECTOR_SCHEMA
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        10,
        shard_values=30_000,
        block_values=99,
    )
    assert (
        compute_recall(collect_rows(result_df), vectors, range(0, 3000, 50), 10) >= 0.95
    )


def test_low_confidence_early_stopping_reduces_recall(spark, sample_source):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in load_rows(sample_source, "embeddings")
    }
    vectors_df = spark.read.parquet(f"{sample_source}/embeddings.parquet")
    result_df = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id < 50"), vectors_df, 10, confidence=0.5
    )
    assert 0.5 < compute_recall(collect_rows(result_df), vectors, range(50), 10) < 0.8


@pytest.mark.parametrize("count", [1, 64, 65, 3000])
def test_kd_tree_returns_all_points_in_distance_order(count):
    points = np.random.default_rng(count).integers(0, 9, (count, 3)).astype(float)
    indices, distances = map(
        np.concatenate, zip(*neighbours.KdTree(points).nearest_first(np.full(3, 2.5)))
    )
    assert sorted(indices) == list(range(count))
    assert (
        distances.tolist()
        == np.square(points[indices] - 2.5).sum(1).tolist()
        == sorted(distances)
    )


def test_chi_square_quantiles_match_published_values():
    quantiles = [
        neighbours.chi_square_quantile(*case)
        for case in [(0.95, 2), (0.5, 6), (0.99, 12)]
    ]
    assert quantiles == pytest.approx([5.991, 5.348, 26.217], abs=1e-3)


def test_breaks_ties_by_lowest_id(spark):
    vectors_df = spark.createDataFrame(
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in reversed(range(900))], VECTOR_SCHEMA
    )
    result_df = neighbours.nearest_neighbours(
        vectors_df.filter("vec_id = 2"), vectors_df, 4, shard_values=900
    )
    assert [row["vec_id"] for row in collect_rows(result_df.orderBy("rank"))] == [
        0,
        1,
        3,
        4,
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors = [
        *enumerate(invalid_vectors, 10),
        (None, [9.0, 9.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (2, [-2.0, 1.0]),
    ]
    vectors = with_conflicting_columns(spark.createDataFrame(vectors, VECTOR_SCHEMA))
    assert sorted(neighbours.nearest_neighbours(vectors, vectors, 20).collect()) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    single_vector_df = vectors.filter("vec_id = 1")
    for query_df, corpus_df in [
        (vectors.limit(0), vectors),
        (vectors, vectors.limit(0)),
        (single_vector_df, single_vector_df),
    ]:
        assert neighbours.nearest_neighbours(query_df, corpus_df, 20).collect() == []
