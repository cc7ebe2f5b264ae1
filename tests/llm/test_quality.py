"""Tests for the factorisation machine: scoring identity, feature interactions, held-out accuracy and edge cases."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import load_rows, collect_rows
from tillwork.llm import quality, queries

LABEL_SCHEMA = "doc_id long, label int"


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = {
        "bias": np.ones(1),
        "weights": rng.normal(size=9),
        "factors": rng.normal(size=(3, 9)),
    }
    features = quality.SparseFeatures(
        np.array([4, 0, 2, 3, 7, 8]), rng.normal(size=6), np.array([0, 1, 6])
    )
    expected = []
    for indices in ([0], range(1, 6)):
        scaled = [
            model["factors"][:, features.numbers[i]] * features.values[i]
            for i in indices
        ]
        linear = sum(
            model["weights"][features.numbers[i]] * features.values[i] for i in indices
        )
        expected.append(
            1
            + linear
            + sum(first @ second for first, second in combinations(scaled, 2))
        )
    assert quality.evaluate(model, features)[0] == pytest.approx(expected)


def test_accuracy_on_held_out_documents(spark, sample_source):
    scores = collect_by_id(queries.quality_scores(spark, sample_source))
    held_out = [
        row
        for row in load_rows(sample_source, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        > 0.97
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in scores.values())


def test_learns_nonlinear_word_metadata_interactions(spark):
    rows = [
        (doc_id, ["apple", "stone"][doc_id % 2], [None, "b"][doc_id // 2 % 2])
        for doc_id in range(80)
    ]
    documents = spark.createDataFrame(rows, f"{DOCUMENT_SCHEMA}, kind string")
    labels = spark.createDataFrame(
        [(doc_id, (doc_id + doc_id // 2) % 2) for doc_id in range(80)], LABEL_SCHEMA
    )
    model = quality.train_quality(documents, labels, [F.col("kind")])
    scores = collect_by_id(quality.score_quality(documents, model, [F.col("kind")]))
    assert [scores[doc_id]["score"] for doc_id in range(4)] == pytest.approx(
        [0, 1, 1, 0], abs=0.1
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
        (5, generate_text(200_000, 0)),
    ]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    labels = spark.createDataFrame(
        [(1, 0), (2, 0), (3, None), (4, 1), (4, 1), (5, 1), (None, 0), (99, 7)],
        LABEL_SCHEMA,
    )
    model = quality.train_quality(documents, labels, max_bytes=1000)
    scores = [
        row["score"] for row in collect_rows(quality.score_quality(documents, model))
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.5 < scores[3] == scores[4]

    untrained_model = quality.train_quality(documents.limit(0), labels)
    assert {
        row["score"]
        for row in collect_rows(quality.score_quality(documents, untrained_model))
    } == {0.5}
    assert quality.score_quality(documents.limit(0), model).isEmpty()
