"""Tests for the toxicity classifier: gradients, held-out accuracy and edge cases."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load_rows, get_physical_plan, collect_rows
from tillwork.llm import queries, toxicity
from tillwork.llm.recurrent import GruForwardPass, init_weights
from tillwork.llm.training import sample_labelled_examples

# Synthetic toxic example.
TOXIC_TEXT = "you worthless idiot"


@pytest.fixture(scope="module")
def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def model(spark, source):
    documents = spark.read.parquet(f"{source}/documents.parquet")
    return toxicity.train_toxicity(
        documents, queries.read_training_labels(spark, source, "toxic")
    )


def test_gradients_match_finite_differences_and_padding_has_no_effect():
    rng = np.random.default_rng(0)
    weights = {
        name: 5 * values.astype(float)
        for name, values in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 1, 3]
    logit_grads = rng.normal(size=3)
    forward_pass = GruForwardPass(weights, inputs, mask)
    assert forward_pass.logits[2] == pytest.approx(
        GruForwardPass(weights, inputs[:3, 2:], mask[:3, 2:]).logits[0]
    )
    weight_grads, input_grads = forward_pass.gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_grad = (
                (GruForwardPass(weights, inputs, mask).logits - forward_pass.logits)
                @ logit_grads
                / 1e-7
            )
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_recall_and_false_positive_rate_on_held_out_documents(spark, source, model):
    scores = collect_by_id(
        toxicity.score_toxicity(
            spark.read.parquet(f"{source}/documents.parquet"), model
        )
    )
    held_out = [
        row
        for row in load_rows(source, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    ]
    clean, toxic = (
        [scores[row["doc_id"]]["score"] for row in held_out if row["toxic"] == label]
        for label in (0, 1)
    )
    assert (
        np.mean(np.array(toxic) >= 0.5) > 0.85
        and np.mean(np.array(clean) >= 0.5) < 0.01
    )


def test_detects_toxicity_at_any_position_in_long_text(spark, model):
    positions = [0, *range(20, 35), 5000, 10_000]
    filler = ["the", "and", "of", "to"] * 2500
    texts = [
        "so WORTHLESSLY idiotic!",
        *(" ".join([*filler[:pos], TOXIC_TEXT, *filler[pos:]]) for pos in positions),
    ]
    scores = toxicity.score_toxicity(
        create_documents_df(spark, [" ".join(filler), *texts]), model
    )
    assert [row["score"] >= 0.5 for row in collect_rows(scores)] == [
        False,
        *[True] * len(texts),
    ]
    assert "Exchange" not in get_physical_plan(scores)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "the"),
        (4, "the"),
        (None, "😀" * 300_000),
    ]
    rows += [(None, TOXIC_TEXT), (4, TOXIC_TEXT)]
    documents = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    scores = [
        row["score"] for row in collect_rows(toxicity.score_toxicity(documents, model))
    ]
    assert scores[:3] == pytest.approx([scores[0]] * 3) and all(
        0 <= score <= 1 for score in scores
    )
    assert_same_rows(
        collect_rows(toxicity.drop_toxic(documents, model)),
        collect_rows(documents)[:-2],
    )
    assert toxicity.drop_toxic(documents.limit(0), model).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5 == 0]
    documents = create_documents_df(
        spark,
        [TOXIC_TEXT if i in held_out_ids else f"plain text {i}" for i in range(200)],
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = documents.select(
        "doc_id", F.col("doc_id").isin(held_out_ids).cast("int").alias("toxic")
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    scores = collect_rows(queries.toxicity_scores(spark, str(tmp_path)))
    assert sorted(row["doc_id"] for row in scores if row["held_out"]) == held_out_ids
    assert not any(row["predicted"] for row in scores)


def test_handles_empty_training_data(spark):
    documents = spark.createDataFrame([], DOCUMENT_SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, label int")
    untrained_model = toxicity.train_toxicity(documents, labels)
    assert (
        toxicity.drop_toxic(
            create_documents_df(spark, [TOXIC_TEXT]), untrained_model
        ).count()
        == 1
    )


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    documents = create_documents_df(
        spark, ["x" * (10**4 if i % 9 == 0 else 10) for i in range(300)]
    )
    label = F.when(F.col("id") % 10 == 1, 1).when(F.col("id") % 10 > 1, 0)
    labels = spark.range(900).select(F.col("id").alias("doc_id"), label.alias("label"))
    first, second = (
        sample_labelled_examples(
            df, labels.union(labels), max_rows=40, max_bytes=1000, balanced=True
        ).to_pydict()
        for df in (documents, documents.union(documents).repartition(5))
    )
    assert first == second and set(first["text"]) == {"x" * 10}
    assert all(12 <= first["label"].count(label) <= 20 for label in (0, 1))
