"""Shared classifier utilities: bounded sampling of labelled documents, an optimiser and distributed inference."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.arrays import slice_batches
from tillwork.sources.scratch import materialize, scratch_step

# A model is a dict of named arrays whose sizes are independent of the data. It can be saved with ``numpy.savez``.
Model = dict[str, np.ndarray]

MAX_SAMPLE_BYTES = 2**25
NUM_FOLDS = 5


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 20% evaluation holdout. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def sample_labelled_examples(
    examples: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False
) -> pa.Table:
    """Sample up to ``max_rows`` untruncated examples with their ``label``, limited to ``max_bytes`` of total ``text``.

    Sampling uses a hash of ``doc_id``, so it is independent of partitioning. If ``balanced``, each label gets at most
    half of ``max_rows``. Labels other than 0 and 1 are ignored, an id with both is labelled 1, and ids are
    deduplicated.
    """
    labelled = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    labelled = labelled.groupBy("doc_id").agg(F.max("label").alias("label"))
    labelled = labelled.join(examples.select("doc_id").distinct(), "doc_id", "semi")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    if balanced:
        neg, pos = (
            labelled.filter(F.col("label") == label)
            .orderBy(*order)
            .limit(max_rows // 2)
            for label in (0, 1)
        )
        sampled_labels = neg.union(pos)
    else:
        sampled_labels = labelled.orderBy(*order).limit(max_rows)
    with scratch_step(examples.sparkSession):
        joined = examples.join(F.broadcast(sampled_labels), "doc_id")
        sample = materialize(
            joined.groupBy("doc_id")
            .agg(F.min(F.struct("*")).alias("row"))
            .select("row.*")
        )
        oversized_ids = []
        for doc_id, size in (
            sample.select("doc_id", F.octet_length("text"))
            .orderBy(*order)
            .limit(max_rows)
            .collect()
        ):
            if size <= max_bytes:
                max_bytes -= size
            else:
                oversized_ids.append(doc_id)
        return (
            sample.filter(~F.col("doc_id").isin(oversized_ids))
            .toArrow()
            .sort_by("doc_id")
            .combine_chunks()
        )


def probability(
    spark: SparkSession,
    model: Model,
    logits_fn: Callable[[Model, pa.RecordBatch], np.ndarray],
    **inputs: Column
) -> Column:
    """Predict a probability per row. ``logits_fn`` receives batches of ``inputs``, which must include ``text``."""
    model_bc = spark.sparkContext.broadcast(dict(model))
    names = list(inputs)

    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        logits = [
            logits_fn(model_bc.value, batch)
            for batch in slice_batches([pa.record_batch(list(columns), names)])
        ]
        return pa.array(sigmoid(np.concatenate([np.empty(0), *logits])))

    return score(*inputs.values())


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return np.tanh(values * 0.5) * 0.5 + 0.5


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015) with the default decay rates."""

    def __init__(self, model: Model, learning_rate: float):
        self._model, self._rate = model, learning_rate
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def step(self, gradients: Model) -> None:
        """Update each parameter that has a gradient, in place."""
        self._steps += 1
        step_size = (
            self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            avg, avg_sq = self._moments.get(name, (0.0, 0.0))
            avg, avg_sq = self._moments[name] = (
                0.9 * avg + 0.1 * gradient,
                0.999 * avg_sq + 0.001 * gradient**2,
            )
            self._model[name] -= step_size * avg / (np.sqrt(avg_sq) + 1e-8)
