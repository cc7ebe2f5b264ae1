"""Admission control for atomic batches, equivalent to serial execution in ``batch_id`` order.

A batch is described by its rows' *claims*. A claim consumes an ``amount`` of a resource, identified by ``resource`` and
``key``, with a limited ``capacity``: 1 for a unique key, or a product's stock. A claim with a null amount is a
dependency: it consumes nothing but requires the same batch or an earlier one to have consumed the resource, as an item
requires its order. A batch succeeds if all its claims do, and a failed batch consumes nothing.

Most resources are uncontested, so their claims are filtered out up front. The rest are resolved in parallel passes. A
batch fails if a claim exceeds the remaining capacity, and succeeds if its claims fit even when every earlier pending
batch succeeds. Dependency chains between batches stall these passes, so the remainder is split into independent groups
that run in parallel, each resolved sequentially. A large group is written once, partitioned into segments of batches
(the ``stretch`` column). Only consumed amounts carry over to the next segment that needs them, keeping the work linear.
"""

import logging
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero
from tillwork.operators.components import connected_components
from tillwork.operators.frames import map_partitions_in_order
from tillwork.operators.joins import lookup, materialize_for_join
from tillwork.operators.slices import with_prefix_sum
from tillwork.sources.files import exists
from tillwork.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    drop_materialized,
    new_scratch_path,
    scratch_step,
)

log = logging.getLogger(__name__)

# Target number of claims from one group that a task processes at a time. The upper bound is twice this.
CLAIMS_PER_TASK = 200_000

# A pass is slow if it leaves more than this fraction of claims pending. Iteration stops after this many slow passes.
_SLOW_SHARE = 0.75
_SLOW_PASSES = 3

_THING = ["resource", "key"]
_DEMAND = ["batch_id", *_THING, "amount", "capacity"]


def build_claims(
    df: DataFrame,
    resource: str,
    column: str,
    key: Column | None = None,
    *,
    amount: Column | int | None = 1,
    capacity: Column | int = 1,
) -> DataFrame:
    """Build a claim for each row where ``column`` is not null. Claims resolved together must share a key type."""
    quantity_cols = (F.lit(quantity).cast("long") for quantity in (amount, capacity))
    demand_cols = [
        "batch_id",
        F.lit(resource),
        column if key is None else key,
        *quantity_cols,
    ]
    claims = df.filter(F.isnotnull(column)).select(
        "row_id", F.col(column).cast("string"), *demand_cols
    )
    return claims.toDF("row_id", "value", *_DEMAND)


def contested_claims(claims: DataFrame) -> DataFrame:
    """Materialize the claims on resources that are oversubscribed or have dependents. Only these can be rejected."""
    # Clamp each amount to just above the capacity so that extreme values cannot overflow the sum.
    demand = F.sum(
        F.greatest(F.least(null_to_zero("amount"), F.col("capacity") + 1), F.lit(0))
    )
    totals = claims.groupBy(_THING).agg(
        ((demand > F.min("capacity")) | F.some(F.isnull("amount"))).alias("contested")
    )
    return materialize(
        lookup(
            claims,
            materialize_for_join(totals.filter("contested").select(_THING)),
            _THING,
            "semi",
        )
    )


def find_rejected_claims(contested: DataFrame, doomed: DataFrame) -> DataFrame:
    """Return the ``contested_claims`` that cannot be satisfied when batches are applied in order.

    A batch succeeds unless it has such a claim or its ``batch_id`` is in ``doomed``, the batches already known to fail.
    Those may have arbitrary amounts and consume nothing, but are still evaluated like the others. ``lost_to_earlier``
    flags the claims that would have been satisfied had no earlier batch succeeded.
    """
    total_amount = F.sum(F.col("amount").cast("decimal(20,0)")).alias("amount")
    fits_one_task = contested.count() <= CLAIMS_PER_TASK
    if fits_one_task:
        contested = contested.coalesce(1)
    demands = contested.groupBy("batch_id", *_THING, "capacity").agg(total_amount)
    doomed = doomed.select("batch_id").distinct()
    candidates = lookup(demands, doomed, "batch_id", "anti", keys_like=contested)
    candidates = candidates.withColumn(
        "amount", null_to_zero(F.col("amount").try_cast("long"))
    ).select(_DEMAND)
    if fits_one_task:
        newly_failed = _resolve_as_single_group(candidates)
    else:
        newly_failed = materialize_with_cleanup(
            contested.sparkSession, partial(_find_failed_batches, candidates)
        )
    failed_batches = materialize(
        doomed.union(newly_failed).withColumn("failed", F.lit(True))
    )

    outcomes = lookup(demands, failed_batches, "batch_id", "left", keys_like=contested)
    outcomes = outcomes.withColumn(
        "taken", F.when(F.isnull("failed"), F.col("amount").try_cast("long"))
    )
    if fits_one_task:
        preceding_window = (
            Window.partitionBy(_THING)
            .orderBy("batch_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        outcomes = outcomes.withColumn(
            "total_before", null_to_zero(F.sum("taken").over(preceding_window))
        )
    else:
        outcomes = with_prefix_sum(outcomes, _THING, "batch_id", "taken")
    amount = F.col("amount")
    capacity = F.col("capacity")
    total_before = F.col("total_before")
    rejected = outcomes.filter(
        F.coalesce(total_before + amount > capacity, total_before == 0)
    ).select(
        "batch_id",
        *_THING,
        (amount <= capacity).eqNullSafe(True).alias("lost_to_earlier"),
    )
    join_keys = ["batch_id", *_THING]
    return (
        contested.join(rejected, join_keys)
        if fits_one_task
        else lookup(contested, materialize(rejected), join_keys)
    )


def _find_failed_batches(demands: DataFrame) -> DataFrame:
    """Return the ids of failed batches. Expects one claim per batch and resource, with amount 0 for a dependency."""
    spark = demands.sparkSession
    pending = materialize(demands)
    failures = new_scratch_path(spark, "failures")
    pending_count, slow_passes = pending.count(), 0
    while pending_count > CLAIMS_PER_TASK and slow_passes < _SLOW_PASSES:
        log.info("%d claims are undecided", pending_count)
        previous = pending
        pending = materialize_with_cleanup(
            spark, partial(_resolve_in_parallel, pending, failures)
        )
        drop_materialized(previous)
        previous_count = pending_count
        pending_count = pending.count()
        slow_passes += pending_count > _SLOW_SHARE * previous_count
    if pending_count > CLAIMS_PER_TASK:
        _resolve_segments(_assign_segments(pending), failures)
    else:
        _append_failures(_resolve_as_single_group(pending), failures)
    return spark.read.schema("batch_id long").parquet(failures)


def _append_failures(failed_batches: DataFrame, failures: str) -> None:
    failed_batches.select("batch_id").write.mode("append").parquet(failures)


def _resolve_in_parallel(claims: DataFrame, failures: str) -> DataFrame:
    """Resolve the batches whose outcome does not depend on other pending batches, and record the failures.

    Returns the pending claims, with consumed capacity subtracted and satisfied dependencies removed.
    """
    amount = F.col("amount")
    capacity = F.col("capacity")
    total_before = F.col("total_before")
    candidates = claims.withColumn("hoped", F.when(amount <= capacity, amount))
    outcomes = (
        with_prefix_sum(candidates, _THING, "batch_id", "hoped")
        .groupBy("batch_id")
        .agg(
            F.every((amount > 0) & (total_before + amount <= capacity)).alias(
                "succeeds"
            ),
            F.some(
                F.when(amount == 0, total_before == 0).otherwise(amount > capacity)
            ).alias("fails"),
        )
    )
    resolved = materialize(outcomes.filter("succeeds OR fails"))
    _append_failures(resolved.filter("fails"), failures)
    consumed = (
        lookup(claims, resolved.filter("succeeds"), "batch_id", "semi")
        .filter(amount > 0)
        .groupBy(_THING)
        .agg(F.sum(amount).alias("taken"), F.min("batch_id").alias("taken_by"))
    )
    pending = lookup(
        lookup(claims, resolved, "batch_id", "anti"),
        consumed,
        _THING,
        "left",
        keys_like=claims,
    )
    is_satisfied = (amount == 0) & (F.col("taken_by") < F.col("batch_id")).eqNullSafe(
        True
    )
    return (
        pending.filter(~is_satisfied)
        .withColumn("capacity", capacity - null_to_zero("taken"))
        .select(_DEMAND)
    )


def _assign_segments(claims: DataFrame) -> DataFrame:
    """Add each claim's ``group``, its segment (``stretch``) and the next segment using its resource (``next_stretch``).

    A batch that is too large for one task gets its own odd-numbered segment.
    """
    first_batches = materialize(
        claims.groupBy(_THING).agg(F.min("batch_id").alias("a"))
    )
    groups = connected_components(
        lookup(claims, first_batches, _THING).selectExpr("a", "batch_id b").distinct()
    )
    batch_sizes = (
        claims.groupBy("batch_id")
        .count()
        .join(groups.toDF("batch_id", "group"), "batch_id")
    )
    batch_sizes = materialize(
        batch_sizes.withColumn("room", F.least("count", F.lit(CLAIMS_PER_TASK)))
    )
    segment_id = F.expr(
        f"2 * (total_before div {CLAIMS_PER_TASK}) + int(count > {CLAIMS_PER_TASK}) AS stretch"
    )
    assignments = with_prefix_sum(batch_sizes, ["group"], "batch_id", "room").select(
        "batch_id", "group", segment_id
    )
    segmented = materialize(lookup(claims, materialize(assignments), "batch_id"))
    next_segment = F.lead("stretch").over(Window.partitionBy(_THING).orderBy("stretch"))
    resource_segments = (
        segmented.select(*_THING, "stretch")
        .distinct()
        .withColumn("next_stretch", next_segment)
    )
    return lookup(
        segmented, materialize(resource_segments.dropna()), [*_THING, "stretch"], "left"
    )


def _resolve_segments(claims: DataFrame, failures: str) -> None:
    """Resolve segments in order, processing all groups in parallel, and record the failed batches.

    Each resource's consumed amount is appended to the next segment that claims it, as a row flagged ``carried``.
    """
    spark = claims.sparkSession
    base_path = new_scratch_path(claims.sparkSession, "stretches")
    claims = claims.withColumn("carried", F.lit(False))
    claims.hint("rebalance", "stretch").write.partitionBy("stretch").parquet(base_path)
    max_segment_id = spark.read.parquet(base_path).agg(F.max("stretch")).first()[0]
    for segment_id in range(max_segment_id + 1):
        if not exists(spark, path := f"{base_path}/stretch={segment_id}"):
            continue
        log.info("Playing stretch %d of %d", segment_id, max_segment_id)
        with scratch_step(spark):
            segment = spark.read.schema(claims.drop("stretch").schema).parquet(path)
            failed = (
                _resolve_independent_batches(segment)
                if segment_id % 2
                else _resolve_sequentially(segment.repartition("group"))
            )
            failed = materialize(failed)
            _append_failures(failed, failures)
            consumed = (
                lookup(
                    segment,
                    failed.withColumn("failed", F.lit(True)),
                    "batch_id",
                    "left",
                )
                .groupBy("group", *_THING)
                .agg(
                    F.max("next_stretch").alias("stretch"),
                    F.expr("sum(amount) FILTER (WHERE failed IS NULL) AS amount"),
                    *(F.min(name).alias(name) for name in ("batch_id", "capacity")),
                )
            )
            carryover = consumed.filter(
                "stretch IS NOT NULL AND amount > 0"
            ).withColumn("carried", F.lit(True))
            carryover.write.mode("append").partitionBy("stretch").parquet(base_path)


def _resolve_independent_batches(claims: DataFrame) -> DataFrame:
    """Return the failed batches, assuming no two batches share a resource."""
    is_own_claim = ~F.col("carried")
    total_amount = F.sum("amount")
    is_dependency = F.some(is_own_claim & (F.col("amount") == 0))
    is_rejected = (
        F.when(is_dependency, total_amount == 0)
        .otherwise(total_amount > F.min("capacity"))
        .alias("refused")
    )
    per_resource = claims.groupBy(_THING).agg(
        F.max(F.when(is_own_claim, F.col("batch_id"))).alias("batch_id"), is_rejected
    )
    return per_resource.filter("refused").select("batch_id").distinct()


def _resolve_as_single_group(claims: DataFrame) -> DataFrame:
    return _resolve_sequentially(
        claims.coalesce(1).withColumns({"group": F.lit(0), "carried": F.lit(False)})
    )


def _resolve_sequentially(claims: DataFrame) -> DataFrame:
    """Process each group's batches in order and return those that fail. A group must not span partitions."""

    def resolve_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group_rows in groupby(rows, key=itemgetter(0)):
            consumed = Counter()
            for (is_carryover, batch_id), batch_rows in groupby(
                group_rows, key=itemgetter(1, 2)
            ):
                requested, succeeds = {}, True
                for *_, resource, key, amount, capacity in batch_rows:
                    used = consumed[resource, key]
                    succeeds &= used + amount <= capacity if amount else used > 0
                    requested[resource, key] = amount
                if is_carryover or succeeds:
                    consumed.update(requested)
                else:
                    yield (batch_id,)

    sorted_claims = claims.sortWithinPartitions("group", F.desc("carried"), "batch_id")
    return map_partitions_in_order(
        sorted_claims.select("group", "carried", *_DEMAND),
        resolve_partition,
        "batch_id long",
    )
