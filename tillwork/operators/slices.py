"""Skew-tolerant ordered operations on groups of any size.

A window function processes each group in a single task. Range-partitioned slices spread a large group across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero
from tillwork.sources.scratch import materialize


def assign_slices(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition by ``keys`` and ``order_cols`` into similarly sized slices, adding the partition ID as ``slice``.

    A small group fits in one slice, while a large one spans consecutive slices. The range boundaries come from a
    sample, so the result is materialized to keep them stable.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "slice", F.spark_partition_id()
        )
    )


def with_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``value_col`` within each group.

    ``order_col`` must be unique within a group.
    """
    return with_sliced_prefix_sum(
        assign_slices(df, keys, [order_col]), keys, [order_col], value_col
    ).drop("slice")


def with_sliced_prefix_sum(
    sliced: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add the same prefix sum as ``with_prefix_sum`` to rows already partitioned by ``assign_slices``."""

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    slice_key = F.struct(*keys, "slice")
    # At most one group spans each slice boundary, so there are fewer offset rows than slices.
    offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum(value_col).alias(value_col))
        .select(
            slice_key.alias("_part"),
            sum_preceding(Window.partitionBy(*keys).orderBy("slice")).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    local_sum = sum_preceding(Window.partitionBy(*keys, "slice").orderBy(*order_cols))
    return (
        sliced.withColumn("_part", slice_key)
        .join(F.broadcast(offsets), "_part", "left")
        .select(
            *sliced.columns,
            (null_to_zero("_carried") + null_to_zero(local_sum)).alias("total_before")
        )
    )
