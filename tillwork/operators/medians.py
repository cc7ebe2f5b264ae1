"""Scalable exact medians. Spark's built-in ``median`` holds all of a group's distinct values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.missing import nan_to_null
from tillwork.operators.joins import lookup
from tillwork.operators.slices import with_prefix_sum
from tillwork.sources.scratch import materialize

# Maximum number of distinct values to hold in a single task.
VALUES_PER_TASK = 200_000


def group_medians(
    df: DataFrame, column: str, group_by: str, *, values_per_task: int = VALUES_PER_TASK
) -> DataFrame:
    """Compute the ``median`` of each group with non-missing values: the middle value, or the mean of the middle two.

    Value frequencies are counted first. If many distinct values remain, ranking is distributed across tasks.
    """
    values = df.select(
        group_by, nan_to_null(df.schema[column]).cast("double").alias("_value")
    )
    counts = materialize(
        values.dropna(subset="_value")
        .groupBy(group_by, "_value")
        .agg(F.count("*").alias("_count"))
    )
    if counts.count() <= values_per_task:
        return counts.groupBy(group_by).agg(
            F.percentile("_value", 0.5, F.col("_count")).alias("median")
        )

    totals = counts.groupBy(F.struct(group_by).alias("_group")).agg(
        F.sum("_count").alias("_total")
    )
    ranked_df = with_prefix_sum(counts, [group_by], "_value", "_count").withColumn(
        "_group", F.struct(group_by)
    )
    preceding_count = F.col("total_before")
    cumulative_count = F.col("total_before") + F.col("_count")
    middle_values = lookup(ranked_df, totals, "_group").filter(
        F.col("_total").between(2 * preceding_count, 2 * cumulative_count)
    )
    return middle_values.groupBy(group_by).agg(
        (F.min("_value") / 2 + F.max("_value") / 2).alias("median")
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the median of each column's non-missing values in one pass. Columns without any map to None."""
    values = F.array(*(nan_to_null(df.schema[name]).cast("double") for name in columns))
    unpivoted_df = df.select(F.posexplode(values).alias("position", "value"))
    medians = dict(group_medians(unpivoted_df, "value", "position").collect())
    return {name: medians.get(position) for position, name in enumerate(columns)}
