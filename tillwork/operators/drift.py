"""Measure drift in missing value rates and value distributions between two tables with the same columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.missing import named
from tillwork.operators.frames import aggregate_to_rows, without_nan
from tillwork.operators.slices import with_prefix_sum
from tillwork.sources.scratch import materialize


def compute_column_drift(
    first: DataFrame,
    second: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Return each column's missing rate in both tables and the ``distance`` (0 to 1) between its non-null distributions.

    The distance is the Kolmogorov-Smirnov statistic for ``numeric_cols`` and the total variation distance for
    ``categorical_cols``. It is null for other columns, and when either table has no values in the column. Values are
    counted before the shuffle, and proportions are compared exactly.
    """
    combined = without_nan(
        first.withColumn("_first", F.lit(True)).unionByName(
            second.withColumn("_first", F.lit(False))
        )
    )
    in_first = F.col("_first")
    in_second = ~F.col("_first")

    def build_null_stats(name: str) -> dict:
        stats = {"column_name": name}
        for side, in_side in (("first", in_first), ("second", in_second)):
            stats[f"{side}_known"] = F.count_if(in_side & named(name).isNotNull()).cast(
                "decimal(15,0)"
            )
            stats[f"{side}_missing"] = F.avg(
                F.when(in_side, named(name).isNull().cast("int"))
            )
        return stats

    column_stats = materialize(
        aggregate_to_rows(combined, map(build_null_stats, first.columns))
    )

    def compute_frequency_diffs(columns: Sequence[str], value_type: str) -> DataFrame:
        """Return each value's difference in relative frequency (first minus second), scaled by both non-null counts."""
        value_map = F.create_map(
            *(
                expr
                for name in columns
                for expr in (F.lit(name), named(name).cast(value_type))
            )
        )
        counts = (
            combined.select(
                in_first,
                F.explode(value_map.cast(f"map<string, {value_type}>")).alias(
                    "column_name", "value"
                ),
            )
            .dropna()
            .groupBy("column_name", "value")
            .agg(
                F.count_if(in_first).alias("here"), F.count_if(in_second).alias("there")
            )
        )
        scaled_diff = F.expr("here * second_known - there * first_known AS surplus")
        return counts.join(F.broadcast(column_stats), "column_name").select(
            "column_name", "value", scaled_diff
        )

    cdf_diffs = with_prefix_sum(
        materialize(compute_frequency_diffs(numeric_cols, "double")),
        ["column_name"],
        "value",
        "surplus",
    )
    scaled_ks = cdf_diffs.groupBy("column_name").agg(
        F.max(F.abs("total_before")).cast("double").alias("gap")
    )
    scaled_tvd = (
        compute_frequency_diffs(categorical_cols, "string")
        .groupBy("column_name")
        .agg(F.sum(F.abs("surplus")).cast("double") / 2)
    )
    distance = F.try_divide(
        "gap", (F.col("first_known") * F.col("second_known")).cast("double")
    )
    return column_stats.join(scaled_ks.union(scaled_tvd), "column_name", "left").select(
        "column_name", "first_missing", "second_missing", distance.alias("distance")
    )
