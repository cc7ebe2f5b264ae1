"""Approximate aggregations using mergeable sketches, which run in one pass and fixed memory without shuffling rows."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.functions.missing import nan_to_null, named
from tillwork.operators.frames import aggregate_to_rows

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of the total row count.
_COUNTERS_PER_HEAVY_VALUE = 32


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch, hashing first to support all types and empty strings."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def estimate_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    return aggregate_to_rows(
        df,
        (
            {
                "column_name": name,
                "non_null_count": F.count(named(name)),
                "approx_distinct": F.hll_sketch_estimate(distinct_sketch(named(name))),
            }
            for name in df.columns
        ),
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the value count and approximate quantile for each column and percentile.

    Nulls and NaNs are ignored. Each estimate is a value from the column, with no interpolation.
    """
    values = {name: nan_to_null(df.schema[name]).cast("double") for name in columns}
    probabilities = [percentile / 100 for percentile in percentiles]
    column_stats = aggregate_to_rows(
        df,
        (
            {
                "column_name": name,
                "known_count": F.count(value),
                "estimates": F.percentile_approx(
                    value, probabilities, _QUANTILE_ACCURACY
                ),
            }
            for name, value in values.items()
        ),
    )
    return column_stats.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("position", "percent")
    ).select(
        "column_name",
        "percent",
        "known_count",
        F.get("estimates", "position").alias("estimate"),
    )


def heavy_hitters(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return the values found in at least ``min_share`` of the rows, as ``value``, ``approx_rows`` and ``total_rows``.

    There are no false negatives, but values with a frequency as low as two thirds of ``min_share`` may be included.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(_COUNTERS_PER_HEAVY_VALUE / min_share)
    summary = df.select(value.alias("value")).agg(
        F.expr(f"approx_top_k(value, {top_k}, {num_counters})").alias("leaders"),
        F.count("*").alias("total_rows"),
    )
    top_values = summary.select(
        F.inline("leaders").alias("value", "approx_rows"), "total_rows"
    )
    return top_values.filter(
        F.col("approx_rows") >= F.col("total_rows") * (min_share - 3.5 / num_counters)
    )
