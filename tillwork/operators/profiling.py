"""Profiling of flat tables: schema, missing values and duplicates. Null and NaN count as missing and compare equal."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwork.functions.missing import nan_to_null, named, null_to_zero
from tillwork.operators.frames import aggregate_to_rows, without_nan
from tillwork.operators.joins import lookup, materialize_for_join


def _describe_column(position: int, field: StructField) -> dict:
    return {
        "position": position,
        "column_name": field.name,
        "data_type": field.dataType.simpleString(),
    }


def column_types(df: DataFrame) -> DataFrame:
    """Return each column's position, name and type without scanning the data."""
    columns = [
        _describe_column(position, field) for position, field in enumerate(df.schema, 1)
    ]
    return df.sparkSession.createDataFrame(
        columns, "position int, column_name string, data_type string"
    )


def profile(df: DataFrame) -> DataFrame:
    """Return each column's position, name, type and counts of present and missing values, in one pass."""
    row_count = F.count("*")

    def profile_column(position: int, field: StructField) -> dict:
        present_count = F.count(nan_to_null(field))
        counts = {
            "present_count": present_count,
            "missing_count": row_count - present_count,
            "row_count": row_count,
        }
        return _describe_column(position, field) | counts

    return aggregate_to_rows(
        df,
        (
            profile_column(position, field)
            for position, field in enumerate(df.schema, 1)
        ),
    )


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the counts of rows, columns and missing cells."""
    return profile(df).agg(
        F.max("row_count").alias("row_count"),
        F.max("position").alias("column_count"),
        F.sum("missing_count").alias("missing_cells"),
    )


def compare_missing_counts(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Count each column's missing values before and after a cleaning transform, in one pass.

    The transform must preserve every row and pass through unknown columns.
    """
    cleaned_df = transform(
        df.withColumn(
            "_gaps", F.array(*(F.isnull(nan_to_null(field)) for field in df.schema))
        )
    )

    def compare_column(index: int, name: str) -> dict:
        return {
            "position": index + 1,
            "column_name": name,
            "missing_before": F.count_if(F.col("_gaps")[index]),
            "missing_after": F.count_if(F.isnull(nan_to_null(cleaned_df.schema[name]))),
        }

    return aggregate_to_rows(
        cleaned_df,
        (compare_column(index, name) for index, name in enumerate(df.columns)),
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows sorted by all columns, missing values last, so storage order does not affect the result."""
    return (
        without_nan(df)
        .orderBy(*(named(name).asc_nulls_last() for name in df.columns))
        .limit(num_rows)
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each row that occurs more than once, with its number of ``extra_copies``.

    Hashes are counted first, so only rows with a duplicate hash are shuffled and compared in full.
    """
    columns = list(map(named, df.columns))
    hashed_df = without_nan(df).withColumn("_hash", F.xxhash64(*columns))
    duplicate_hashes = materialize_for_join(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    duplicate_counts = (
        lookup(hashed_df, duplicate_hashes, "_hash", "semi")
        .groupBy(columns)
        .agg((F.count("*") - 1).alias("extra_copies"))
    )
    return duplicate_counts.filter(F.col("extra_copies") > 0)


def _row_digest(stage: int, schema: StructType) -> Column:
    """Build a row's missing count and 128-bit fingerprint. Spark's hashes skip nulls, so null flags are hashed too."""
    values = [nan_to_null(field) for field in schema]
    null_flags = [F.isnull(value) for value in values]
    return F.struct(
        F.lit(stage).alias("stage"),
        F.size(F.array_remove(F.array(*null_flags), False)).alias("gaps"),
        F.xxhash64(*null_flags, *values).alias("high"),
        F.xxhash64(*reversed(values), *null_flags).alias("low"),
    )


def summarize_stages(
    df: DataFrame, stages: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the stages in order and count rows, columns, missing cells and duplicate rows after each.

    Each stage must preserve every row and pass through unknown columns. The table is scanned once for all stages, and
    only fingerprints are shuffled. With 10**12 rows, the probability of a collision is about 10**-15.
    """
    digest_columns, column_counts = [], []
    for stage, transform in enumerate(stages.values()):
        df = transform(df)
        schema = df.drop(*digest_columns).schema
        digest_columns.append(f"_digest_{stage}")
        column_counts.append(len(schema))
        df = df.withColumn(digest_columns[-1], _row_digest(stage, schema))
    digest_counts = (
        df.select(F.inline(F.array(*digest_columns)))
        .groupBy("stage", "gaps", "high", "low")
        .count()
    )

    def summarize_stage(stage: int, name: str) -> dict:
        occurrences = F.when(F.col("stage") == stage, F.col("count"))
        return {
            "stage": name,
            "row_count": null_to_zero(F.sum(occurrences)),
            "column_count": column_counts[stage],
            "missing_cells": null_to_zero(F.sum(occurrences * F.col("gaps"))),
            "duplicate_rows": null_to_zero(F.sum(occurrences - 1)),
        }

    return aggregate_to_rows(
        digest_counts,
        (summarize_stage(stage, name) for stage, name in enumerate(stages)),
    )
