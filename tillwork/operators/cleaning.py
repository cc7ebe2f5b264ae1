"""Missing value imputation and deduplication for any flat table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.functions.missing import nan_to_null
from tillwork.operators.frames import without_nan
from tillwork.operators.joins import lookup
from tillwork.operators.medians import column_medians, group_medians


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Remove duplicate rows. Nulls and NaNs are treated as equal, and strings are compared exactly."""
    return without_nan(df).distinct()


def fill_numeric(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Fill missing values with a per-column number. Casts to double, as ``fillna`` would truncate 2.5 to 2."""
    return df.withColumns(
        {
            name: F.coalesce(nan_to_null(df.schema[name]).cast("double"), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in each given column with its exact median. A column with no values stays null."""
    return fill_numeric(df, column_medians(df, columns))


def fill_constant(df: DataFrame, columns: Sequence[str], fill_value: str) -> DataFrame:
    """Fill missing values in ``columns`` with a string. Casts to string, as ``fillna`` would skip other types."""
    return df.withColumns(
        {
            name: F.coalesce(
                nan_to_null(df.schema[name]).cast("string"), F.lit(fill_value)
            )
            for name in columns
        }
    )


def fill_group_median(df: DataFrame, column: str, group_col: str) -> DataFrame:
    """Fill a column's missing values with the group median, falling back to the overall median.

    Adds a ``filled_from`` column containing ``given``, the name of the grouping column, ``overall`` or ``none``.
    """
    sources = {
        "given": nan_to_null(df.schema[column]),
        group_col: F.col("_median"),
        "overall": F.lit(column_medians(df, [column])[column]),
    }
    filled_from = F.coalesce(
        *(F.when(value.isNotNull(), name) for name, value in sources.items()),
        F.lit("none")
    )
    medians = group_medians(df, column, group_col).withColumnRenamed(
        "median", "_median"
    )
    return (
        lookup(df, medians, group_col, "left")
        .withColumns(
            {column: F.coalesce(*sources.values()), "filled_from": filled_from}
        )
        .select(*df.columns, "filled_from")
    )
