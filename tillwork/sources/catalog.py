"""Register tables in the Spark catalog so they can be queried with SQL."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillwork.operators.frames import aggregate_to_rows
from tillwork.schema import Field, Table
from tillwork.sources.files import qualify_path
from tillwork.sources.tables import save


def _sql_literal(value: bool | int | str) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value).lower()


def _column_definition(field: Field) -> str:
    default_clause = (
        "" if field.default is None else f" DEFAULT {_sql_literal(field.default)}"
    )
    return f"{field.name} {field.type.simpleString()}{default_clause}"


def use_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it does not exist, set it as the current database, and return its location."""
    if not re.fullmatch(r"\w+", name):
        raise ValueError(
            f"A database name may hold only letters, digits and underscores, unlike {name!r}."
        )
    location = location and qualify_path(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}`"
        + (f" LOCATION {_sql_literal(location)}" if location else "")
    )
    actual_location = (
        spark.sql(f"DESCRIBE DATABASE `{name}`")
        .filter("info_name = 'Location'")
        .first()
        .info_value
    )
    if location and location != qualify_path(spark, actual_location):
        raise ValueError(f"The database {name} already exists at {actual_location}.")
    spark.catalog.setCurrentDatabase(name)
    return actual_location


class BucketSpec(NamedTuple):
    """Bucketing column and bucket count. Tables with the same spec join on that column without a shuffle."""

    column: str
    number: int


def load_table(
    df: DataFrame,
    table: Table,
    database: str,
    location: str,
    buckets: BucketSpec | None,
) -> DataFrame:
    """Overwrite an external table, register it with its types and defaults, verify the row count, and return it.

    The files are written before ``CREATE TABLE`` because ``INSERT`` would fail on any string over its VARCHAR length.
    """
    spark = df.sparkSession
    name = f"`{database}`.{table.name}"
    path = f"{location}/{table.name}.parquet"
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{name} was not made by this job, and replacing it could delete its data."
        )
    df = df.select(table.columns)
    if buckets:
        # Rebalancing keeps the file count per bucket low while splitting skewed buckets across tasks.
        bucket_id = F.pmod(F.hash(buckets.column), F.lit(buckets.number))
        writer = (
            df.withColumn("_bucket", bucket_id)
            .hint("rebalance", "_bucket")
            .drop("_bucket")
            .write
        )
        writer.bucketBy(buckets.number, buckets.column).saveAsTable(
            name, "parquet", "overwrite", path=path
        )
    else:
        save(df, location, table.name)

    column_ddl = ", ".join(map(_column_definition, table.fields))
    bucket_clause = (
        f"CLUSTERED BY ({buckets.column}) INTO {buckets.number} BUCKETS"
        if buckets
        else ""
    )
    # Dropping an external table removes its metadata but keeps its data files.
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({column_ddl}) USING parquet {bucket_clause} LOCATION {_sql_literal(path)}"
    )
    loaded_df = spark.table(name)
    if loaded_df.count() != df.count():
        raise RuntimeError(f"{name} does not hold as many rows as were loaded.")
    return loaded_df


def describe_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return the catalog data type, default value, row count and null count for each column of a table."""

    def describe_column(position: int, field: StructField) -> dict:
        default = field.metadata.get("CURRENT_DEFAULT")
        return {
            "table_name": table_name,
            "column_name": field.name,
            "position": position,
            "data_type": field.metadata.get(
                "__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString()
            ),
            "default_value": F.lit(default and default.strip("'")).cast("string"),
            "row_count": F.count("*"),
            "null_count": F.count_if(F.isnull(field.name)),
        }

    return aggregate_to_rows(
        df,
        (
            describe_column(position, field)
            for position, field in enumerate(df.schema, 1)
        ),
    )
