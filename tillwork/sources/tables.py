"""Read input tables and save results.

A *source* is either a directory containing each table as ``<name>.parquet``, or ``catalog:<database>``.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwork.schema import Table
from tillwork.session import run_concurrently
from tillwork.shop import SCHEMAS
from tillwork.sources.files import require_disjoint_paths
from tillwork.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from the source. An explicit schema avoids a schema inference job."""
    if source.startswith(CATALOG_PREFIX):
        return spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet")


def read_tables_with_dependencies(
    spark: SparkSession, source: str, *tables: Table
) -> dict[Table, DataFrame]:
    """Read the given tables and the tables their foreign keys reference."""
    parent_tables = [
        field.references for table in tables for field in table.foreign_keys
    ]
    return {
        table: read_table(spark, source, table.name)
        for table in dict.fromkeys([*tables, *parent_tables])
    }


def read_messages(
    spark: SparkSession, source: str, feed: str, *columns: str
) -> DataFrame:
    """Read a feed's deduplicated messages, selecting ``row_id`` and the given columns, or all columns by default.

    Redelivered messages are exact duplicates, so ``distinct`` removes them, mostly before the shuffle.
    """
    messages = read_table(spark, source, feed)
    return (messages.select("row_id", *columns) if columns else messages).distinct()


def resolve_output_dir(spark: SparkSession, source: str, output: str | None) -> str:
    """Return a job's output directory, defaulting to a scratch path that lasts as long as the application."""
    if output is None:
        return new_scratch_path(spark, "output")
    if source.startswith(CATALOG_PREFIX):
        source = spark.catalog.getDatabase(
            source.removeprefix(CATALOG_PREFIX)
        ).locationUri
    require_disjoint_paths(spark, source, output)
    return output


def save(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a table as Parquet, overwriting any previous result of the same name, and return the saved rows."""
    path = f"{folder}/{name}.parquet"
    rows.write.mode("overwrite").parquet(path)
    log.info("Saved %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def save_all(
    spark: SparkSession, folder: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write multiple tables concurrently using ``save``."""
    saved_dfs = run_concurrently(
        spark, (partial(save, df, folder, name) for name, df in tables.items())
    )
    return dict(zip(tables, saved_dfs))
