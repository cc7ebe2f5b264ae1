"""Partitioned, sorted file layouts that replace indexes with partition pruning and row group skipping.

Data is partitioned by month or hash bucket, never by raw value. Raw partition values would turn empty strings into
nulls, merge values that differ only in case on some file systems, and create an unbounded number of partitions.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillwork.schema import Table

PARTITION_COLUMN = "folder"


@dataclass(frozen=True)
class Layout:
    """A table layout partitioned on one column and sorted within partitions by the lookup columns."""

    table: Table
    folders_by: str
    sorted_by: tuple[str, ...]
    buckets: int = 16

    def folder_of(self, value: Column) -> Column:
        if isinstance(self.table.field(self.folders_by).type, DateType):
            return F.year(value) * 100 + F.month(value)
        return F.pmod(F.hash(value), F.lit(self.buckets))


def write_clustered(df: DataFrame, layout: Layout, folder: str) -> None:
    """Write a full clustered copy of a table to ``folder/<table name>``, overwriting any existing copy.

    The primary key is the last sort column, so rows with a skewed value are spread across multiple write tasks.
    """
    sort_cols = [PARTITION_COLUMN, *layout.sorted_by, layout.table.key]
    output_df = df.withColumn(
        PARTITION_COLUMN, layout.folder_of(F.col(layout.folders_by))
    )
    writer = (
        output_df.repartitionByRange(*sort_cols).sortWithinPartitions(sort_cols).write
    )
    writer.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(
        f"{folder}/{layout.table.name}"
    )


def read_clustered(
    spark: SparkSession, layout: Layout, folder: str, **filters: str | tuple[date, date]
) -> DataFrame:
    """Read a clustered table, filtering columns by exact string match or inclusive date range."""
    df = spark.read.schema(
        layout.table.schema.add(PARTITION_COLUMN, "integer")
    ).parquet(f"{folder}/{layout.table.name}")
    for column, value in filters.items():
        low, high = map(F.lit, value if isinstance(value, tuple) else (value, value))
        df = df.filter(
            F.col(column).between(low, high)
            if isinstance(value, tuple)
            else F.col(column) == value
        )
        if column == layout.folders_by:
            df = df.filter(
                F.col(PARTITION_COLUMN).between(
                    layout.folder_of(low), layout.folder_of(high)
                )
            )
    return df.drop(PARTITION_COLUMN)
