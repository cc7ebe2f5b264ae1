"""Merge-on-read upserts for tables that change little between versions, stored as deltas with periodic compaction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwork.sources.publishing import PublishedSnapshot

# Compaction interval in versions. Periodically writing the full table bounds the number of files a reader opens.
WHOLE_EVERY = 16


def prepare_upsert(
    updates_df: DataFrame, snapshot: PublishedSnapshot, table_name: str, key: str
) -> dict[str, DataFrame]:
    """Return the data to publish to upsert rows by key: a delta, or the full table when compaction is due."""
    version = len(snapshot.numbers)
    if version and version % WHOLE_EVERY == 0:
        unchanged_df = read_upserted_table(snapshot, table_name, key).join(
            updates_df, key, "anti"
        )
        updates_df = updates_df.unionByName(unchanged_df).hint("rebalance")
    return {table_name: updates_df.withColumn("publication", F.lit(version))}


def read_upserted_table(
    snapshot: PublishedSnapshot, table_name: str, key: str
) -> DataFrame:
    """Return the latest row for each key of a table published with ``prepare_upsert``."""
    base_version, *delta_versions = snapshot.numbers[
        snapshot.numbers[-1] // WHOLE_EVERY * WHOLE_EVERY :
    ]
    base_df = snapshot.read(table_name, [base_version]).drop("publication")
    if not delta_versions:
        return base_df
    deltas_df = snapshot.read(table_name, delta_versions)
    recency_rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("publication"))
    )
    latest_df = (
        deltas_df.withColumn("age", recency_rank)
        .filter(F.col("age") == 1)
        .select(base_df.columns)
    )
    return latest_df.unionByName(base_df.join(deltas_df, key, "anti"))
