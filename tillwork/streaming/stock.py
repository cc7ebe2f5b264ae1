"""Streaming job that tracks warehouse stock levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.registry import job
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.sources.tables import resolve_output_dir, read_table
from tillwork.sources.upserts import read_upserted_table, prepare_upsert
from tillwork.streaming.running import publish_stream, stream_messages


@job
def stream_stock_levels(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    every: float | None = None
) -> DataFrame:
    """Upsert the stock ``levels`` of changed products. Changes are never rejected, so a level can go negative."""
    totals_df = (
        stream_messages(
            spark,
            source,
            "stock_changes",
            where="product_id IS NOT NULL AND qty_change IS NOT NULL",
        )
        .groupBy("product_id")
        .agg(
            F.count("*").alias("change_count"),
            F.max("sent_at").alias("last_change_at"),
            F.sum("qty_change").alias("net_change"),
        )
    )

    def prepare_levels_upsert(
        batch_df: DataFrame, snapshot: PublishedSnapshot
    ) -> dict[str, DataFrame]:
        level = F.col("stock_qty") + F.col("net_change")
        levels_df = batch_df.join(
            read_table(spark, source, "shop_products"), "product_id"
        ).select(
            "product_id",
            "change_count",
            "last_change_at",
            level.alias("stock_level"),
            (level < 0).alias("is_short"),
        )
        return prepare_upsert(levels_df, snapshot, "levels", "product_id")

    snapshot = publish_stream(
        totals_df,
        resolve_output_dir(spark, source, output),
        prepare_levels_upsert,
        mode="update",
        every=every,
    )
    return read_upserted_table(snapshot, "levels", "product_id")
