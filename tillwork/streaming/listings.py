"""Streaming jobs that clean listing files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.plans.listing_cleaning import (
    fill_gaps,
    median_discount,
    with_total_amount,
)
from tillwork.registry import job
from tillwork.shop import LISTING_SCHEMA
from tillwork.sources import csv_files
from tillwork.sources.files import require_disjoint_paths
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.sources.tables import resolve_output_dir, read_table
from tillwork.streaming.running import ANY_FILE_AGE, publish_stream, run, stream_table


@job
def stream_clean_listing_folder(
    spark: SparkSession,
    source: str,
    csv_folder: str,
    *,
    output: str | None = None,
    every: float | None = None,
) -> DataFrame:
    """Clean CSV files as they arrive in a directory, appending to ``cleaned`` and ``quarantine``.

    Missing discounts are imputed with the median from the source's listings, so rows never depend on earlier files.
    """
    output_dir = resolve_output_dir(spark, source, output)
    require_disjoint_paths(spark, csv_folder, output_dir)
    default_discount = median_discount(read_table(spark, source, "listings"))

    def clean_batch(records: DataFrame, _: PublishedSnapshot) -> dict[str, DataFrame]:
        cleaned_df = with_total_amount(
            fill_gaps(
                csv_files.to_typed_rows(records, LISTING_SCHEMA), default_discount
            )
        )
        return {
            "cleaned": cleaned_df,
            "quarantine": csv_files.overlong_records(records),
        }

    reader = spark.readStream.option("maxFileAge", ANY_FILE_AGE)
    records = csv_files.read_records(reader, csv_folder, LISTING_SCHEMA.names)
    return publish_stream(records, output_dir, clean_batch, every=every).read("cleaned")


@job
def stream_clean_listings(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Unpack new files from ``listing_files`` into ``deliveries``, then write the cleaned rows to ``listings``."""
    output_dir = resolve_output_dir(spark, source, output)
    deliveries_dir = f"{output_dir}/deliveries"
    unpack_writer = csv_files.file_writer(
        stream_table(spark, source, "listing_files")
    ).option("path", deliveries_dir)
    run(spark, unpack_writer, f"{output_dir}/checkpoint")
    return stream_clean_listing_folder(
        spark, source, deliveries_dir, output=f"{output_dir}/listings"
    )
