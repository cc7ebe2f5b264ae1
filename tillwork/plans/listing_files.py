"""CSV jobs for listings: ingest the delivered files and export the loaded table."""

from pyspark.sql import DataFrame, SparkSession

from tillwork.operators import drift, profiling
from tillwork.operators.joins import lookup
from tillwork.registry import job
from tillwork.shop import LISTING_MEASURES, LISTING_SCHEMA
from tillwork.sources import csv_files
from tillwork.sources.scratch import leaves_only_result, materialize, new_scratch_path
from tillwork.sources.tables import resolve_output_dir, read_table, save


def unpack_deliveries(spark: SparkSession, source: str) -> str:
    """Extract the files archived in the ``listing_files`` table to a new scratch directory and return its path."""
    scratch_dir = new_scratch_path(spark, "deliveries")
    csv_files.file_writer(read_table(spark, source, "listing_files")).save(scratch_dir)
    return scratch_dir


def read_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read the delivered files as strings, mapping fields to the listing columns by position."""
    return csv_files.read_records(
        spark.read, unpack_deliveries(spark, source), LISTING_SCHEMA.names
    )


@job
def csv_scan(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Load the delivered files into typed rows tagged with their source ``file_id``.

    Records with too many fields are saved to ``quarantine`` with their file ID and file name.
    """
    records_df = materialize(read_deliveries(spark, source))
    file_id = csv_files.unpacked_file_id().alias("file_id")
    file_names_df = read_table(spark, source, "listing_files").select(
        "file_id", "file_name"
    )
    quarantine_df = lookup(
        csv_files.overlong_records(records_df, file_id), file_names_df, "file_id"
    )
    save(
        quarantine_df.select("file_id", "file_name", "record"),
        resolve_output_dir(spark, source, output),
        "quarantine",
    )
    return csv_files.to_typed_rows(records_df, LISTING_SCHEMA, file_id)


@job
def csv_infer_types(spark: SparkSession, source: str) -> DataFrame:
    """Infer each listing column's type from all delivered values, mapping columns by position rather than by header.

    Use ``profile_csv`` for files whose columns are not known in advance.
    """
    return csv_files.infer_types(read_deliveries(spark, source))


@job
@leaves_only_result
def listing_delivery_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure drift between delivered and loaded listings, to check whether both can be imputed with the same median.

    Returns each column's missing rate in both datasets and, for the numeric measures, category and seller, the
    ``distance`` between the two distributions, from 0 (identical) to 1 (disjoint).
    """
    loaded_df = read_table(spark, source, "listings")
    delivered_df = materialize(
        csv_files.to_typed_rows(read_deliveries(spark, source), LISTING_SCHEMA)
    )
    drift_df = drift.compute_column_drift(
        loaded_df, delivered_df, LISTING_MEASURES, ["category", "seller_name"]
    )
    return drift_df.toDF(
        "column_name", "loaded_missing", "delivered_missing", "distance"
    )


@job
def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """Profile any CSV file or folder, reporting each column's inferred type and present and missing counts."""
    return profiling.profile(csv_files.read_csv(spark, path))


@job
def csv_export(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Export the listings as CSV to ``listings`` and return the rows read back from the export."""
    return csv_files.export_csv(
        read_table(spark, source, "listings"),
        resolve_output_dir(spark, source, output),
        "listings",
    )
