"""Clean the fashion listings: fill missing values, derive ``total_amount``, save reports, and export."""

import logging
from functools import partial
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators import cleaning, profiling
from tillwork.operators.frames import without_nan
from tillwork.operators.medians import column_medians
from tillwork.plans.listing_files import read_deliveries, unpack_deliveries
from tillwork.registry import job
from tillwork.shop import LISTING_MEASURES, LISTING_SCHEMA
from tillwork.sources import csv_files
from tillwork.sources.scratch import materialize, materialize_with_cleanup, scratch_step
from tillwork.sources.tables import resolve_output_dir, read_table, save, save_all

log = logging.getLogger(__name__)

# Text columns whose nulls are replaced with a placeholder. Titles, categories and prices are not filled.
OPTIONAL_TEXT_COLUMNS = (
    "what_customers_said",
    "seller_name",
    "videos",
    "seller_information",
    "variations",
)
NOT_AVAILABLE = "Not Available"

REQUIRED_COLUMNS = (
    "initial_price",
    "discount",
    "ratings_count",
    *OPTIONAL_TEXT_COLUMNS,
)
# Spark cannot read a CSV file with more than 20,480 columns.
MAX_EXTRA_COLUMNS = 20_000


def median_discount(listings: DataFrame) -> float | None:
    """Return the exact median of the non-missing discounts, including duplicate rows."""
    return column_medians(listings, ["discount"])["discount"]


def fill_gaps(listings: DataFrame, discount: float | None) -> DataFrame:
    """Fill missing discounts with ``discount`` and nulls in the optional text columns with a placeholder."""
    filled_df = cleaning.fill_numeric(without_nan(listings), {"discount": discount})
    return cleaning.fill_constant(filled_df, OPTIONAL_TEXT_COLUMNS, NOT_AVAILABLE)


def with_total_amount(listings: DataFrame) -> DataFrame:
    """Add ``total_amount`` (list price times ratings count) as a rough proxy for sales."""
    return listings.withColumn(
        "total_amount", F.col("initial_price") * F.col("ratings_count")
    )


def cleaning_report(listings: DataFrame, discount: float | None) -> DataFrame:
    """Report the listings' shape, missing cells and duplicate rows at the loaded, filled and final stages."""
    stages = {
        "loaded": without_nan,
        "filled": partial(fill_gaps, discount=discount),
        "final": with_total_amount,
    }
    return profiling.summarize_stages(listings, stages)


def _clean_and_report(
    listings: DataFrame, discount: float | None, folder: str, **reports: DataFrame
) -> DataFrame:
    """Save the standard reports plus any in ``reports``, and return the filled listings with ``total_amount``."""
    reports["missing_values"] = profiling.compare_missing_counts(
        listings, partial(fill_gaps, discount=discount)
    )
    reports["summary"] = cleaning_report(listings, discount)
    save_all(listings.sparkSession, folder, reports)
    return with_total_amount(fill_gaps(listings, discount))


@job
def clean_listings(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Clean the delivered listing CSV files and export to CSV, mapping columns by position and keeping duplicates.

    Writes the export to ``cleaned``, records with too many fields to ``quarantine``, per-column missing counts before
    and after filling to ``missing_values``, and each stage's shape and duplicate row count to ``summary``.
    """
    output_dir = resolve_output_dir(spark, source, output)
    with scratch_step(spark):
        records_df = materialize(
            csv_files.cast_to_schema(read_deliveries(spark, source), LISTING_SCHEMA)
        )
        listings = records_df.filter(F.isnull(csv_files.OVERLONG)).select(
            LISTING_SCHEMA.names
        )
        quarantine_df = csv_files.overlong_records(records_df)
        cleaned_df = _clean_and_report(
            listings, median_discount(listings), output_dir, quarantine=quarantine_df
        )
        return csv_files.export_csv(cleaned_df, output_dir, "cleaned")


@job
def clean_listing_folder(
    spark: SparkSession,
    csv_folder: str,
    output: str | None,
    *,
    deduplicate: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Clean a folder of listing CSV files using each file's header, export to CSV, and return the exported rows.

    Column names must match exactly but may be in any order. The export has the listing columns, then any extra columns
    (not filled), then a recomputed ``total_amount``. An extra column whose name is empty or a case-insensitive
    duplicate gets a suffix such as ``.1``. Files missing required columns are skipped and listed with those columns in
    ``set_aside_files``. The other reports are the same as for ``clean_listings``.

    Duplicate rows are counted, but only dropped if ``deduplicate`` is set. If no field contains a line break,
    disabling ``multiline`` lets Spark split a large file across tasks.
    """
    output_dir = resolve_output_dir(spark, csv_folder, output)
    with scratch_step(spark):
        df, _ = _clean_by_header(
            csv_files.read_by_header(spark, csv_folder, multiline=multiline), output_dir
        )
        return csv_files.export_csv(
            cleaning.drop_duplicates(df) if deduplicate else df, output_dir, "cleaned"
        )


@job
def clean_csv_by_header(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Clean the delivered listing files by column name, as ``clean_listing_folder`` does.

    Returns each cleaned record with its ``file_id`` and its non-null extra fields as sorted ``name=text`` pairs.
    """
    output_dir = resolve_output_dir(spark, source, output)
    file_id = csv_files.unpacked_file_id().alias("file_id")

    def clean_and_export() -> DataFrame:
        deliveries = csv_files.read_by_header(spark, unpack_deliveries(spark, source))
        cleaned_df, records_df = _clean_by_header(deliveries, output_dir, file_id)
        csv_files.export_csv(cleaned_df, output_dir, "cleaned")
        extras = F.filter(
            csv_files.FURTHER, lambda field: field["name"] != "total_amount"
        )
        pairs = F.array_compact(
            F.transform(
                extras, lambda field: F.concat(field["name"], F.lit("="), field["text"])
            )
        )
        extra_values = F.nullif(
            F.array_join(F.sort_array(pairs), ";"), F.lit("")
        ).alias("further_values")
        return records_df.select(
            file_id, *LISTING_SCHEMA.names, "total_amount", extra_values
        )

    return materialize_with_cleanup(spark, clean_and_export)


def _clean_by_header(
    deliveries: csv_files.Deliveries, folder: str, *id_cols: Column
) -> tuple[DataFrame, DataFrame]:
    """Save the reports and return the cleaned records in both the export schema and the ``align_by_name`` schema."""
    missing_cols = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names")
    headers_df, records_df = (df.filter(F.size(missing_cols) == 0) for df in deliveries)
    records_df = materialize(
        csv_files.cast_to_schema(
            csv_files.align_by_name(records_df, LISTING_SCHEMA.names), LISTING_SCHEMA
        )
    )
    valid_df = records_df.filter(F.isnull(csv_files.OVERLONG))
    discount = median_discount(valid_df)
    skipped_df = deliveries.headers.select(
        *id_cols, F.col(csv_files.FILE).alias("file"), missing_cols.alias("lacks")
    )
    skipped_df = skipped_df.filter(F.size("lacks") > 0)
    for name, file_count in (
        skipped_df.select(F.explode("lacks").alias("name"))
        .groupBy("name")
        .count()
        .collect()
    ):
        log.warning("%d files lack the column %s and are set aside", file_count, name)
    listings = valid_df.select(*LISTING_SCHEMA.names, *_extra_columns(headers_df))
    quarantine_df = csv_files.overlong_records(records_df, *id_cols)
    cleaned_df = _clean_and_report(
        listings, discount, folder, quarantine=quarantine_df, set_aside_files=skipped_df
    )
    return cleaned_df, with_total_amount(fill_gaps(valid_df, discount))


def _extra_columns(headers_df: DataFrame) -> list[Column]:
    """Build a uniquely named column for each extra field found in any header."""
    fields = headers_df.select(
        F.inline(csv_files.extra_fields(LISTING_SCHEMA.names))
    ).filter("name != 'total_amount'")
    fields = fields.select("name", "occurrence").distinct().take(MAX_EXTRA_COLUMNS + 1)
    if len(fields) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The headers name over {MAX_EXTRA_COLUMNS} further columns; no one export can hold them."
        )
    used_names = {"", "total_amount", *LISTING_SCHEMA.names}

    def build_column(name: str, occurrence: int) -> Column:
        candidates = chain([name], (f"{name}.{suffix}" for suffix in count(1)))
        unique_name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        matches = F.filter(
            csv_files.FURTHER,
            lambda x: (x["name"] == name) & (x["occurrence"] == occurrence),
        )
        return F.get(matches, 0)["text"].alias(unique_name)

    return [build_column(*field) for field in sorted(fields)]


@job
def clean_listings_deduplicated(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Fill missing values in the loaded listings, deduplicate, add ``total_amount`` and export to ``cleaned``.

    Filling runs first, so rows it makes identical are also deduplicated. ``summary`` reports how many were removed.
    """
    output_dir = resolve_output_dir(spark, source, output)
    listings = read_table(spark, source, "listings")
    cleaned_df = materialize(
        with_total_amount(
            cleaning.drop_duplicates(fill_gaps(listings, median_discount(listings)))
        )
    )
    csv_files.export_csv(cleaned_df, output_dir, "cleaned")
    counts_df = cleaned_df.agg(
        F.lit(listings.count()).cast("long").alias("rows_before"),
        F.count("*").alias("rows_after"),
    )
    save(
        counts_df.withColumn(
            "rows_removed", F.col("rows_before") - F.col("rows_after")
        ),
        output_dir,
        "summary",
    )
    return cleaned_df


@job
def listing_cleaning_report(spark: SparkSession, source: str) -> DataFrame:
    """Report the shape, missing cells and duplicate rows of the loaded listings at each cleaning stage."""
    listings = read_table(spark, source, "listings")
    return cleaning_report(listings, median_discount(listings))


@job
def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values per listing column before and after filling, to show where nulls remain."""
    listings = read_table(spark, source, "listings")
    return profiling.compare_missing_counts(
        listings, partial(fill_gaps, discount=median_discount(listings))
    )


@job
def discount_median(spark: SparkSession, source: str) -> DataFrame:
    """Return the median discount used for imputation, with counts of present and missing values."""
    discounts_df = read_table(spark, source, "listings").select("discount")
    return profiling.profile(discounts_df).select(
        F.lit(median_discount(discounts_df)).cast("double").alias("median_discount"),
        F.col("present_count").alias("known_count"),
        "missing_count",
    )


@job
def fill_numeric_medians(spark: SparkSession, source: str) -> DataFrame:
    """Return the listings' numeric measures, imputing missing values with each column's median."""
    measures_df = read_table(spark, source, "listings").select(
        "listing_id", *LISTING_MEASURES
    )
    return cleaning.fill_median(measures_df, LISTING_MEASURES)


@job
def fill_discount_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Impute missing discounts with the category median, falling back to the overall median."""
    discounts_df = read_table(spark, source, "listings").select(
        "listing_id", "category", "discount"
    )
    return cleaning.fill_group_median(discounts_df, "discount", "category")
