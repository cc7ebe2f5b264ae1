"""Checks for issues that violate no constraint but distort reports: spelling variants, price conflicts, duplicate files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.parsing import shown_price
from tillwork.functions.text import fold
from tillwork.operators.frames import union_all
from tillwork.operators.joins import lookup
from tillwork.plans.listing_reports import read_listings
from tillwork.registry import job
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import read_table

# Free-text columns that reports group and filter by.
LABEL_COLUMNS = {
    "shop_customers": ["city", "state"],
    "shop_products": ["category", "brand"],
    "listings": ["category", "seller_name"],
}


@job
def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Find labels that differ from a more common spelling only in case, accents or leading and trailing spaces.

    These variants split a label's totals across multiple groups.
    """
    labels = union_all(
        read_table(spark, source, table)
        .unpivot([], columns, "column_name", "spelling")
        .withColumn("table_name", F.lit(table))
        for table, columns in LABEL_COLUMNS.items()
    )
    spellings = materialize(
        labels.dropna()
        .groupBy("table_name", "column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("label", fold(F.trim("spelling")))
    )
    label_keys = ["table_name", "column_name", "label"]
    most_common = F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
        "usual_spelling"
    )
    return (
        lookup(spellings, spellings.groupBy(label_keys).agg(most_common), label_keys)
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select("table_name", "column_name", "spelling", "usual_spelling", "row_count")
    )


@job
def listing_discount_conflicts(
    spark: SparkSession, source: str, *, tolerance: float = 1.0
) -> DataFrame:
    """Find listings whose stated discount is missing or conflicts with the one implied by initial and final price.

    For a missing discount, ``implied_discount`` is the value that median imputation approximates.
    """
    listings = read_listings(
        spark, source, "listing_id", "initial_price", "final_price", "discount"
    )
    implied_discount = 100 * (
        1 - F.try_divide(shown_price(F.col("final_price")), "initial_price")
    )
    return (
        listings.withColumn("implied_discount", implied_discount)
        .dropna(subset="implied_discount")
        .filter(
            F.isnull("discount")
            | (F.abs(F.col("discount") - F.col("implied_discount")) > tolerance)
        )
    )


@job
def redelivered_files(spark: SparkSession, source: str) -> DataFrame:
    """Find files that exactly duplicate an earlier delivery, which causes cleaning to double-count their records."""
    digest = F.sha2("content", 256).alias("digest")
    files = materialize(
        read_table(spark, source, "listing_files").select(
            "file_id", "file_name", digest
        )
    )
    originals = files.groupBy("digest").agg(F.min("file_id").alias("original_file_id"))
    duplicates = lookup(files, originals, "digest").filter(
        F.col("file_id") > F.col("original_file_id")
    )
    return duplicates.select("file_id", "file_name", "original_file_id")
