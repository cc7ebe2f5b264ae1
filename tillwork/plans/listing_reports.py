"""Views and summaries of the listings as loaded. NaN is treated as null throughout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators import cleaning, profiling
from tillwork.operators.components import connected_components
from tillwork.operators.frames import without_nan
from tillwork.operators.joins import lookup, materialize_for_join
from tillwork.plans.listing_cleaning import NOT_AVAILABLE, with_total_amount
from tillwork.registry import job
from tillwork.sources.tables import read_table

TOP_RATING_THRESHOLD = 4.0


def read_listings(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the given listing columns, replacing NaN with null."""
    return without_nan(read_table(spark, source, "listings").select(*columns))


@job
def profile_listings(spark: SparkSession, source: str) -> DataFrame:
    """Report each listing column's position, type, and counts of present and missing values."""
    return profiling.profile(read_table(spark, source, "listings"))


@job
def profile_shape(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows, columns and missing cells in the listings."""
    return profiling.shape(read_table(spark, source, "listings"))


@job
def preview_listings(spark: SparkSession, source: str, *, count: int = 5) -> DataFrame:
    """Return the first ``count`` listings, ordered by ID and then by the remaining columns."""
    return profiling.preview(read_table(spark, source, "listings"), count)


@job
def duplicate_listings(spark: SparkSession, source: str) -> DataFrame:
    """Return each duplicated listing row with its number of extra copies."""
    return profiling.duplicate_rows(read_table(spark, source, "listings"))


@job
def listing_price_view(spark: SparkSession, source: str) -> DataFrame:
    """Return each listing's title, category, list price and displayed price."""
    return read_listings(
        spark, source, "title", "category", "initial_price", "final_price"
    )


@job
def top_rated_listings(
    spark: SparkSession, source: str, *, at_least: float = TOP_RATING_THRESHOLD
) -> DataFrame:
    """Return the title and rating of each listing rated ``at_least`` or higher."""
    rating = F.col("rating")
    return (
        read_table(spark, source, "listings")
        .filter((rating >= at_least) & ~F.isnan(rating))
        .select("title", rating)
    )


@job
def seller_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compute each seller's listing count, top-rated count, mean rating and sum of ``total_amount``."""
    listings = read_listings(
        spark, source, "seller_name", "rating", "initial_price", "ratings_count"
    )
    return (
        with_total_amount(
            cleaning.fill_constant(listings, ["seller_name"], NOT_AVAILABLE)
        )
        .groupBy("seller_name")
        .agg(
            F.count("*").alias("listing_count"),
            F.count_if(F.col("rating") >= TOP_RATING_THRESHOLD).alias(
                "top_rated_count"
            ),
            F.avg("rating").alias("mean_rating"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


@job
def listing_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group listing IDs that refer to the same product, using the smallest as the group ID.

    Two IDs match if they share a title and seller. An ID can have several titles, and matches are applied transitively.
    """
    match_keys = ["title", "seller_name"]
    listings = (
        read_table(spark, source, "listings")
        .select("listing_id", *match_keys)
        .dropna(subset="listing_id")
    )
    non_null_df = listings.dropna()
    # Linking each ID to the minimum ID for its match keys connects the group without generating every pair.
    relisted_df = (
        non_null_df.groupBy(*match_keys)
        .agg(F.min("listing_id").alias("a"), F.max("listing_id").alias("last_id"))
        .filter(F.col("a") < F.col("last_id"))
    )
    edges_df = lookup(
        non_null_df, materialize_for_join(relisted_df), match_keys
    ).select("a", F.col("listing_id").alias("b"))
    components_df = connected_components(
        edges_df.filter(F.col("a") != F.col("b")).distinct()
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    membership_df = lookup(components_df, groups_df, "component").withColumnRenamed(
        "node", "listing_id"
    )
    ids_df = listings.select("listing_id").distinct()
    return ids_df.join(membership_df, "listing_id", "left").select(
        "listing_id",
        F.coalesce("group_id", "listing_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
