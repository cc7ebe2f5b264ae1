"""Low-cost approximations of aggregates that would need a large shuffle to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.retail import is_not_cancelled
from tillwork.operators import sketches
from tillwork.operators.frames import union_all
from tillwork.plans.sales import read_sold_items
from tillwork.registry import job
from tillwork.shop import LISTING_MEASURES, TABLES
from tillwork.sources.tables import read_table

PERCENTILES = (5, 25, 50, 75, 95)


@job
def approx_listing_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate five quantiles of each numeric listing measure, with a relative rank error of at most 0.1%."""
    return sketches.approx_quantiles(
        read_table(spark, source, "listings"), LISTING_MEASURES, PERCENTILES
    )


@job
def approx_shop_cardinalities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of every shop column, to help choose keys and data layouts."""
    return union_all(
        sketches.estimate_cardinalities(read_table(spark, source, table.name)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in TABLES
    )


@job
def approx_category_buyers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct buyers in each category, per year and across all years."""
    order_columns = ["customer_id", F.year("order_date").alias("year")]
    yearly_sketches = (
        read_sold_items(
            spark,
            source,
            is_not_cancelled(),
            of_order=order_columns,
            of_product=["category"],
        )
        .groupBy("category", "year")
        .agg(
            F.count("*").alias("item_rows"),
            sketches.distinct_sketch(F.col("customer_id")).alias("buyers"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "period", F.explode(F.array(F.col("year").cast("string"), F.lit("all")))
        )
        .groupBy("category", "period")
        .agg(
            F.sum("item_rows").alias("item_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
    )


@job
def approx_bestsellers(
    spark: SparkSession, source: str, *, share: float = 0.005
) -> DataFrame:
    """Find products that account for at least ``share`` of all order lines, possibly including a few just below it."""
    top_products = sketches.heavy_hitters(
        read_table(spark, source, "shop_order_items"), F.col("product_id"), share
    )
    return top_products.toDF("product_id", "approx_lines", "total_lines")
