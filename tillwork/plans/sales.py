"""Sales analytics over the shop tables.

*Revenue* is the total stored with an order. *Item value* is the value of its line items after discounts, summed exactly
and rounded once. The two often differ; ``order_total_mismatches`` shows where.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.functions.missing import null_to_zero
from tillwork.functions.retail import (
    is_delivered,
    is_not_cancelled,
    net_line_value,
    price_tier,
    round_to_cents,
    cast_to_revenue_type,
)
from tillwork.operators.joins import estimated_bytes, lookup
from tillwork.plans.shop_reports import delivered_orders
from tillwork.registry import job
from tillwork.sources.tables import CATALOG_PREFIX, read_table

# Target bytes of stored line items per join task, roughly a million rows.
ITEM_BYTES_PER_TASK = 8 * 2**20


def read_sold_items(
    spark: SparkSession,
    source: str,
    orders_where: Column,
    *,
    of_item: Sequence[str | Column] = (),
    of_order: Sequence[str | Column] = (),
    of_product: Sequence[str | Column] = (),
) -> DataFrame:
    """Read the line items of orders matching a filter, with the join keys and the requested columns of each table.

    Requesting product columns drops the line items that have no matching product.
    """
    source_items = read_table(spark, source, "shop_order_items")
    # Catalog tables may be bucketed on the join keys; a different partition count would defeat the bucketing.
    num_partitions = (
        None
        if source.startswith(CATALOG_PREFIX)
        else _estimate_join_partitions(source_items)
    )
    enriched = items = source_items.select("order_id", "product_id", *of_item)
    if of_product:
        products = read_table(spark, source, "shop_products").select(
            "product_id", *of_product
        )
        enriched = lookup(items, products, "product_id", tasks=num_partitions)
    # Join the orders last, so that grouping by order needs no further shuffle.
    orders = (
        read_table(spark, source, "shop_orders")
        .filter(orders_where)
        .select("order_id", *of_order)
    )
    return lookup(enriched, orders, "order_id", keys_like=items, tasks=num_partitions)


def _estimate_join_partitions(items: DataFrame) -> int | None:
    """Return a partition count that bounds the data each task sorts and groups, or None if one task is enough."""
    min_partitions = math.ceil(estimated_bytes(items) / ITEM_BYTES_PER_TASK)
    return (
        max(min_partitions, items.sparkSession.sparkContext.defaultParallelism)
        if min_partitions > 1
        else None
    )


def latest_order_date(spark: SparkSession, source: str) -> Column:
    """Return the latest order date across all statuses, which the analyses use as their as-of date."""
    return read_table(spark, source, "shop_orders").agg(F.max("order_date")).scalar()


def _order_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_orders"),
        F.sum("total_amount").alias("total_revenue"),
    ]


def _item_measures() -> list[Column]:
    return [F.col("quantity").alias("units"), net_line_value().alias("item_value")]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


@job
def order_total_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find orders whose stored total matches neither the gross nor the discounted sum of their line items."""
    item_totals = (
        read_table(spark, source, "shop_order_items")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            round_to_cents(F.sum(F.col("quantity") * F.col("unit_price"))).alias(
                "gross_amount"
            ),
            round_to_cents(F.sum(net_line_value())).alias("net_amount"),
        )
    )
    total = F.col("total_amount")
    gross = F.col("gross_amount")
    net = F.col("net_amount")
    return (
        read_table(spark, source, "shop_orders")
        .join(item_totals, "order_id", "left")
        .select(
            "order_id",
            total,
            *(null_to_zero(name).alias(name) for name in item_totals.columns[1:]),
        )
        .filter((total != gross) & (total != net))
        .withColumn("difference", round_to_cents(total - net))
    )


@job
def customer_order_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return order counts, delivered revenue, and first and last order dates for every customer."""
    totals = {
        "total_orders": F.count("*"),
        "delivered_orders": F.count_if(is_delivered()),
        "cancelled_orders": F.count_if(~is_not_cancelled()),
        "delivered_revenue": F.sum(F.when(is_delivered(), F.col("total_amount"))),
    }
    dates = {
        "first_order_date": F.min("order_date"),
        "last_order_date": F.max("order_date"),
    }
    per_customer = (
        read_table(spark, source, "shop_orders")
        .groupBy("customer_id")
        .agg(*(aggregate.alias(name) for name, aggregate in (totals | dates).items()))
    )
    return (
        read_table(spark, source, "shop_customers")
        .join(per_customer, "customer_id", "left")
        .select(
            "customer_id", *(null_to_zero(name).alias(name) for name in totals), *dates
        )
    )


@job
def revenue_by_place(spark: SparkSession, source: str) -> DataFrame:
    """Roll up buyers, delivered orders and revenue by city, with state subtotals and a grand total."""
    # Each customer has one location, so after pre-aggregating a plain count gives distinct buyers at every level.
    per_customer = (
        delivered_orders(spark, source).groupBy("customer_id").agg(*_order_aggregates())
    )
    level = (
        F.when(F.grouping("state") == 1, "all")
        .when(F.grouping("city") == 1, "state")
        .otherwise("city")
    )
    return (
        read_table(spark, source, "shop_customers")
        .join(per_customer, "customer_id")
        .rollup("state", "city")
        .agg(
            level.alias("area_level"),
            F.count("*").alias("buyers"),
            *_sum_columns("total_orders", "total_revenue"),
        )
        .select(
            "area_level", "state", "city", "buyers", "total_orders", "total_revenue"
        )
        .withColumn("total_revenue", cast_to_revenue_type(F.col("total_revenue")))
    )


@job
def daily_revenue_trend(spark: SparkSession, source: str) -> DataFrame:
    """Return delivered orders and revenue per day, with rolling seven-day and cumulative revenue."""
    daily_totals = (
        delivered_orders(spark, source).groupBy("order_date").agg(*_order_aggregates())
    )
    # The unpartitioned window holds only one row per calendar day, regardless of order volume.
    window = Window.orderBy(F.unix_date("order_date"))
    frame_starts = {"revenue_7_days": -6, "revenue_to_date": Window.unboundedPreceding}
    return daily_totals.withColumns(
        {
            name: cast_to_revenue_type(
                F.sum("total_revenue").over(window.rangeBetween(start, 0))
            )
            for name, start in frame_starts.items()
        }
    )


@job
def category_monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate delivered orders, units and item value by product category and month."""
    month = F.trunc("order_date", "month").alias("month_start")
    return (
        read_sold_items(
            spark,
            source,
            is_delivered(),
            of_item=_item_measures(),
            of_order=[month],
            of_product=["category"],
        )
        .groupBy("category", "month_start")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            *_sum_columns("units", "item_value"),
        )
        .withColumn("item_value", round_to_cents(F.col("item_value")))
    )


@job
def top_products_per_category(
    spark: SparkSession, source: str, *, places: int = 5
) -> DataFrame:
    """Return each category's top products by delivered item value, breaking ties by the lower product id."""
    per_product = (
        read_sold_items(spark, source, is_delivered(), of_item=_item_measures())
        .groupBy("product_id")
        .agg(*_sum_columns("units", "item_value"))
        .withColumn("item_value", round_to_cents(F.col("item_value")))
    )
    # Spark applies the rank limit within each task before the shuffle, so category skew is not a problem.
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.desc("item_value"), "product_id")
    )
    return (
        read_table(spark, source, "shop_products")
        .join(per_product, "product_id")
        .select(
            "category",
            rank.alias("sales_rank"),
            "product_id",
            "product_name",
            "units",
            "item_value",
        )
        .filter(F.col("sales_rank") <= places)
    )


@job
def price_tier_sales_by_membership(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate buyers, delivered units and item value by list price tier and membership (premium, regular, unknown)."""
    is_premium = F.col("is_premium")
    membership = (
        F.when(is_premium, "premium").when(~is_premium, "regular").otherwise("unknown")
    )
    members = read_table(spark, source, "shop_customers").select(
        "customer_id", membership.alias("membership")
    )
    tier = price_tier(F.col("unit_price")).alias("price_tier")
    sales = read_sold_items(
        spark,
        source,
        is_delivered(),
        of_item=_item_measures(),
        of_order=["customer_id"],
        of_product=[tier],
    )
    return (
        sales.groupBy("customer_id", "price_tier")
        .agg(*_sum_columns("units", "item_value"))
        .join(members, "customer_id")
        .groupBy("price_tier", "membership")
        .agg(F.count("*").alias("buyers"), *_sum_columns("units", "item_value"))
        .withColumn("item_value", round_to_cents(F.col("item_value")))
    )


@job
def selling_price_deviations(spark: SparkSession, source: str) -> DataFrame:
    """Find products sold above or below list price, with line counts, the lowest price and the amount forgone."""
    price = F.col("unit_price")
    list_price = F.col("list_price")
    per_price = (
        read_table(spark, source, "shop_order_items")
        .groupBy("product_id", price)
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
    )
    list_prices = read_table(spark, source, "shop_products").select(
        "product_id", price.alias("list_price")
    )
    return (
        lookup(per_price, list_prices, "product_id")
        .groupBy("product_id", "list_price")
        .agg(
            F.sum("lines").alias("total_lines"),
            F.sum(F.when(price < list_price, F.col("lines")).otherwise(0)).alias(
                "lines_below"
            ),
            F.sum(F.when(price > list_price, F.col("lines")).otherwise(0)).alias(
                "lines_above"
            ),
            F.min(price).alias("lowest_price"),
            round_to_cents(F.sum(F.col("units") * (list_price - price))).alias(
                "amount_forgone"
            ),
        )
        .filter(F.col("lines_below") + F.col("lines_above") > 0)
    )


@job
def idle_stock(spark: SparkSession, source: str, *, days: int = 90) -> DataFrame:
    """Find in-stock products that never sold or last sold at least ``days`` days ago, with their stock value."""
    last_sales = (
        read_sold_items(spark, source, is_not_cancelled(), of_order=["order_date"])
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sale_date"))
    )
    idle_days = F.datediff(latest_order_date(spark, source), "last_sale_date")
    stock_value = cast_to_revenue_type(F.col("stock_qty") * F.col("unit_price"))
    return (
        read_table(spark, source, "shop_products")
        .filter(F.col("stock_qty") > 0)
        .join(last_sales, "product_id", "left")
        .filter(F.isnull("last_sale_date") | (idle_days >= days))
        .select(
            "product_id",
            "category",
            "stock_qty",
            stock_value.alias("stock_value"),
            "last_sale_date",
        )
    )


@job
def stock_cover(spark: SparkSession, source: str, *, days: int = 28) -> DataFrame:
    """For each product sold in the last ``days`` days, estimate the days of stock left at that sales rate."""
    is_recent = F.col("order_date") > F.date_sub(latest_order_date(spark, source), days)
    recent_sales = (
        read_sold_items(
            spark, source, is_not_cancelled() & is_recent, of_item=["quantity"]
        )
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("recent_units"))
        .filter(F.col("recent_units") > 0)
    )
    days_left = F.col("stock_qty") / F.col("recent_units") * days
    products = read_table(spark, source, "shop_products").join(
        recent_sales, "product_id"
    )
    return products.select(
        "product_id", "stock_qty", "recent_units", days_left.alias("days_left")
    )


@job
def join_cohort_activity(spark: SparkSession, source: str) -> DataFrame:
    """For each monthly signup cohort, count the customers with an uncancelled order in each month since signup."""
    cohort = F.trunc("join_date", "month").alias("cohort_month")
    customers = read_table(spark, source, "shop_customers").select(
        "customer_id", cohort
    )
    cohort_sizes = customers.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_active = (
        read_table(spark, source, "shop_orders")
        .filter(is_not_cancelled())
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
        .join(customers, "customer_id")
        .filter(F.col("month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_customers"))
    )
    return monthly_active.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("active_share"),
    )
