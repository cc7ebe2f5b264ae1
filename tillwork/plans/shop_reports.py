"""The everyday questions about customers, products and orders.

Revenue is the total stored with an order, whatever its items add up to. Text compares exactly, unless a report is given
a Spark ``collation``: ``UNICODE_CI_AI`` ignores case and accents as many databases do, but cannot skip data.
"""

import inspect
from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from tillwork.functions.missing import null_to_zero
from tillwork.functions.retail import (
    MID_RANGE_FROM,
    MID_RANGE_TO,
    exact_mean,
    is_in_year,
    is_delivered,
    is_not_cancelled,
    price_tier,
)
from tillwork.operators.frames import union_all
from tillwork.operators.joins import (
    lookup,
    materialize_for_join,
    outer_join,
    drop_orphans,
)
from tillwork.registry import Job, job
from tillwork.session import run_concurrently
from tillwork.sources.tables import resolve_output_dir, read_table, save

# What the standard reports ask about, unless they are told otherwise.
REPORT_YEAR = 2024
REPORT_STATE = "Maharashtra"
REPORT_CATEGORY = "Electronics"
FIRST_DAY = date(2024, 8, 10)
LAST_DAY = date(2024, 8, 25)
HIGH_PRICE_THRESHOLD = 2000

CI_AI_COLLATION = "UNICODE_CI_AI"


def _apply_collation(rows: DataFrame, column: str, collation: str | None) -> DataFrame:
    return rows.withColumn(column, F.collate(column, collation)) if collation else rows


def _read_products(
    spark: SparkSession, source: str, collation: str | None = None
) -> DataFrame:
    return _apply_collation(
        read_table(spark, source, "shop_products"), "category", collation
    )


def _read_orders(
    spark: SparkSession, source: str, collation: str | None = None
) -> DataFrame:
    return _apply_collation(
        read_table(spark, source, "shop_orders"), "status", collation
    )


@job
def all_customers(spark: SparkSession, source: str) -> DataFrame:
    """The whole customers table."""
    return read_table(spark, source, "shop_customers")


@job
def customer_directory(spark: SparkSession, source: str) -> DataFrame:
    """Every customer's name and city."""
    return all_customers(spark, source).select("first_name", "last_name", "city")


@job
def customers_joined_in_year(
    spark: SparkSession, source: str, *, year: int = REPORT_YEAR
) -> DataFrame:
    """The customers who joined in one calendar year."""
    return all_customers(spark, source).filter(is_in_year(F.col("join_date"), year))


@job
def state_customers_joined_in_year(
    spark: SparkSession,
    source: str,
    *,
    state: str = REPORT_STATE,
    year: int = REPORT_YEAR,
    collation: str | None = None,
) -> DataFrame:
    """The customers of one state who joined in one calendar year."""
    customers = _apply_collation(
        customers_joined_in_year(spark, source, year=year), "state", collation
    )
    return customers.filter(F.col("state") == state)


@job
def product_categories(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """The distinct product categories."""
    return _read_products(spark, source, collation).select("category").distinct()


@job
def costly_electronics(
    spark: SparkSession,
    source: str,
    *,
    category: str = REPORT_CATEGORY,
    above: int = HIGH_PRICE_THRESHOLD,
    collation: str | None = None,
) -> DataFrame:
    """The electronics, or another category's products, with a list price strictly above a threshold."""
    return _read_products(spark, source, collation).filter(
        (F.col("category") == category) & (F.col("unit_price") > above)
    )


@job
def price_tiers(
    spark: SparkSession,
    source: str,
    *,
    low: int = MID_RANGE_FROM,
    high: int = MID_RANGE_TO,
) -> DataFrame:
    """Every product as Budget, Mid-Range or Premium by its list price."""
    tier = price_tier(F.col("unit_price"), low, high)
    return _read_products(spark, source).select(
        "product_name", "unit_price", tier.alias("price_tier")
    )


@job
def category_average_price(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """The mean list price of each category, to six places."""
    mean = exact_mean(F.col("unit_price"))
    return (
        _read_products(spark, source, collation)
        .groupBy("category")
        .agg(mean.alias("average_unit_price"))
    )


@job
def costly_categories(
    spark: SparkSession,
    source: str,
    *,
    above: int = HIGH_PRICE_THRESHOLD,
    collation: str | None = None,
) -> DataFrame:
    """The categories whose mean list price is strictly above a threshold."""
    return category_average_price(spark, source, collation=collation).filter(
        F.col("average_unit_price") > above
    )


@job
def category_price_range(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """The highest and lowest list price of each category."""
    return (
        _read_products(spark, source, collation)
        .groupBy("category")
        .agg(
            F.max("unit_price").alias("highest_price"),
            F.min("unit_price").alias("lowest_price"),
        )
    )


@job
def category_extreme_products(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """The dearest and the cheapest products of each category, with all ties."""
    columns = ("product_id", "category", "product_name", "unit_price")
    products = _read_products(spark, source).select(*columns)
    ranges = category_price_range(spark, source)
    if collation:
        # Each spelling gets the range of all equal ones, so that the products are still joined by plain text.
        equal = Window.partitionBy(F.collate("category", collation))
        highest = F.max("highest_price").over(equal)
        lowest = F.min("lowest_price").over(equal)
        ranges = ranges.withColumns({"highest_price": highest, "lowest_price": lowest})
    return (
        lookup(products, materialize_for_join(ranges), "category")
        .select(
            *columns,
            (F.col("unit_price") == F.col("highest_price")).alias("is_dearest"),
            (F.col("unit_price") == F.col("lowest_price")).alias("is_cheapest"),
        )
        .filter(F.col("is_dearest") | F.col("is_cheapest"))
    )


@job
def delivered_orders(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """All delivered orders."""
    return _read_orders(spark, source, collation).filter(is_delivered())


@job
def orders_in_date_range(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """The orders placed from one day to another, both included."""
    return read_table(spark, source, "shop_orders").filter(
        F.col("order_date").between(first_day, last_day)
    )


@job
def uncancelled_orders_in_range(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    collation: str | None = None,
) -> DataFrame:
    """The orders placed from one day to another, both included, that are not cancelled."""
    orders = orders_in_date_range(spark, source, first_day=first_day, last_day=last_day)
    return _apply_collation(orders, "status", collation).filter(is_not_cancelled())


@job
def order_count(spark: SparkSession, source: str) -> DataFrame:
    """The number of orders of any status."""
    return read_table(spark, source, "shop_orders").agg(
        F.count("*").alias("total_orders")
    )


@job
def delivered_revenue(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """The revenue of all delivered orders; null if there are none."""
    return delivered_orders(spark, source, collation=collation).agg(
        F.sum("total_amount").alias("total_revenue")
    )


@job
def delivery_counts(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """The numbers of delivered and of all other orders, side by side; both null if there are no orders."""
    return _read_orders(spark, source, collation).agg(
        F.sum(is_delivered().cast("int")).alias("delivered_orders"),
        F.sum((~is_delivered()).cast("int")).alias("not_delivered_orders"),
    )


def status_totals(orders: DataFrame) -> DataFrame:
    """The number of orders and their revenue per status, of a table or of a stream."""
    return orders.groupBy("status").agg(
        F.count("*").alias("total_orders"), F.sum("total_amount").alias("total_revenue")
    )


@job
def revenue_by_status(
    spark: SparkSession, source: str, *, collation: str | None = None
) -> DataFrame:
    """The number of orders and their revenue per status, highest revenue first."""
    return status_totals(_read_orders(spark, source, collation)).orderBy(
        F.desc("total_revenue")
    )


def read_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """Each customer's id and name."""
    return all_customers(spark, source).select("customer_id", "first_name", "last_name")


@job
def orders_with_customers(spark: SparkSession, source: str) -> DataFrame:
    """Each order of a stored customer, with that customer's name."""
    named_orders = lookup(
        read_table(spark, source, "shop_orders"),
        read_customer_names(spark, source),
        "customer_id",
    )
    return named_orders.select(
        "order_id", "order_date", "first_name", "last_name", "total_amount"
    )


@job
def customers_with_orders(spark: SparkSession, source: str) -> DataFrame:
    """All customers with their orders, by customer; one who never ordered has a single row without an order."""
    rows = outer_join(
        read_customer_names(spark, source),
        read_table(spark, source, "shop_orders"),
        "customer_id",
    )
    # The second sort key lets the sort spread one very large customer over many tasks.
    return rows.orderBy("customer_id", "order_id")


@job
def order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Every order's lines, by order, with the product's name and the price it was sold at."""
    items = read_table(spark, source, "shop_order_items")
    ordered = drop_orphans(items, read_table(spark, source, "shop_orders"), "order_id")
    products = _read_products(spark, source).select("product_id", "product_name")
    lines = lookup(ordered, products, "product_id", keys_like=items)
    # The second sort key lets the sort spread one very large order over many tasks.
    return lines.orderBy("order_id", "item_id").select(
        "order_id", "product_name", "quantity", "unit_price", "discount_pct"
    )


STANDARD_REPORTS = (
    all_customers,
    customer_directory,
    customers_joined_in_year,
    state_customers_joined_in_year,
    product_categories,
    costly_electronics,
    price_tiers,
    category_average_price,
    costly_categories,
    category_price_range,
    delivered_orders,
    orders_in_date_range,
    uncancelled_orders_in_range,
    order_count,
    delivered_revenue,
    delivery_counts,
    revenue_by_status,
    orders_with_customers,
    customers_with_orders,
    order_lines,
)


def _save_reports(
    spark: SparkSession,
    source: str,
    output: str | None,
    reports: Iterable[Job],
    collation: str | None = None,
) -> DataFrame:
    """Save each report in a folder of its own, and measure what was saved."""
    folder = resolve_output_dir(spark, source, output)

    def run(report: Job) -> DataFrame:
        options = (
            {"collation": collation}
            if "collation" in inspect.signature(report).parameters
            else {}
        )
        saved = save(report(spark, source, **options), folder, report.__name__)
        numbers = [
            field.name
            for field in saved.schema
            if isinstance(field.dataType, (IntegralType, DecimalType))
        ]
        # Twenty digits hold any one number, and leave Spark room to add without giving up decimal places.
        row_total = sum(
            (null_to_zero(F.col(name).cast("decimal(26,6)")) for name in numbers),
            F.lit(0),
        )
        control_total = (
            null_to_zero(F.sum(row_total)).cast("decimal(38,6)").alias("control_total")
        )
        return saved.agg(
            F.lit(report.__name__).alias("report"),
            F.count("*").alias("row_count"),
            control_total,
        )

    return union_all(
        run_concurrently(spark, (partial(run, report) for report in reports))
    )


@job
def run_shop_reports(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Save each standard report in a folder of its own, and count the rows that were saved."""
    return _save_reports(spark, source, output, STANDARD_REPORTS).drop("control_total")


@job
def collated_shop_reports(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    collation: str = CI_AI_COLLATION,
) -> DataFrame:
    """Save the standard reports and the extreme products, comparing category, state and status under a collation.

    A group is labelled with one of its spellings. Returns each saved report's rows and its ``control_total``, the sum
    of all its numbers, by which it can be reconciled with the same report from a database.
    """
    return _save_reports(
        spark, source, output, (*STANDARD_REPORTS, category_extreme_products), collation
    )
