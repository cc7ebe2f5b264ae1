"""Join raw, unvalidated incoming orders to stored customers. A null ``customer_id`` never matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.joins import lookup, outer_join
from tillwork.plans.shop_reports import read_customer_names
from tillwork.registry import job
from tillwork.sources.tables import read_messages, read_table


def _read_incoming_orders(spark: SparkSession, source: str) -> DataFrame:
    return read_messages(
        spark, source, "new_orders", "order_id", "customer_id", "total_amount"
    )


@job
def incoming_orders_with_customers(spark: SparkSession, source: str) -> DataFrame:
    """Return every incoming order with its customer's name, which is null if the customer is unknown."""
    orders = lookup(
        _read_incoming_orders(spark, source),
        read_customer_names(spark, source),
        "customer_id",
        "left",
    )
    return orders.select(
        "row_id", "order_id", "customer_id", "first_name", "last_name", "total_amount"
    )


@job
def match_customers_and_incoming_orders(spark: SparkSession, source: str) -> DataFrame:
    """Return the full outer join of customers and incoming orders; ``side`` indicates which inputs a row came from."""
    customers = read_customer_names(spark, source).withColumn("is_stored", F.lit(True))
    joined = outer_join(
        customers,
        _read_incoming_orders(spark, source),
        "customer_id",
        keep_orphans=True,
    )
    side = (
        F.when(F.isnull("row_id"), "customer_only")
        .when(F.col("is_stored"), "both")
        .otherwise("order_only")
    )
    return joined.select(
        "customer_id",
        "row_id",
        "first_name",
        "last_name",
        "order_id",
        "total_amount",
        side.alias("side"),
    )


@job
def city_status_combinations(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct pairs of customer city and incoming order status, with null for an unmatched side."""
    cities = read_table(spark, source, "shop_customers").select("customer_id", "city")
    statuses = read_table(spark, source, "new_orders").select("customer_id", "status")
    return (
        outer_join(cities, statuses, "customer_id", keep_orphans=True)
        .select("city", "status")
        .distinct()
    )
