"""Market basket analysis over all orders, regardless of status or size."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.baskets import build_baskets, frequent_pairs, frequent_itemsets
from tillwork.operators.joins import lookup
from tillwork.registry import job
from tillwork.sources.scratch import leaves_only_result, materialize
from tillwork.sources.tables import read_table


@job
@leaves_only_result
def products_bought_together(
    spark: SparkSession, source: str, *, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift (observed / expected)."""
    baskets = build_baskets(read_table(spark, source, "shop_order_items"))
    pairs = materialize(frequent_pairs(baskets, min_orders))
    support_counts = baskets.per_product
    with_count_a = lookup(
        pairs, support_counts.toDF("product_a", "baskets_a"), "product_a"
    )
    with_counts = lookup(
        with_count_a,
        support_counts.toDF("product_b", "baskets_b"),
        "product_b",
        keys_like=pairs,
    )
    lift = (
        F.col("shared_orders")
        * float(baskets.total)
        / F.col("baskets_a")
        / F.col("baskets_b")
    )
    return with_counts.select(*pairs.columns, lift.alias("lift"))


@job
@leaves_only_result
def frequent_product_sets(
    spark: SparkSession,
    source: str,
    *,
    min_orders: int = 10,
    min_share: Decimal = Decimal("0.001")
) -> DataFrame:
    """Return frequent itemsets of any size whose support meets both ``min_orders`` and ``min_share`` of all orders."""
    baskets = build_baskets(read_table(spark, source, "shop_order_items"))
    return frequent_itemsets(
        baskets, max(min_orders, math.ceil(min_share * baskets.total))
    ).select(
        F.array_join(F.col("products").cast("array<string>"), ",").alias("product_ids"),
        F.size("products").alias("set_size"),
        F.col("baskets").alias("order_count"),
    )
