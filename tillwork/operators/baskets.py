"""Market basket analysis. A basket is the set of products in one order, and no basket is excluded from the counts."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwork.operators.frames import union_all
from tillwork.operators.joins import lookup
from tillwork.sources.scratch import materialize, drop_materialized

# Maximum number of lines from one order to collect into a single array.
BLOCK_SIZE = 512

# Up to this size, expanding a basket into pairs is cheaper than pruning its infrequent products first.
_TINY_BASKET_SIZE = 8

_ENTRY_COLUMNS = ["order_id", "product_id"]
_PAIR_COLUMNS = ["product_a", "product_b"]


class Baskets(NamedTuple):
    """Baskets split by size: ``small`` has a sorted ``products`` array per order, ``large`` a row per order and product.

    ``entries`` has a row per order and product for both sizes. ``per_product`` counts each product's ``baskets``.
    """

    small: DataFrame
    large: DataFrame
    entries: DataFrame
    per_product: DataFrame
    total: int
    block_size: int


def build_baskets(items: DataFrame, block_size: int = BLOCK_SIZE) -> Baskets:
    """Group order lines into baskets without collecting a large order in a single task."""
    items = items.select(_ENTRY_COLUMNS)
    order_sizes = items.groupBy("order_id").agg(F.count("*").alias("lines"))
    large_orders = materialize(order_sizes.filter(F.col("lines") > block_size))
    small = materialize(
        lookup(items, large_orders, "order_id", "anti")
        .groupBy("order_id")
        .agg(_collect_products())
    )
    large = materialize(lookup(items, large_orders, "order_id").distinct())
    entries = _explode_baskets(small).unionByName(large.select(_ENTRY_COLUMNS))
    per_product = materialize(
        entries.groupBy("product_id").agg(F.count("*").alias("baskets"))
    )
    return Baskets(
        small,
        large,
        entries,
        per_product,
        small.count() + large_orders.count(),
        block_size,
    )


def _explode_baskets(small_baskets: DataFrame) -> DataFrame:
    return small_baskets.select("order_id", F.explode("products").alias("product_id"))


def _collect_products() -> Column:
    return F.sort_array(F.collect_set("product_id")).alias("products")


def _slice_after(array_col: str, position_col: str) -> Column:
    return F.slice(array_col, F.col(position_col) + 2, F.size(array_col))


def frequent_pairs(baskets: Baskets, min_support: int) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_support`` baskets, with exact ``shared_orders`` counts.

    Infrequent products are pruned from small baskets. Among the large baskets, each product's ``min_support - 1``
    largest are deferred: a frequent pair must still co-occur in a basket deferred for neither product (the prefix
    filter of Chaudhuri, Ganti and Kaushik, ICDE 2006). Deferred baskets are probed only for candidates found elsewhere.
    """
    is_tiny = F.size("products") <= _TINY_BASKET_SIZE
    frequent_products = baskets.per_product.filter(F.col("baskets") >= min_support)
    frequent_entries = lookup(
        _explode_baskets(baskets.small.filter(~is_tiny)),
        frequent_products,
        "product_id",
        "semi",
    )
    pruned = baskets.small.filter(is_tiny).unionByName(
        frequent_entries.groupBy("order_id").agg(_collect_products())
    )
    is_frequent = F.col("shared_orders") >= min_support
    small_basket_pairs = _count(_pairs_within_blocks(pruned)).filter(is_frequent)
    if baskets.large.isEmpty():
        return small_basket_pairs

    largest_first = Window.partitionBy("product_id").orderBy(
        F.desc("lines"), "order_id"
    )
    ranked = baskets.large.withColumn("place", F.row_number().over(largest_first))
    deferred = materialize(ranked.filter(F.col("place") < min_support))
    prefix_entries = materialize(
        baskets.large.join(deferred, _ENTRY_COLUMNS, "anti").drop("lines")
    )
    prefix_pairs = _large_basket_pairs(prefix_entries, baskets.block_size)

    # Large baskets can only add to a pair's count if both products appear in them, so materialize only those pairs.
    large_basket_products = materialize(baskets.large.select("product_id").distinct())
    matching_entries = lookup(
        _explode_baskets(baskets.small), large_basket_products, "product_id", "semi"
    )
    candidates = _pairs_within_blocks(
        matching_entries.groupBy("order_id").agg(_collect_products())
    ).unionByName(prefix_pairs)
    candidates = materialize(_count(candidates))
    deferred_counts = _count(
        _deferred_cooccurrences(candidates, deferred, baskets.large)
    )
    totals = (
        candidates.unionByName(deferred_counts)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared_orders").alias("shared_orders"))
    )
    combined = small_basket_pairs.unionByName(totals.filter(is_frequent))
    return combined.groupBy(_PAIR_COLUMNS).agg(
        F.max("shared_orders").alias("shared_orders")
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(_PAIR_COLUMNS).agg(F.count("*").alias("shared_orders"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select(
        "products", F.posexplode("products").alias("position", "product_a")
    )
    return exploded.select(
        "product_a", F.explode(_slice_after("products", "position")).alias("product_b")
    )


def _large_basket_pairs(entries: DataFrame, block_size: int) -> DataFrame:
    """Generate pairs from the prefix-filtered large baskets. Each pair of blocks (a tile) is a separate unit of work."""
    block_counts = entries.groupBy("order_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_id = F.pmod(F.xxhash64("product_id"), "blocks").alias("block")
    blocks = materialize(
        lookup(entries, block_counts, "order_id")
        .groupBy("order_id", "blocks", block_id)
        .agg(_collect_products())
    )
    replicated = blocks.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile_keys = ["order_id", "low", "high"]
    lower = (
        replicated.filter("block < other")
        .select("order_id", "block", "other", "products")
        .toDF(*tile_keys, "these")
    )
    upper = (
        replicated.filter("block > other")
        .select("order_id", "other", "block", "products")
        .toDF(*tile_keys, "those")
    )
    # An explicit partition count stops AQE from coalescing tiles, which are small only until they are exploded.
    tiles = lower.join(upper, tile_keys).repartition(
        int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    cross_block_pairs = tiles.select(F.explode("these").alias("one"), "those").select(
        "one", F.explode("those").alias("two")
    )
    ordered_pairs = cross_block_pairs.select(
        F.least("one", "two"), F.greatest("one", "two")
    ).toDF(*_PAIR_COLUMNS)
    return _pairs_within_blocks(blocks).unionByName(ordered_pairs)


def _deferred_cooccurrences(
    pairs: DataFrame, deferred: DataFrame, large_entries: DataFrame
) -> DataFrame:
    """Return one row per pair and basket that contains both products and was deferred for at least one of them."""
    orders = deferred.groupBy("product_id").agg(F.collect_list("order_id"))
    with_orders_a = lookup(
        pairs.select(_PAIR_COLUMNS), orders.toDF("product_a", "orders_a"), "product_a"
    )
    with_orders = lookup(
        with_orders_a,
        orders.toDF("product_b", "orders_b"),
        "product_b",
        keys_like=pairs,
    )
    probes = with_orders.withColumn(
        "order_id", F.explode(F.array_union("orders_a", "orders_b"))
    )
    probe_product = F.when(
        F.array_contains("orders_a", F.col("order_id")), F.col("product_b")
    ).otherwise(F.col("product_a"))
    return lookup(
        probes.select(*_PAIR_COLUMNS, "order_id", probe_product.alias("product_id")),
        large_entries,
        _ENTRY_COLUMNS,
        "semi",
    )


def frequent_itemsets(baskets: Baskets, min_support: int) -> DataFrame:
    """Return every itemset (``products``) found in at least ``min_support`` baskets, with its count of ``baskets``.

    Itemsets grow one product at a time, and only frequent ones are extended. Each carries its basket's suffix
    (``rest``), sorted by ascending support to keep suffixes short. Identical suffixes are merged and weighted.
    """
    frequent_products = materialize(
        baskets.per_product.filter(F.col("baskets") >= min_support)
    )
    # Regardless of its size, an order has at most (total entries / min_support) frequent products.
    sorted_by_support = F.sort_array(
        F.collect_list(F.struct("baskets", "product_id"))
    ).getField("product_id")
    pruned = (
        lookup(baskets.entries, frequent_products, "product_id")
        .groupBy("order_id")
        .agg(sorted_by_support.alias("rest"))
    )
    empty_itemsets = pruned.select(
        F.array().cast("array<long>").alias("products"),
        "rest",
        F.lit(1).alias("baskets"),
    )

    levels = [
        frequent_products.select(F.array("product_id").alias("products"), "baskets")
    ]
    occurrences = _extend_itemsets(empty_itemsets)
    projections = []
    while not levels[-1].isEmpty():
        projections.append(materialize(_project_suffixes(occurrences)))
        drop_materialized(*projections[:-1])
        candidates = _extend_itemsets(projections[-1])
        counts = candidates.groupBy("products").agg(F.sum("baskets").alias("baskets"))
        levels.append(materialize(counts.filter(F.col("baskets") >= min_support)))
        occurrences = lookup(
            candidates, levels[-1].select("products"), "products", "semi"
        )
    return union_all(levels).withColumn("products", F.sort_array("products"))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each itemset with each product in its suffix, adding that product's ``position``."""
    extended = itemsets.select("*", F.posexplode("rest").alias("position", "next"))
    return extended.withColumn(
        "products", F.array_append("products", F.col("next"))
    ).drop("next")


def _project_suffixes(occurrences: DataFrame) -> DataFrame:
    extendable = occurrences.filter(F.col("position") < F.size("rest") - 1)
    return extendable.groupBy(
        "products", _slice_after("rest", "position").alias("rest")
    ).agg(F.sum("baskets").alias("baskets"))
