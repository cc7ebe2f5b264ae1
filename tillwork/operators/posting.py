"""Order transactions: atomically insert orders and their items and decrement stock.

``orders`` and ``items`` are deduplicated feed messages. ``stored`` must contain the products table and at least the
keys of the other three shop tables.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.operators import integrity
from tillwork.operators.admission import build_claims
from tillwork.operators.changes import (
    accepted_rows,
    filter_batches,
    validate_batches,
    build_key_claims,
)
from tillwork.operators.frames import union_all
from tillwork.operators.joins import lookup, materialize_for_join
from tillwork.schema import Table
from tillwork.session import run_concurrently
from tillwork.shop import ITEMS, ORDERS, PRODUCTS
from tillwork.sources.scratch import materialize


class Posting(NamedTuple):
    """The orders and items to insert, the sold products with updated stock, and the rolled-back rows and violations.

    ``transactions`` has the columns of ``summarize_transactions`` plus a ``committed`` flag.
    """

    added_orders: DataFrame
    added_items: DataFrame
    sold_products: DataFrame
    transactions: DataFrame
    rolled_back_orders: DataFrame
    rolled_back_items: DataFrame
    violations: DataFrame

    def applied_to(self, stored: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Return the full orders, items and products tables after this posting. New rows keep their ``batch_id``."""
        unsold_products = stored[PRODUCTS].join(
            self.added_items.select("product_id").distinct(), "product_id", "anti"
        )
        return {
            ORDERS: stored[ORDERS].unionByName(
                self.added_orders, allowMissingColumns=True
            ),
            ITEMS: stored[ITEMS].unionByName(
                self.added_items, allowMissingColumns=True
            ),
            PRODUCTS: unsold_products.unionByName(self.sold_products),
        }


def post_in_turn(
    orders: DataFrame,
    items: DataFrame,
    stored: Mapping[Table, DataFrame],
    run_date: date,
) -> Posting:
    """Post each ``batch_id`` as a transaction, as if executed serially in ascending order.

    Each transaction is validated against the state it would produce: its items may reference its own orders or those
    of earlier committed transactions, and it sees the stock remaining after those commits. A failed transaction
    reserves no keys or stock.
    """
    orders, items = _prepare_messages(orders, items)
    violations = _validate_transactions(orders, items, stored).drop("lost_to_earlier")
    return _posting(orders, items, stored, run_date, violations, failed=violations)


def find_transaction_violations(
    orders: DataFrame, items: DataFrame, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Return all violations for each ``post_in_turn`` transaction, as reported by ``validate_batches``.

    Insufficient stock is reported for each item that requests the product, with the product ID as the value.
    """
    return _validate_transactions(*_prepare_messages(orders, items), stored)


def summarize_transactions(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``order_rows``, ``item_rows`` and a ``digest`` that fingerprints the messages of each ``batch_id``."""

    def hash_messages(messages: DataFrame, table: Table) -> DataFrame:
        digest = F.xxhash64(*table.feed_schema.names).alias("digest")
        is_order = F.lit(table is ORDERS).alias("is_order")
        return integrity.with_default_values(messages, table).select(
            "batch_id", is_order, digest
        )

    return (
        hash_messages(orders, ORDERS)
        .union(hash_messages(items, ITEMS))
        .groupBy("batch_id")
        .agg(
            F.count_if("is_order").alias("order_rows"),
            F.count_if(~F.col("is_order")).alias("item_rows"),
            F.bit_xor("digest").alias("digest"),
        )
    )


def post_single_transaction(
    orders: DataFrame,
    items: DataFrame,
    stored: Mapping[Table, DataFrame],
    run_date: date,
) -> Posting:
    """Post all messages as a single transaction, regardless of ``batch_id``. Every violation is reported."""
    orders, items = _prepare_messages(orders, items)
    known_orders = union_all(
        df.select("order_id")
        for df in (stored[ORDERS], orders.select("order_id").distinct())
    )
    # Sum as decimal because invalid quantities are included and could overflow a bigint.
    demand = items.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("decimal(28,0)")).alias("units")
    )
    shortages = (
        stored[PRODUCTS]
        .join(demand, "product_id")
        .filter(F.col("stock_qty") < F.col("units"))
    )
    violations = union_all(
        [
            integrity.find_violations(orders, ORDERS, stored),
            integrity.find_violations(items, ITEMS, {**stored, ORDERS: known_orders}),
            *integrity.duplicate_key_violations(orders, ORDERS),
            *integrity.duplicate_key_violations(items, ITEMS),
            integrity.as_violations(
                shortages.selectExpr("product_id value"),
                PRODUCTS,
                integrity.CHECK,
                "stock_qty",
            ),
        ]
    )
    violations = materialize(violations)
    all_batches = union_all(df.select("batch_id") for df in (orders, items))
    failed = all_batches.limit(0) if violations.isEmpty() else all_batches
    return _posting(orders, items, stored, run_date, violations, failed)


def _posting(
    orders: DataFrame,
    items: DataFrame,
    stored: Mapping[Table, DataFrame],
    run_date: date,
    violations: DataFrame,
    failed: DataFrame,
) -> Posting:
    """Build the result of committing every transaction whose ``batch_id`` is not in ``failed``."""
    added_items = accepted_rows(items, ITEMS, failed, run_date)
    rollbacks = (
        failed.select("batch_id").distinct().withColumn("committed", F.lit(False))
    )
    transactions = (
        summarize_transactions(orders, items)
        .join(rollbacks, "batch_id", "left")
        .fillna({"committed": True})
    )
    return Posting(
        accepted_rows(orders, ORDERS, failed, run_date),
        added_items,
        _decrement_stock(stored[PRODUCTS], added_items),
        transactions,
        filter_batches(orders, failed, faulty=True),
        filter_batches(items, failed, faulty=True),
        violations,
    )


def _prepare_messages(orders: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Apply defaults to both inputs and materialize them so that validation and posting see the same rows."""
    filled_dfs = (
        integrity.with_default_values(orders, ORDERS),
        integrity.with_default_values(items, ITEMS),
    )
    return run_concurrently(
        orders.sparkSession, (partial(materialize, df) for df in filled_dfs)
    )


def _validate_transactions(
    orders: DataFrame, items: DataFrame, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    # Whether an item's order exists can depend on other transactions, so that foreign key is checked through claims.
    item_violations = integrity.find_violations(
        items, ITEMS, {table: stored[table] for table in (ITEMS, PRODUCTS)}
    )
    violations = integrity.find_violations(orders, ORDERS, stored).unionByName(
        item_violations
    )
    is_stock = F.col("resource") == "stock_qty"
    is_reference = F.isnull("amount")
    is_order_key = (F.col("resource") == ORDERS.key) & ~is_reference
    table_name = (
        F.when(is_stock, PRODUCTS.name)
        .when(is_order_key, ORDERS.name)
        .otherwise(ITEMS.name)
    )
    kind = (
        F.when(is_stock, integrity.CHECK)
        .when(is_reference, integrity.FOREIGN_KEY)
        .otherwise(integrity.PRIMARY_KEY)
    )
    return validate_batches(
        violations, _build_claims(orders, items, stored), table_name, kind
    )


def _build_claims(
    orders: DataFrame, items: DataFrame, stored: Mapping[Table, DataFrame]
) -> DataFrame:
    """Build each transaction's claims on keys and stock, and its dependencies on orders from other transactions."""
    join_keys = ["batch_id", "order_id"]
    references = items.select("row_id", *join_keys).dropna()
    external_refs = lookup(
        references, orders.select(join_keys).distinct(), join_keys, "anti"
    )
    unresolved_refs = materialize_for_join(
        lookup(
            materialize_for_join(external_refs),
            stored[ORDERS].select("order_id"),
            "order_id",
            "anti",
        )
    )
    quantities = items.select("row_id", "batch_id", "product_id", "quantity").dropna()
    stock_requests = lookup(
        quantities, stored[PRODUCTS].select("product_id", "stock_qty"), "product_id"
    )
    return union_all(
        [
            *build_key_claims(orders, ORDERS),
            *build_key_claims(items, ITEMS),
            build_claims(unresolved_refs, "order_id", "order_id", amount=None),
            build_claims(
                stock_requests,
                "stock_qty",
                "product_id",
                amount=F.col("quantity"),
                capacity=F.col("stock_qty"),
            ),
        ]
    )


def _decrement_stock(products: DataFrame, items: DataFrame) -> DataFrame:
    units_sold = items.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    remaining_stock = (F.col("stock_qty") - F.col("units")).cast("int")
    return (
        products.join(units_sold, "product_id")
        .withColumn("stock_qty", remaining_stock)
        .drop("units")
    )
