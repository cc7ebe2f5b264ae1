"""Load the feeds into the shop tables. Results are written to the output directory; the source is never modified."""

from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators import changes, integrity, quarantine
from tillwork.operators.frames import count_by, union_all
from tillwork.operators.posting import post_in_turn
from tillwork.plans.shop_reports import REPORT_CATEGORY
from tillwork.registry import job
from tillwork.schema import Table
from tillwork.session import run_concurrently
from tillwork.shop import (
    CUSTOMERS,
    DEFAULT_RUN_DATE,
    ITEMS,
    LOAD_ORDER,
    ORDERS,
    PRODUCTS,
    TABLES,
)
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.sources.scratch import scratch_step
from tillwork.sources.tables import (
    resolve_output_dir,
    read_messages,
    read_tables_with_dependencies,
    read_table,
    save_all,
)


def _save_change(change: changes.ChangeResult, table: Table, folder: str) -> DataFrame:
    """Save the updated table along with ``rejected`` and ``violations``, and return the saved table."""
    results = {
        table.name: change.table,
        "rejected": change.rejected,
        "violations": change.violations,
    }
    return save_all(change.table.sparkSession, folder, results)[table.name]


def _insert_feed(
    spark: SparkSession, source: str, table: Table, output: str | None, run_date: date
) -> DataFrame:
    output_dir = resolve_output_dir(spark, source, output)
    with scratch_step(spark):
        messages_df = read_messages(spark, source, table.feed)
        tables = read_tables_with_dependencies(spark, source, table)
        return _save_change(
            changes.insert_batches(messages_df, table, tables, run_date),
            table,
            output_dir,
        )


@job
def insert_customers(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Insert customer batches in order, rejecting any batch with a duplicate ID or email, or another violation."""
    return _insert_feed(spark, source, CUSTOMERS, output, DEFAULT_RUN_DATE)


@job
def insert_products(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Insert product batches in order, rejecting any batch with an invalid price or stock, or another violation."""
    return _insert_feed(spark, source, PRODUCTS, output, DEFAULT_RUN_DATE)


@job
def insert_orders(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Insert order batches sequentially, rejecting any batch with an unknown customer or another violation."""
    return _insert_feed(spark, source, ORDERS, output, run_date)


@job
def insert_order_items(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Insert line item batches for existing orders without updating stock, rejecting any batch with a violation."""
    return _insert_feed(spark, source, ITEMS, output, DEFAULT_RUN_DATE)


@job
def apply_shop_feeds(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Apply all shop feeds: insert customers and products, then post the orders, which may reference them.

    Returns one row per ``stage`` and batch, with its ``committed`` flag and ``sent_rows`` count. Each run publishes a
    single snapshot, so readers of the latest one never see orphan rows. The snapshot contains the four updated tables,
    each feed's rejected rows in ``<feed>_rejected``, and the ``violations`` by stage.
    """
    snapshot = PublishedSnapshot.at(spark, resolve_output_dir(spark, source, output))
    tables = read_tables_with_dependencies(spark, source, *TABLES)
    parent_tables = {"customers": CUSTOMERS, "products": PRODUCTS}

    def insert_parent_feed(table: Table) -> changes.ChangeResult:
        return changes.insert_batches(
            read_messages(spark, source, table.feed), table, tables, run_date
        )

    with scratch_step(spark):
        inserts = run_concurrently(
            spark,
            (partial(insert_parent_feed, table) for table in parent_tables.values()),
        )
        rejected, violations, outcomes = {}, {}, {}
        for (stage, table), change in zip(parent_tables.items(), inserts):
            tables[table], rejected[table], violations[stage] = change._replace(
                table=change.table.drop("batch_id")
            )
            counts_df = count_by(
                F.col("batch_id"),
                added=change.table.dropna(subset="batch_id"),
                refused=change.rejected,
            )
            outcomes[stage] = counts_df.selectExpr(
                "key batch_id", "refused = 0 committed", "added + refused sent_rows"
            )

        orders_df, items_df = (
            read_messages(spark, source, table.feed) for table in (ORDERS, ITEMS)
        )
        posting = post_in_turn(orders_df, items_df, tables, run_date)
        tables |= posting.applied_to(tables)
        rejected |= {
            ORDERS: posting.rolled_back_orders,
            ITEMS: posting.rolled_back_items,
        }
        violations["orders"] = posting.violations
        sent_rows = (F.col("order_rows") + F.col("item_rows")).alias("sent_rows")
        outcomes["orders"] = posting.transactions.select(
            "batch_id", "committed", sent_rows
        )

        results = {table.name: df.select(table.columns) for table, df in tables.items()}
        results |= {f"{table.feed}_rejected": df for table, df in rejected.items()}
        for name, stage_dfs in (("violations", violations), ("outcomes", outcomes)):
            results[name] = union_all(
                df.select(F.lit(stage).alias("stage"), "*")
                for stage, df in stage_dfs.items()
            )
        return snapshot.publish(results).latest("outcomes")


@job
def upsert_products(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the product feed into the products table, using the latest valid message for each product."""
    output_dir = resolve_output_dir(spark, source, output)
    with scratch_step(spark):
        messages_df = read_messages(spark, source, PRODUCTS.feed)
        products_df = read_table(spark, source, PRODUCTS.name)
        return _save_change(
            changes.upsert(messages_df, PRODUCTS, products_df, DEFAULT_RUN_DATE),
            PRODUCTS,
            output_dir,
        )


@job
def reprice_category(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    category: str = REPORT_CATEGORY,
    percent: Decimal = Decimal(-10),
) -> DataFrame:
    """Adjust a category's list prices by a percentage. No rows are updated if any new price violates a constraint."""
    new_price = F.round(F.col("unit_price") * F.lit(1 + Decimal(percent) / 100), 2)
    products_df = read_table(spark, source, PRODUCTS.name)
    change = changes.update_where(
        products_df, PRODUCTS, F.col("category") == category, {"unit_price": new_price}
    )
    return _save_change(change, PRODUCTS, resolve_output_dir(spark, source, output))


@job
def load_feeds_with_quarantine(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Load all four feeds with row-level validation, parent tables first, and return each message's outcome.

    Invalid, orphan and duplicate messages are written to ``<feed>_quarantine``, as are messages that depend on them.
    Stock is not decremented. The output contains the four updated tables and can be used as a source.
    """
    output_dir = resolve_output_dir(spark, source, output)
    tables = read_tables_with_dependencies(spark, source, *TABLES)

    def load_feed(table: Table) -> dict[str, DataFrame]:
        messages_df = quarantine.with_outcomes(
            read_messages(spark, source, table.feed), table, tables
        )
        is_loaded = F.col("outcome") == quarantine.LOADED
        loaded_df = integrity.cast_to_table_schema(
            messages_df.filter(is_loaded), table, run_date
        ).select(table.columns)
        results = {
            table.name: tables[table].unionByName(loaded_df),
            f"{table.feed}_quarantine": messages_df.filter(~is_loaded),
            f"{table.feed}_outcomes": messages_df.select(
                F.lit(table.feed).alias("feed"), "row_id", "outcome"
            ),
        }
        return save_all(spark, output_dir, results)

    outcomes = []
    with scratch_step(spark):
        for level in LOAD_ORDER:
            for table, saved_dfs in zip(
                level,
                run_concurrently(spark, (partial(load_feed, table) for table in level)),
            ):
                tables[table] = saved_dfs[table.name]
                outcomes.append(saved_dfs[f"{table.feed}_outcomes"])
    return union_all(outcomes)
