"""Tests for inserts, upserts, updates and row-level loading."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.one_by_one import post_transactions, run_batches
from tests.rows import make_customer, feed, item, message, order, product
from tests.support import assert_same_rows, load_rows, collect_rows, distinct_values
from tillwork.operators import admission, changes
from tillwork.plans import loading
from tillwork.shop import CUSTOMERS, DEFAULT_RUN_DATE, ORDERS, PRODUCTS, TABLES
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.sources.tables import read_tables_with_dependencies, read_table


@pytest.mark.parametrize("table", ["customers", "products", "orders", "order_items"])
def test_inserts_match_sequential_reference(spark, any_source, output, table):
    reference = run_batches(any_source, [table])
    result_df = getattr(loading, f"insert_{table}")(spark, any_source, output=output)
    assert_same_rows(collect_rows(result_df), reference.tables[table])
    assert_same_rows(load_rows(output, "violations"), reference.violations)
    assert distinct_values(
        load_rows(output, "rejected"), "batch_id"
    ) == distinct_values(reference.violations, "batch_id")


def test_violations_match_reference_with_multiple_tasks(
    spark, odd_source, output, monkeypatch
):
    monkeypatch.setattr(admission, "CLAIMS_PER_TASK", 20)
    loading.insert_customers(spark, odd_source, output=output)
    assert_same_rows(
        load_rows(output, "violations"),
        run_batches(odd_source, ["customers"]).violations,
    )


def test_apply_shop_feeds_matches_sequential_reference(spark, any_source, output):
    customers_run = run_batches(any_source, ["customers"])
    products_run = run_batches(any_source, ["products"], stored=customers_run.tables)
    runs = {
        "customers": customers_run,
        "products": products_run,
        "orders": post_transactions(any_source, products_run.tables),
    }
    batch_row_counts = Counter(
        (table.feed.removeprefix("new_").replace("_item", ""), batch_id)
        for table in TABLES
        for _, batch_id in distinct_values(
            load_rows(any_source, table.feed), "row_id", "batch_id"
        )
    )
    assert sorted(
        loading.apply_shop_feeds(spark, any_source, output=output).collect()
    ) == sorted(
        (
            stage,
            outcome["batch_id"],
            outcome["committed"],
            batch_row_counts[stage, outcome["batch_id"]],
        )
        for stage, run in runs.items()
        for outcome in run.outcomes
    )
    snapshot = PublishedSnapshot.at(spark, output)
    violations = [
        violation | {"stage": stage}
        for stage, run in runs.items()
        for violation in run.violations
    ]
    assert_same_rows(collect_rows(snapshot.latest("violations")), violations)
    for table in TABLES:
        actual_df, expected = (
            snapshot.latest(table.name),
            runs["orders"].tables[table.name.removeprefix("shop_")],
        )
        assert actual_df.schema == table.schema
        assert_same_rows(
            collect_rows(actual_df),
            [{name: row[name] for name in table.columns} for row in expected],
        )


def test_rejected_batch_releases_keys_and_reports_violations(
    spark, make_source, output
):
    source = make_source(
        shop_customers=[make_customer(1, email="zoe@mail.example")],
        new_customers=feed(
            [make_customer(2), make_customer(3, email="ZOË@mail.example")],
            [make_customer(2), make_customer(3, email="zoe@mail.example ")],
            [make_customer(2, email="other@mail.example")],
            [make_customer(4), make_customer(5, email="C4@mail.example")],
            [
                make_customer(6, join_date="2025-02-30"),
                make_customer(6, email="", city=None),
            ],
        ),
    )
    result_df = loading.insert_customers(spark, source, output=output)
    assert distinct_values(collect_rows(result_df), "customer_id", "batch_id") == {
        (1, None),
        (2, 2),
        (3, 2),
    }
    assert distinct_values(
        load_rows(output, "violations"),
        "batch_id",
        "row_id",
        "kind",
        "column_name",
        "value",
    ) == {
        (1, 2, "unique", "email", "ZOË@mail.example"),
        (3, 5, "primary_key", "customer_id", "2"),
        (4, 6, "unique", "email", "c4@mail.example"),
        (4, 7, "unique", "email", "C4@mail.example"),
        (5, 8, "type", "join_date", "2025-02-30"),
        (5, 8, "primary_key", "customer_id", "6"),
        (5, 9, "primary_key", "customer_id", "6"),
        (5, 9, "not_null", "city", None),
    }


def test_today_resolves_to_run_date_and_only_omitted_status_defaults_to_pending(
    spark, make_source
):
    messages = [
        message(1, 1, order(1, order_date="TODAY", status=None), omitted=["status"]),
        message(2, 2, order(2, status=None)),
    ]
    source = make_source(shop_customers=[make_customer(1)], new_orders=messages)
    result_df = loading.insert_orders(spark, source, run_date=date(2030, 1, 2))
    assert distinct_values(
        collect_rows(result_df), "order_id", "order_date", "status"
    ) == {(1, date(2030, 1, 2), "Pending")}


@pytest.mark.parametrize(
    ("table", "row", "broken"),
    [
        (
            CUSTOMERS,
            (2, "Ila", "Voss", "c2@mail.example", "Goa", "Goa", "2024-03-01", True),
            None,
        ),
        (
            CUSTOMERS,
            (2, "Ila", "Voss", "c1@mail.example", "Goa", "Goa", "2024-03-01", True),
            ("unique", "email"),
        ),
        (PRODUCTS, (2, "Fan", "Home", "Breezy", 12.5, 4), None),
        (PRODUCTS, (2, "Fan", "Home", "Breezy", -12.5, 4), ("check", "unit_price")),
        (PRODUCTS, (2, "Fan", "Home", "Breezy", 0.001, 4), ("check", "unit_price")),
        (PRODUCTS, (2, "Fan", "Home", "Breezy", "cheap", 4), ("type", "unit_price")),
        (PRODUCTS, (2, "Fan", "Home", "Breezy", "12.5", "4"), None),
        (PRODUCTS, (2, "Fan", "Home", "Breezy", "12.5", "many"), ("type", "stock_qty")),
        (ORDERS, (1, 1, date(2024, 3, 1), "Shipped", 0), None),
        (
            ORDERS,
            (1, 404, date(2024, 3, 1), "Shipped", 0),
            ("foreign_key", "customer_id"),
        ),
    ],
)
def test_literal_rows_are_inserted_by_position(spark, make_source, table, row, broken):
    existing_tables = read_tables_with_dependencies(
        spark,
        make_source(shop_customers=[make_customer(1)], shop_products=[product(1)]),
        table,
    )
    result = changes.insert_positional(
        spark.createDataFrame([row]), table, existing_tables, DEFAULT_RUN_DATE
    )
    assert distinct_values(collect_rows(result.violations), "kind", "column_name") == (
        {broken} if broken else set()
    )
    assert result.table.count() == existing_tables[table].count() + (broken is None)
    assert result.table.dtypes == existing_tables[table].dtypes


def test_insert_by_name_applies_defaults_to_missing_columns(spark, make_source):
    existing_tables = read_tables_with_dependencies(
        spark, make_source(shop_customers=[make_customer(1)]), ORDERS
    )
    df = spark.sql(
        "SELECT 2 * 4.5 total_amount, 'TODAY' order_date, 1 customer_id, 7 order_id"
    )
    result = changes.insert_named(df, ORDERS, existing_tables, DEFAULT_RUN_DATE)
    assert collect_rows(result.table) == [
        order(7, order_date=DEFAULT_RUN_DATE, status="Pending", total_amount=9)
    ]

    incomplete_df = df.drop("total_amount").withColumn("status", F.lit(None))
    violations = collect_rows(
        changes.insert_named(
            incomplete_df, ORDERS, existing_tables, DEFAULT_RUN_DATE
        ).violations
    )
    assert distinct_values(violations, "kind", "column_name") == {
        ("not_null", "total_amount"),
        ("not_null", "status"),
    }
    with pytest.raises(ValueError, match="no column note"):
        changes.insert_named(
            df.withColumn("note", F.lit("x")), ORDERS, existing_tables, DEFAULT_RUN_DATE
        )


def test_update_is_atomic(spark, make_source):
    source = make_source(
        shop_products=[
            product(1, stock_qty=5),
            product(2, stock_qty=1),
            product(3, stock_qty=0),
        ]
    )
    products_df = read_table(spark, source, PRODUCTS.name)
    condition = F.col("product_id") <= 2

    def decrement_stock(units):
        return changes.update_where(
            products_df, PRODUCTS, condition, {"stock_qty": F.col("stock_qty") - units}
        )

    assert distinct_values(
        collect_rows(decrement_stock(1).table), "product_id", "stock_qty"
    ) == {(1, 4), (2, 0), (3, 0)}
    rejected_update = decrement_stock(2)
    assert_same_rows(collect_rows(rejected_update.table), collect_rows(products_df))
    assert distinct_values(
        collect_rows(rejected_update.violations), "row_id", "column_name", "value"
    ) == {(2, "stock_qty", "-1")}
    with pytest.raises(ValueError, match="product_id"):
        changes.update_where(products_df, PRODUCTS, condition, {"product_id": F.lit(3)})


def test_upsert_products_is_idempotent(spark, odd_source, make_source, output):
    merged_rows = collect_rows(
        loading.upsert_products(spark, odd_source, output=output).drop("action")
    )
    rerun_source = make_source(
        shop_products=merged_rows, new_products=load_rows(odd_source, "new_products")
    )
    assert_same_rows(
        collect_rows(loading.upsert_products(spark, rerun_source).drop("action")),
        merged_rows,
    )
    rejected_ids = distinct_values(load_rows(output, "rejected"), "row_id")
    assert rejected_ids and rejected_ids == distinct_values(
        load_rows(output, "violations"), "row_id"
    )


def test_quarantine_cascades_from_invalid_parent_to_order_items(
    spark, make_source, output
):
    source = make_source(
        new_customers=feed(
            [
                make_customer(1),
                make_customer(2, email=None),
                make_customer(3, email="C1@mail.example"),
            ]
        ),
        new_products=feed([product(1)]),
        new_orders=feed([order(1), order(2, customer_id=2)]),
        new_order_items=feed([item(1, order_id=2), item(1), item(1)]),
    )
    loading.load_feeds_with_quarantine(spark, source, output=output)
    assert [load_rows(output, table.name) for table in TABLES] == [
        [make_customer(1)],
        [product(1)],
        [order(1)],
        [item(1)],
    ]
    assert [
        distinct_values(
            load_rows(output, f"{table.feed}_quarantine"), "row_id", "outcome"
        )
        for table in TABLES
    ] == [
        {(2, "invalid"), (3, "duplicate")},
        set(),
        {(2, "orphan")},
        {(1, "orphan"), (3, "duplicate")},
    ]
    for table in TABLES:
        assert (
            spark.read.parquet(f"{output}/{table.name}.parquet").schema == table.schema
        )


@pytest.mark.parametrize("suffix", ["", "/", "/inside", "/.."])
def test_rejects_output_path_overlapping_source(spark, odd_source, suffix):
    with pytest.raises(ValueError, match="overlaps"):
        loading.insert_products(spark, odd_source, output=odd_source + suffix)
