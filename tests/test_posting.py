"""Tests for order transactions: outcomes, stopping and resuming, and visibility to readers."""

from collections import Counter

import pytest

from tests.one_by_one import post_transactions
from tests.rows import make_customer, feed, item, message, order, product
from tests.support import (
    append_rows,
    assert_posted_matches_reference,
    assert_same_rows,
    get_file_mtimes,
    load_rows,
    collect_rows,
    distinct_values,
)
from tillwork.operators import admission
from tillwork.plans import posting
from tillwork.shop import PRODUCTS
from tillwork.sources import publishing
from tillwork.sources.publishing import PublishedSnapshot

SHOP_TABLES = {
    "shop_customers": [make_customer(1)],
    "shop_products": [product(1, stock_qty=10), product(2, stock_qty=1)],
}


def test_posting_matches_sequential_reference(spark, any_source, output):
    reference = post_transactions(any_source)
    assert_same_rows(
        collect_rows(posting.post_orders(spark, any_source, output=output)),
        reference.outcomes,
    )
    assert_posted_matches_reference(spark, output, reference)


def test_posting_matches_reference_with_multiple_tasks(
    spark, odd_source, output, monkeypatch
):
    monkeypatch.setattr(admission, "CLAIMS_PER_TASK", 20)
    posting.post_orders(spark, odd_source, output=output)
    assert_posted_matches_reference(spark, output, post_transactions(odd_source))


def test_rollback_reason_counts_match_reference_violations(spark, any_source):
    reference = post_transactions(any_source)
    result = posting.rollback_reasons(spark, any_source).collect()
    columns = ("table_name", "kind", "column_name", "batch_id")
    violations = distinct_values(reference.violations, *columns)
    violations_if_first = distinct_values(reference.violations_if_first, *columns)
    reasons_per_batch = Counter(batch_id for *_, batch_id in violations)
    assert len({row[:3] for row in result}) == 25 and sum(
        row.rolled_back for row in result
    ) == len(violations)
    for row in result:
        matches = {violation for violation in violations if violation[:3] == row[:3]}
        assert row[3:] == (
            len(matches),
            sum(reasons_per_batch[batch_id] == 1 for *_, batch_id in matches),
            len(matches - violations_if_first),
        )


def test_rollback_releases_keys_and_stock_for_later_transactions(
    spark, make_source, output
):
    source = make_source(
        **SHOP_TABLES,
        new_orders=feed(
            [order(1)], [order(2)], [], [order(2)], [order(1)], [], [], [order(3)]
        ),
        new_order_items=feed(
            [item(1, quantity=3), item(2, quantity=3)],
            [
                item(3, order_id=2, quantity=4),
                item(4, order_id=2, product_id=2, quantity=2),
            ],
            [item(5, order_id=2)],
            [item(3, order_id=2, quantity=3)],
            [],
            [item(6, order_id=3)],
            [item(7, order_id=1)],
        ),
    )
    transactions = collect_rows(posting.post_orders(spark, source, output=output))
    assert sorted(row["batch_id"] for row in transactions if row["committed"]) == [
        1,
        4,
        7,
        8,
    ]
    snapshot = PublishedSnapshot.at(spark, output)
    assert distinct_values(
        collect_rows(snapshot.read("violations")),
        "batch_id",
        "table_name",
        "kind",
        "value",
    ) == {
        (2, "shop_products", "check", "2"),
        (3, "shop_order_items", "foreign_key", "2"),
        (5, "shop_orders", "primary_key", "1"),
        (6, "shop_order_items", "foreign_key", "3"),
    }
    assert distinct_values(
        collect_rows(snapshot.read("rolled_back_items")), "batch_id"
    ) == {(2,), (3,), (6,)}
    assert distinct_values(
        collect_rows(snapshot.latest(PRODUCTS.name)), "product_id", "stock_qty"
    ) == {(1, 0), (2, 1)}


def test_resume_matches_uninterrupted_run_and_rerun_is_noop(spark, any_source, output):
    reference = post_transactions(any_source)
    stock_rows = collect_rows(
        posting.post_orders_resume(spark, any_source, output=output)
    )
    assert_posted_matches_reference(spark, output, reference)
    expected_stock = distinct_values(
        reference.tables["products"], "product_id", "stock_qty"
    )
    assert distinct_values(stock_rows, "product_id", "stock_after") == expected_stock
    assert all(
        row["stock_before"] - row["units_posted"] == row["stock_after"]
        for row in stock_rows
    )

    mtimes_before = get_file_mtimes(output)
    posting.post_orders(spark, any_source, output=output, steps=3)
    assert get_file_mtimes(output) == mtimes_before


def test_crash_during_publish_preserves_previous_snapshot(
    spark, odd_source, output, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("simulated loss of the application")

    posting.post_orders(spark, odd_source, output=output, steps=4, stop_after=1)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(publishing, "create_marker", simulate_crash)
        posting.post_orders(spark, odd_source, output=output)
    assert PublishedSnapshot.at(spark, output).numbers == range(1)

    reference = post_transactions(odd_source)
    assert_same_rows(
        collect_rows(posting.post_orders(spark, odd_source, output=output, steps=2)),
        reference.outcomes,
    )
    assert_posted_matches_reference(spark, output, reference)


def test_rerun_posts_new_transactions_and_raises_on_late_arriving_rows(
    spark, make_source, output
):
    order_feed = feed([order(1)], [], [order(3)])
    source = make_source(**SHOP_TABLES, new_orders=order_feed)
    posting.post_orders(spark, source, output=output)
    mtimes_before = get_file_mtimes(output)
    for batch_id in (2, 3):
        late_source = make_source(
            **SHOP_TABLES,
            new_orders=order_feed,
            new_order_items=[message(1, batch_id, item(1))],
        )
        with pytest.raises(
            ValueError, match=f"1 transactions, from batch {batch_id} on"
        ):
            posting.post_orders(spark, late_source, output=output)
    assert get_file_mtimes(output) == mtimes_before

    append_rows(source, "new_order_items", [message(1, 4, item(1))])
    transactions_df = posting.post_orders(spark, source, output=output)
    assert sorted(transactions_df.collect()) == [
        (1, True, 1, 0),
        (3, True, 1, 0),
        (4, True, 0, 1),
    ]


def test_retried_delivery_is_idempotent_and_reports_committed(
    spark, make_source, output
):
    first_source, second_source = (
        make_source(**SHOP_TABLES, new_orders=feed([order(order_id)]))
        for order_id in (1, 2)
    )

    def post_delivery(source):
        report_df = posting.post_orders_all_or_nothing(spark, source, output=output)
        return report_df.filter("table_name = 'shop_orders'").first()[1:]

    assert [post_delivery(first_source), post_delivery(second_source)] == [
        (0, 0, 1, True),
        (1, 0, 2, True),
    ]
    mtimes_before = get_file_mtimes(output)
    assert post_delivery(first_source) == (0, 0, 1, True)
    assert get_file_mtimes(output) == mtimes_before


def test_stale_writer_cannot_overwrite_published_snapshot(spark, output):
    stale_snapshot = PublishedSnapshot.at(spark, output)
    stale_snapshot.publish({"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        stale_snapshot.publish({"numbers": spark.range(5)})
    assert PublishedSnapshot.at(spark, output).read("numbers").count() == 1


@pytest.mark.parametrize(("quantity", "commits"), [(5, True), (6, False)])
def test_one_oversold_unit_rolls_back_entire_delivery(
    spark, make_source, output, quantity, commits
):
    items = feed([item(1, order_id=2, quantity=5)], [item(2, quantity=quantity)])
    source = make_source(
        **SHOP_TABLES, new_orders=feed([order(1)], [order(2)]), new_order_items=items
    )
    report = collect_rows(
        posting.post_orders_all_or_nothing(spark, source, output=output)
    )
    assert distinct_values(
        report, "table_name", "bad_rows", "rows_after", "committed"
    ) == {
        ("shop_orders", 0, 2 * commits, commits),
        ("shop_order_items", 0, 2 * commits, commits),
        ("shop_products", 1 - commits, 2, commits),
    }
    assert len(load_rows(output, "violations")) == 1 - commits
    products_df = posting.current_tables(PublishedSnapshot.at(spark, output), source)[
        PRODUCTS
    ]
    assert distinct_values(collect_rows(products_df), "product_id", "stock_qty") == {
        (1, 0 if commits else 10),
        (2, 1),
    }
