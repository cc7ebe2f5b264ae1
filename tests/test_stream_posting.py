"""Tests that streaming order posting loses no messages, commits atomically and does not slow down as history grows."""

import os
import time
from pathlib import Path

import pytest

from tests.odd_tables import generate_edge_case_tables
from tests.one_by_one import post_transactions
from tests.rows import make_customer, item, message, order, product
from tests.support import (
    append_rows,
    assert_posted_matches_reference,
    assert_same_rows,
    keep_running,
    collect_rows,
    distinct_values,
)
from tillwork.sources import upserts
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.streaming import posting, running
from tillwork.streaming.posting import stream_post_orders

FEEDS = ("new_orders", "new_order_items")
SHOP_TABLES = {
    "shop_customers": [make_customer(1)],
    "shop_products": [product(1, stock_qty=10), product(2)],
}
SECONDS_PER_HOUR = 3600


def append_transaction(source, batch_id, *, item_id=None):
    """Append a transaction with one order and one item, timestamped two hours after the previous batch."""
    rows = order(batch_id), item(item_id or batch_id, order_id=batch_id)
    for name, row in zip(FEEDS, rows):
        append_rows(
            source,
            name,
            [message(batch_id, batch_id, row, seconds=batch_id * 2 * SECONDS_PER_HOUR)],
        )


def assert_matches_reference(result_df, source):
    expected = [
        outcome | {"late_rows": 0} for outcome in post_transactions(source).outcomes
    ]
    assert_same_rows(collect_rows(result_df.drop("state")), expected)


def test_out_of_order_file_backlog_is_posted_without_data_loss(
    spark, make_source, output, monkeypatch
):
    tables = generate_edge_case_tables(seed=3)
    feeds = {
        name: sorted(tables.pop(name), key=lambda row: row["sent_at"]) for name in FEEDS
    }
    source = make_source(**tables)
    for name, rows in feeds.items():
        append_rows(source, name, rows[: len(rows) // 2])
        append_rows(source, name, rows[len(rows) // 2 :])
        for age, path in enumerate(sorted(Path(source, f"{name}.parquet").iterdir())):
            os.utime(
                path, (time.time(), time.time() - age * 10 * 24 * SECONDS_PER_HOUR)
            )
    monkeypatch.setattr(running, "BYTES_PER_CORE", 1)

    result_df = stream_post_orders(spark, source, output=output, wait_hours=1)
    assert len(PublishedSnapshot.at(spark, f"{output}/inbox").numbers) > 1
    assert distinct_values(collect_rows(result_df), "state") == {
        ("final",),
        ("provisional",),
    }
    assert_matches_reference(result_df, source)

    finalized_df = stream_post_orders(
        spark, source, output=output, wait_hours=1, close_feeds=True
    )
    assert distinct_values(collect_rows(finalized_df), "state") == {("final",)}
    assert_matches_reference(finalized_df, source)
    assert_posted_matches_reference(spark, f"{output}/shop", post_transactions(source))


@pytest.mark.parametrize(
    "fed", [(), FEEDS[:1], FEEDS[1:]], ids=["no-messages", "only-orders", "only-items"]
)
def test_transactions_stay_provisional_while_a_feed_is_empty(spark, make_source, fed):
    factories = {"new_orders": order, "new_order_items": item}
    feeds = {
        name: [
            message(key, key, factories[name](key), seconds=key * 10**6)
            for key in (1, 2)
        ]
        for name in fed
    }
    source = make_source(**(SHOP_TABLES | feeds if fed else {}))
    result_df = stream_post_orders(spark, source)
    assert_matches_reference(result_df, source)
    assert result_df.filter("state != 'provisional'").isEmpty()


def test_transaction_split_across_runs_is_validated_atomically(
    spark, make_source, output
):
    source = make_source(**SHOP_TABLES)
    append_transaction(source, 1)
    first_run_df = stream_post_orders(spark, source, output=output)
    assert distinct_values(
        collect_rows(first_run_df), "committed", "item_rows", "state"
    ) == {(True, 1, "provisional")}
    assert PublishedSnapshot.at(spark, f"{output}/shop").read("shop_orders").isEmpty()

    append_rows(
        source,
        "new_order_items",
        [message(2, 1, item(2, quantity=10), seconds=2 * SECONDS_PER_HOUR + 4)],
    )
    second_run_df = stream_post_orders(spark, source, output=output)
    assert distinct_values(collect_rows(second_run_df), "committed", "item_rows") == {
        (False, 2)
    }


def test_late_arriving_messages_are_reported(spark, make_source, output):
    source = make_source(**SHOP_TABLES)
    for batch_id in (2, 3):
        append_transaction(source, batch_id)
    append_rows(
        source, "new_orders", [message(9, 9, order(9), seconds=18 * SECONDS_PER_HOUR)]
    )
    stream_post_orders(spark, source, output=output, wait_hours=1)

    append_rows(
        source, "new_order_items", [message(7, 2, item(7)), message(8, 1, item(8))]
    )
    result_df = stream_post_orders(spark, source, output=output, wait_hours=1)
    assert sorted(result_df.collect()) == [
        (1, False, 0, 0, "set_aside", 1),
        (2, True, 1, 1, "final", 1),
        (3, True, 1, 1, "provisional", 0),
        (9, True, 1, 0, "provisional", 0),
    ]
    assert distinct_values(
        collect_rows(PublishedSnapshot.at(spark, f"{output}/shop").read("late")),
        "item_id",
    ) == {(7,), (8,)}


def test_files_read_per_micro_batch_stay_bounded_as_history_grows(
    spark, make_source, output, monkeypatch
):
    file_counts = []
    original_post = posting.post_in_turn

    def count_files_and_post(orders_df, items_df, tables, run_date):
        file_counts.append(
            len(
                {
                    file
                    for df in (orders_df, items_df, *tables.values())
                    for file in df.inputFiles()
                }
            )
        )
        return original_post(orders_df, items_df, tables, run_date)

    monkeypatch.setattr(posting, "post_in_turn", count_files_and_post)
    monkeypatch.setattr(upserts, "WHOLE_EVERY", 2)
    source = make_source(**SHOP_TABLES)
    append_transaction(source, 1)

    def count_posted_transactions():
        snapshot = PublishedSnapshot.at(spark, f"{output}/shop")
        return snapshot.read("transactions").count() if snapshot.numbers else None

    with keep_running(
        spark, stream_post_orders, source, output=output, wait_hours=1
    ) as wait_until:
        for batch_id in range(2, 8):
            append_transaction(source, batch_id, item_id=1 if batch_id == 6 else None)
            wait_until(lambda: count_posted_transactions() == batch_id - 1)
    # The tolerance is needed because files from the two feeds may arrive in the same or in separate micro-batches.
    assert max(file_counts[4:6]) <= max(file_counts[2:4]) + 2

    snapshot = PublishedSnapshot.at(spark, f"{output}/shop")
    assert distinct_values(
        collect_rows(snapshot.read("shop_products", [3])), "product_id"
    ) == {(1,)}
    stream_post_orders(spark, source, output=output, close_feeds=True)
    assert_posted_matches_reference(spark, f"{output}/shop", post_transactions(source))
