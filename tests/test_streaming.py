"""Tests that streaming jobs process every message exactly once across stops, failures and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_tables
from tests.rows import item, message, order, product, make_stock_change
from tests.support import (
    LARGE_DATA_CONF,
    append_rows,
    assert_matches_sql,
    keep_running,
    collect_rows,
    count_scanned_rows,
    distinct_values,
)
from tillwork.registry import all_jobs, equivalent_sql
from tillwork.sources import publishing, upserts
from tillwork.sources.publishing import PublishedSnapshot
from tillwork.streaming import running, stored_keys

FEEDS = ("listing_files", "new_orders", "new_order_items", "stock_changes")
SQL_STATEMENTS = {
    name: statement
    for name, statement in equivalent_sql().items()
    if name.startswith("stream_")
}
SECONDS_PER_HOUR = 3600


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_stream_recovers_from_failure_between_output_commit_and_checkpoint(
    spark, make_source, output, monkeypatch, name
):
    tables = generate_edge_case_tables(seed=2)
    job = all_jobs()[name]
    source = make_source(**tables | {feed: tables[feed][::2] for feed in FEEDS})
    original_create_marker = publishing.create_marker

    def create_marker_then_fail(*args):
        original_create_marker(*args)
        raise OSError("simulated loss of the application")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(publishing, "create_marker", create_marker_then_fail)
        job(spark, source, output=output)
    for feed in FEEDS:
        append_rows(source, feed, tables[feed][1::2])
    assert_matches_sql(job(spark, source, output=output), source, SQL_STATEMENTS[name])


def test_items_join_to_heavily_duplicated_order_across_time_buckets(spark, make_source):
    orders = [message(i, 1, order(1), seconds=i * 300) for i in range(-30, 60)]
    items = [message(i, 1, item(i), seconds=i * 150 + i % 2) for i in range(-60, 120)]
    source = make_source(new_orders=orders, new_order_items=items)
    name = "stream_match_order_items"
    assert_matches_sql(all_jobs()[name](spark, source), source, SQL_STATEMENTS[name])


def test_stream_reads_feed_from_catalog_table(spark, odd_source):
    spark.sql("CREATE DATABASE feeds")
    spark.catalog.createTable("feeds.new_orders", f"{odd_source}/new_orders.parquet")
    name = "stream_hourly_order_intake"
    assert_matches_sql(
        all_jobs()[name](spark, "catalog:feeds"), odd_source, SQL_STATEMENTS[name]
    )


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="new_orders"):
        running.stream_messages(spark, str(tmp_path), "new_orders")


def test_orders_are_routed_to_separate_outputs(spark, odd_source, output):
    all_jobs()["stream_validate_orders"](spark, odd_source, output=output)
    snapshot = PublishedSnapshot.at(spark, output)
    assert distinct_values(collect_rows(snapshot.read("accepted")), "verdict") == {
        ("accepted",)
    }
    rejection_reasons = {
        row["verdict"] for row in collect_rows(snapshot.read("rejected"))
    }
    assert rejection_reasons == {
        "missing_value",
        "bad_value",
        "stored_key",
        "unknown_customer",
    }


def test_upserted_table_returns_latest_rows_before_and_after_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(upserts, "WHOLE_EVERY", 3)
    snapshot = PublishedSnapshot.at(spark, output)
    expected = {}
    for version, key in enumerate((1, 2, 1, 3, 2)):
        updates_df = spark.createDataFrame([(key, version)], "key int, turn int")
        snapshot = snapshot.publish(
            upserts.prepare_upsert(updates_df, snapshot, "table", "key")
        )
        expected[key] = version
        assert sorted(
            upserts.read_upserted_table(snapshot, "table", "key").collect()
        ) == sorted(expected.items())


def test_running_stream_ingests_new_files(spark, make_source, output):
    source = make_source(
        shop_products=[product(1, stock_qty=10)],
        stock_changes=[make_stock_change(1, 1, -4)],
    )
    with keep_running(
        spark, all_jobs()["stream_stock_levels"], source, output=output
    ) as wait_until:
        wait_until(lambda: PublishedSnapshot.at(spark, output).numbers)
        append_rows(
            source,
            "stock_changes",
            [make_stock_change(1, 1, -4), make_stock_change(2, 1, -7)],
        )
        wait_until(lambda: 1 in PublishedSnapshot.at(spark, output).numbers)
    levels_df = upserts.read_upserted_table(
        PublishedSnapshot.at(spark, output), "levels", "product_id"
    )
    assert distinct_values(
        collect_rows(levels_df), "change_count", "stock_level", "is_short"
    ) == {(2, -1, True)}


def test_streamed_listings_with_too_many_fields_are_quarantined(
    spark, make_source, output
):
    malformed = "2" + "," * 13 + "surplus"
    source = make_source(
        listing_files=[
            {"file_id": 1, "file_name": "a.csv", "content": f"id\n1,Cap\n{malformed}\n"}
        ]
    )
    assert distinct_values(
        collect_rows(all_jobs()["stream_clean_listings"](spark, source, output=output)),
        "title",
    ) == {("Cap",)}
    assert distinct_values(
        collect_rows(
            PublishedSnapshot.at(spark, f"{output}/listings").read("quarantine")
        ),
        "record",
    ) == {(malformed,)}


def test_later_micro_batches_scan_only_matching_key_index_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(stored_keys, "KEYS_PER_FOLDER", 1000)
    key_index = stored_keys.PartitionedKeyIndex(spark.range(-5000, 15_000), "id")
    batch_df = spark.createDataFrame(
        [(-5000,), (14_999,), (2**63 - 1,), (None,)], "id long"
    )
    first_lookup_df = key_index.near(batch_df)
    second_lookup_df = key_index.near(batch_df)
    assert (
        first_lookup_df.join(batch_df, "id").count()
        == second_lookup_df.join(batch_df, "id").count()
        == 2
    )
    assert count_scanned_rows(second_lookup_df) == 2000
    assert key_index.near(spark.range(15_000, 99_000)).isEmpty()


def test_validation_with_partitioned_key_index_matches_sql(
    spark, make_source, monkeypatch
):
    monkeypatch.setattr(stored_keys, "KEYS_PER_FOLDER", 10)
    monkeypatch.setattr(running, "BYTES_PER_CORE", 1)
    tables = generate_edge_case_tables(seed=4)
    name = "stream_validate_orders"
    source = make_source(**tables | {"new_orders": tables["new_orders"][:5]})
    append_rows(source, "new_orders", tables["new_orders"][5:])
    assert_matches_sql(all_jobs()[name](spark, source), source, SQL_STATEMENTS[name])


def test_items_with_skewed_order_key_are_distributed_across_tasks(
    spark, make_source, output
):
    session = spark.newSession()
    partition_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.files.minPartitionNum": "64",
    }
    for key, value in (LARGE_DATA_CONF | partition_conf).items():
        session.conf.set(key, value)
    items = [message(i, 1, item(i)) for i in range(3200)]
    source = make_source(new_orders=[message(1, 1, order(1))], new_order_items=items)
    matched_df = all_jobs()["stream_match_order_items"](session, source, output=output)
    rows_per_task = [
        row["count"]
        for row in matched_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_task) == 3200 and len(rows_per_task) >= 8


def test_matching_reads_only_stored_messages_within_join_window(
    spark, make_source, output, monkeypatch
):
    source = make_source(new_orders=[message(1, 1, order(1))])
    job = all_jobs()["stream_match_order_items"]
    job(spark, source, output=output)
    append_rows(
        source, "new_orders", [message(2, 1, order(1), seconds=9 * SECONDS_PER_HOUR)]
    )
    job(spark, source, output=output)

    calls, original_read = [], PublishedSnapshot.read
    monkeypatch.setattr(
        PublishedSnapshot,
        "read",
        lambda self, *args: calls.append(args) or original_read(self, *args),
    )
    append_rows(source, "new_order_items", [message(1, 1, item(1), seconds=600)])
    assert distinct_values(
        collect_rows(job(spark, source, output=output)), "order_row_id", "item_row_id"
    ) == {(1, 1)}
    assert [args for args in calls if args[0] == "messages"] == [("messages", [0])]
