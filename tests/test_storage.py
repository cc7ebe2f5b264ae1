"""Tests for the catalog database, clustered tables and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.rows import make_customer, order
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    load_rows,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
    distinct_values,
)
from tillwork.plans import sales, sales_sql, shop_reports, storage
from tillwork.registry import all_jobs
from tillwork.shop import CUSTOMERS, ORDERS, PRODUCTS, STATUSES
from tillwork.sources import scratch
from tillwork.sources.clustering import read_clustered, write_clustered


def test_database_loads_idempotently_reports_violations_and_is_queryable(
    spark, odd_source, output
):
    first_run = collect_rows(
        storage.create_shop_database(
            spark, odd_source, database="outlet", location=output
        )
    )
    assert_same_rows(
        collect_rows(
            storage.create_shop_database(spark, odd_source, database="outlet")
        ),
        first_run,
    )
    assert spark.catalog.currentDatabase() == "outlet"
    assert distinct_values(
        load_rows(output, "rule_breaches"), "kind", "column_name"
    ) >= {
        ("type", "city"),
        ("unique", "email"),
        ("check", "status"),
        ("foreign_key", "product_id"),
    }
    catalog_df, files_df = (
        shop_reports.order_lines(spark, source)
        for source in ("catalog:outlet", odd_source)
    )
    assert_same_rows(collect_rows(catalog_df), collect_rows(files_df))

    spark.sql("INSERT INTO shop_orders (order_id, customer_id) VALUES (-1, 1)")
    assert (
        spark.sql("SELECT status FROM shop_orders WHERE order_id = -1").first().status
        == "Pending"
    )
    with pytest.raises(ValueError, match="already exists"):
        storage.create_shop_database(
            spark, odd_source, database="outlet", location=f"{output}-elsewhere"
        )


def test_bucketed_orders_and_items_join_without_a_shuffle(
    spark, sample_source, output, as_if_large
):
    storage.create_shop_database(
        spark, sample_source, database="bucketed", location=output, buckets=4
    )
    report_df = sales.top_products_per_category(spark, "catalog:bucketed")
    assert "hashpartitioning(order_id" not in get_physical_plan(report_df)
    assert_matches_sql(report_df, sample_source, sales_sql.TOP_PRODUCTS_PER_CATEGORY)


def test_existing_managed_table_is_not_overwritten(spark, odd_source):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.shop_products")
    with pytest.raises(ValueError, match="not made by this job"):
        storage.create_shop_database(spark, odd_source, database="taken")
    assert spark.table("taken.shop_products").count() == 3


@pytest.fixture(scope="module")
def clustered(spark, odd_source, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("clustered"))
    storage.clustered_write(spark, odd_source, output=output_dir)
    return output_dir


@pytest.mark.parametrize(
    ("table", "column", "value"),
    [
        (CUSTOMERS, "state", "Maharashtra "),
        (CUSTOMERS, "city", "a/b=c"),
        (PRODUCTS, "category", ""),
        (ORDERS, "status", "Delivered"),
        (ORDERS, "order_date", (date(2024, 8, 10), date(2025, 1, 1))),
    ],
    ids=["state", "city", "category", "status", "order_date"],
)
def test_lookup_returns_matching_rows_with_pushdown_and_pruning(
    spark, odd_source, clustered, table, column, value
):
    layout = storage.LAYOUTS[table]
    result_df = read_clustered(spark, layout, clustered, **{column: value})
    low, high = value if isinstance(value, tuple) else (value, value)
    expected = [
        row for row in load_rows(odd_source, table.name) if low <= row[column] <= high
    ]
    assert expected
    assert_same_rows(collect_rows(result_df), expected)
    plan = get_physical_plan(result_df)
    assert f"({column},{low})" in plan
    assert ("PartitionFilters" in plan) == (column == layout.folders_by)


def test_lookups_on_sort_columns_use_data_skipping(spark, output):
    session = spark.newSession()
    session.conf.set("parquet.page.row.count.limit", "500")
    status = F.get(F.lit(list(STATUSES)), (F.col("id") % 4).cast("int"))
    city = F.concat(F.lit("City "), F.col("id") % 40)
    cases = {CUSTOMERS: ("city", city, "City 7"), ORDERS: ("status", status, "Shipped")}
    for table, (column, value_expr, lookup_value) in cases.items():
        row = make_customer(1) if table is CUSTOMERS else order(1)
        constant_cols = {
            field.name: F.lit(row[field.name]).cast(field.stored_type)
            for field in table.fields
        }
        df = (
            session.range(40_000)
            .withColumns(constant_cols | {table.key: F.col("id"), column: value_expr})
            .drop("id")
        )
        write_clustered(df, storage.LAYOUTS[table], output)
        result_df = read_clustered(
            session, storage.LAYOUTS[table], output, **{column: lookup_value}
        )
        assert (
            0
            < result_df.count()
            <= count_scanned_rows(result_df)
            <= result_df.count() + 2000
        )


def test_only_materialized_tables_are_dropped(spark, output):
    spark.range(3).write.parquet(output)
    external_df = spark.read.parquet(output)
    materialized_df = scratch.materialize(spark.range(3))
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (external_df, materialized_df)
    ]
    scratch.drop_materialized(external_df, materialized_df)
    assert [file.exists() for file in files] == [True, False]


@pytest.mark.parametrize(
    "name", ["products_bought_together", "frequent_product_sets", "recommend_products"]
)
def test_multi_step_job_cleans_up_intermediate_tables(spark, odd_source, name):
    with scratch.scratch_step(spark):
        result_dir = Path(
            urlparse(all_jobs()[name](spark, odd_source).inputFiles()[0]).path
        ).parent
        assert list(result_dir.parent.iterdir()) == [result_dir]


def test_scratch_step_removes_only_its_own_intermediate_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_file = get_first_input_file(scratch.materialize(spark.range(3)))
    with scratch.scratch_step(spark):
        inner_file = get_first_input_file(scratch.materialize(spark.range(3)))
        assert inner_file.exists()
    assert outer_file.exists() and not inner_file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    def make_stub_session(conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_stub_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session({}))
