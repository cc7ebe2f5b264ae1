"""Check that skew-resistant joins match plain joins and keep partitions balanced."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillwork.operators.joins import (
    find_existing_rows,
    lookup,
    outer_join,
    drop_orphans,
)


@pytest.fixture
def children(spark):
    """Return a skewed DataFrame where a third of the rows have key 1 and another third have a null key."""
    return spark.range(0, 9000, 1, 16).selectExpr(
        "int(CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END) key", "id"
    )


@pytest.fixture
def parents(spark):
    return spark.range(0, 6000).selectExpr("id key", "id * 2 label")


def has_same_rows(actual_df, expected_df):
    return Counter(actual_df.collect()) == Counter(
        expected_df.select(actual_df.columns).collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(as_if_large, children, parents, how):
    assert has_same_rows(
        lookup(children, parents, "key", how), children.join(parents, "key", how)
    )


@pytest.mark.parametrize("always_salted", [False, True])
def test_lookup_without_hot_keys_is_salted_only_when_forced(
    spark, as_if_large, parents, always_salted
):
    uniform_df = spark.range(9000).selectExpr("id key")
    joined_df = lookup(uniform_df, parents, "key", always_salted=always_salted)
    assert ("_salt" in get_physical_plan(joined_df)) == always_salted
    assert has_same_rows(joined_df, uniform_df.join(parents, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_small_lookup_against_large_table_matches_plain_join(spark, children, how):
    large_df = spark.range(1, 6_000_000, 2).selectExpr("id key", "id * 2 label")
    assert has_same_rows(
        lookup(children, large_df, "key", how),
        children.join(large_df.filter("key < 9000"), "key", how),
    )


@pytest.mark.parametrize(("keep_orphans", "how"), [(False, "left"), (True, "full")])
def test_outer_join_matches_plain_join(
    as_if_large, children, parents, keep_orphans, how
):
    joined_df = outer_join(parents, children, "key", keep_orphans=keep_orphans)
    assert has_same_rows(joined_df, parents.join(children, "key", how))


def test_drop_orphans_matches_semi_join(as_if_large, children, parents):
    non_null_df = children.dropna()
    assert has_same_rows(
        drop_orphans(non_null_df, parents, "key"),
        non_null_df.join(parents, "key", "semi"),
    )


def test_large_id_batch_is_checked_without_shuffling_existing_rows(spark):
    existing_df = spark.range(3_000_000)
    incoming_df = spark.range(2_999_998, 6_000_000)
    matched_df = find_existing_rows(incoming_df, existing_df, "id")
    assert sorted(row.id for row in matched_df.collect()) == [2_999_998, 2_999_999]
    assert re.search(
        r"BroadcastHashJoin LeftSemi[^\n]*\n[^\n]*Range", get_physical_plan(matched_df)
    )


def test_hot_keys_are_spread_across_partitions(as_if_large, children, parents):
    joined_rows = (
        lookup(children, parents, "key", "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    for hot_key in (1, None):
        assert len({row.task for row in joined_rows if row.key == hot_key}) >= 3


def test_salted_join_is_deterministic_after_shuffle_output_loss(
    spark, as_if_large, children, parents
):
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    joined_df = lookup(children.repartition(8, "id"), parents, "key", "left")
    previous_shuffle_ids = get_shuffle_ids()
    first_result = Counter(joined_df.collect())
    for shuffle_id in get_shuffle_ids() - previous_shuffle_ids:
        tracker.unregisterMapOutput(
            shuffle_id, 0, spark_env.blockManager().blockManagerId()
        )
        assert tracker.findMissingPartitions(shuffle_id).get().size() == 1
    assert Counter(joined_df.collect()) == first_result
