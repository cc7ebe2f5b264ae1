"""Tests that parallel operators match sequential processing when forced onto their large-input code paths."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.rows import product, make_stock_change
from tests.support import collect_rows, track_written_rows, distinct_values
from tillwork.operators import admission, stock
from tillwork.operators.slices import assign_slices, with_prefix_sum
from tillwork.shop import MAX_STOCK
from tillwork.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("as_if_large")

CLAIM_SCHEMA = "batch_id long, resource string, key string, amount long, capacity long"


def get_rejected_batches(spark, claims):
    """Return the batch IDs rejected by the admission operator. In these tests, an amount of 0 marks a dependency."""
    claims_df = (
        spark.createDataFrame(claims, CLAIM_SCHEMA)
        .coalesce(2)
        .withColumn("amount", F.nullifzero("amount"))
    )
    rejected_df = admission.find_rejected_claims(
        admission.contested_claims(claims_df), doomed=claims_df.limit(0)
    )
    return {row.batch_id for row in rejected_df.collect()}


def reference_rejected_batches(claims):
    batches, capacities = defaultdict(dict), {}
    for batch_id, resource, key, amount, capacity in claims:
        batches[batch_id][resource, key] = (
            batches[batch_id].get((resource, key), 0) + amount
        )
        capacities[resource, key] = capacity
    allocated, rejected = Counter(), set()
    for batch_id, requested in sorted(batches.items()):
        if all(
            allocated[k] + units <= capacities[k] if units else allocated[k]
            for k, units in requested.items()
        ):
            allocated.update(requested)
        else:
            rejected.add(batch_id)
    return rejected


def generate_random_claims(seed):
    rng = random.Random(seed)
    for batch_id in rng.sample(range(-(2**62), 2**62, 2**50), 250):
        yield batch_id, "key", str(rng.randint(1, 400)), 1, 1
        if rng.random() < 0.2:
            yield batch_id, "key", str(rng.randint(1, 400)), 0, 1
        for _ in range(rng.randint(0, 3)):
            product_id = rng.choice((40, rng.randint(0, 39), rng.randint(0, 39)))
            yield batch_id, "stock", str(product_id), rng.randint(1, 9), (
                150 if product_id == 40 else product_id
            )


def generate_chained_claims(batch_ids=range(90)):
    """Return claims where consecutive batches conflict on a key, so each outcome depends on all earlier ones."""
    return [
        (batch_id, "key", str(key), 1, 1)
        for batch_id in batch_ids
        for key in (batch_id, batch_id + 1)
    ]


def generate_oversized_batch_claims():
    """Return claims where batch 1 alone exceeds the per-task claim limit and depends on the outcome of batch 0."""
    conflicting_claims = [
        (batch_id, "key", f"own {key}", 1, 1)
        for key in range(100)
        for batch_id in (1, 500)
    ]
    return generate_chained_claims() + conflicting_claims


@pytest.mark.parametrize(
    "claims",
    [
        list(generate_random_claims(1)),
        list(generate_random_claims(2)),
        generate_chained_claims(),
        generate_oversized_batch_claims(),
    ],
    ids=["random-1", "random-2", "chain", "huge-batch"],
)
def test_admission_matches_sequential_reference(spark, monkeypatch, claims):
    monkeypatch.setattr(admission, "CLAIMS_PER_TASK", 70)
    assert get_rejected_batches(spark, claims) == reference_rejected_batches(claims)


def test_chunked_admission_propagates_stock_and_dependencies_across_oversized_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(admission, "CLAIMS_PER_TASK", 150)
    monkeypatch.setattr(admission, "_SLOW_PASSES", 0)
    oversized = [
        (batch_id, "key", f"own {key}", 1, 1)
        for key in range(160)
        for batch_id in (1 - 2**62, 7)
    ]
    claims = [
        *generate_random_claims(3),
        *oversized,
        (1 - 2**62, "stock", "40", 60, 150),
        (9, "key", "own 5", 0, 1),
    ]
    assert get_rejected_batches(spark, claims) == reference_rejected_batches(claims)


def test_rows_written_scale_linearly_with_chain_length_and_chains_run_in_parallel(
    spark, monkeypatch
):
    monkeypatch.setattr(admission, "CLAIMS_PER_TASK", 100)
    written_row_counts = track_written_rows(monkeypatch)

    def measure(chains, length):
        written_row_counts.clear()
        starts = range(0, 1000 * chains, 1000)
        claims = [
            claim
            for start in starts
            for claim in generate_chained_claims(range(start, start + length))
        ]
        assert get_rejected_batches(spark, claims) == reference_rejected_batches(claims)
        return sum(written_row_counts) / len(claims), len(written_row_counts)

    (short_ratio, short_writes), (long_ratio, long_writes) = measure(
        chains=20, length=100
    ), measure(chains=1, length=400)
    assert long_ratio < 1.1 * short_ratio
    assert short_writes < long_writes


def test_sequential_replay_starts_at_first_rejected_update(
    spark, make_source, monkeypatch
):
    quantities = [*[-5, 5] * 200, -6, -5, 1]
    changes = [
        make_stock_change(row_id, 1, quantity)
        for row_id, quantity in enumerate(quantities)
    ]
    replay_sizes, original_play = [], stock._play
    monkeypatch.setattr(
        stock,
        "_play",
        lambda df, *args: replay_sizes.append(df.count()) or original_play(df, *args),
    )
    source = make_source(shop_products=[product(1, stock_qty=5)], stock_changes=changes)
    result = stock.apply_stock_updates(
        *(
            read_table(spark, source, name)
            for name in ("shop_products", "stock_changes")
        )
    )
    assert distinct_values(collect_rows(result.products), "stock_after", "refused") == {
        (1, 1)
    }
    assert max(replay_sizes) == 3


@pytest.mark.parametrize(
    ("opening", "quantities"),
    [
        (3000, range(-12, 9)),
        (0, range(-8, 13)),
        (4005, (-10, -20)),
        (5, (-30, -10, 10, 20)),
        (MAX_STOCK - 900, range(-8, 13)),
        (-40, range(-50, 46)),
        (5, range(-10, 11)),
    ],
    ids=[
        "drains",
        "grows",
        "sells-out",
        "hovers-in-tens",
        "overflows",
        "starts-negative",
        "wanders",
    ],
)
@pytest.mark.parametrize(
    ("updates", "most_passes"),
    [(600, 9), (120_000, 5)],
    ids=["short-slices", "long-slices"],
)
def test_stock_updates_for_single_hot_key_match_sequential_reference(
    spark, make_source, monkeypatch, opening, quantities, updates, most_passes
):
    """Short slices may need one pass each, plus a final pass.

    Long slices converge regardless of their opening stock, so a few passes are enough.
    """
    rng = random.Random(opening)
    changes = [
        make_stock_change(row_id, 1, rng.choice(quantities), rng.randint(0, 999))
        for row_id in range(updates)
    ]
    stock_level, rejected = opening, set()
    for change in sorted(
        changes, key=lambda change: (change["sent_at"], change["row_id"])
    ):
        if 0 <= stock_level + change["qty_change"] <= MAX_STOCK:
            stock_level += change["qty_change"]
        else:
            rejected.add((change["row_id"],))

    passes, original_play = [], stock._play
    monkeypatch.setattr(
        stock, "_play", lambda *args: passes.append(1) or original_play(*args)
    )
    source = make_source(
        shop_products=[product(1, stock_qty=opening)], stock_changes=changes
    )
    result = stock.apply_stock_updates(
        *(
            read_table(spark, source, name)
            for name in ("shop_products", "stock_changes")
        )
    )
    assert distinct_values(collect_rows(result.refused), "row_id") == rejected
    assert distinct_values(collect_rows(result.products), "stock_after", "refused") == {
        (stock_level, len(rejected))
    }
    assert len(passes) <= most_passes


def test_hot_key_is_split_across_slices_and_prefix_sum_preserves_order(spark):
    rows = [(None if i % 3 == 0 else i % 7, i, i % 5) for i in range(900)]
    df = spark.createDataFrame(rows, "key int, turn int, amount int")
    assert (
        max(
            row["count"]
            for row in assign_slices(df, ["key"], ["turn"])
            .groupBy("slice")
            .count()
            .collect()
        )
        < 200
    )

    expected = {}
    for key in {row[0] for row in rows}:
        _, positions, amounts = zip(*(row for row in rows if row[0] == key))
        expected.update(zip(positions, accumulate(amounts, initial=0)))
    totals_df = with_prefix_sum(df, ["key"], "turn", "amount")
    assert {row.turn: row.total_before for row in totals_df.collect()} == expected
