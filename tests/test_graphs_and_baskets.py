"""Compare connected components and basket mining against brute force, forcing the large-input code paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from tests.support import track_written_rows
from tillwork.operators import baskets
from tillwork.operators.components import connected_components

pytestmark = pytest.mark.usefixtures("as_if_large")


def create_order_lines_df(spark, orders):
    lines = [
        (order_id, product_id)
        for order_id, products in enumerate(orders)
        for product_id in products
    ]
    return spark.createDataFrame(lines, "order_id long, product_id long")


def test_graph_contraction_finds_long_chains_stars_and_cycles(spark):
    chain = range(400)
    star = range(1000, 1300)
    cycle = [-(2**63), 2**63 - 1, 2**63 - 2]
    pairs = [(node, node + 1) for node in range(2000, 2040, 2)]
    edges = [
        *pairwise(chain),
        *((1150, node) for node in star),
        *pairwise([*cycle, cycle[0]]),
        *pairs,
        *pairs,
    ]
    nodes_by_component = defaultdict(list)
    for row in connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task=30
    ).collect():
        nodes_by_component[row.component].append(row.node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, (chain, star, cycle, *pairs))
    )


@pytest.mark.parametrize(("min_shared", "block_size"), [(1, 6), (3, 6), (5, 30)])
def test_frequent_pairs_are_exact_across_basket_sizes(spark, min_shared, block_size):
    rng = random.Random(5)
    orders = [
        rng.choices(range(60), k=size)
        for size in (200, 90, 40, 40, 25, 12, 9, 7, *[1, 2, 3, 6] * 20)
    ]
    counts = Counter(
        pair for products in orders for pair in combinations(sorted(set(products)), 2)
    )
    pairs = baskets.frequent_pairs(
        baskets.build_baskets(create_order_lines_df(spark, orders), block_size),
        min_shared,
    ).collect()
    assert sorted(map(tuple, pairs)) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_shared
    )


def test_large_baskets_are_counted_without_pair_expansion(spark):
    """Expanding these two baskets would produce ten billion pairs."""
    large_orders_df = spark.range(200_000).selectExpr(
        "100 + id % 2 order_id", "id div 2 product_id"
    )
    lines_df = large_orders_df.unionByName(
        create_order_lines_df(spark, [[1, 2], [2, -1]])
    )
    assert list(
        map(tuple, baskets.frequent_pairs(baskets.build_baskets(lines_df), 3).collect())
    ) == [(1, 2, 3)]


def test_single_large_basket_does_not_materialize_all_infrequent_pairs(
    spark, monkeypatch
):
    orders = [range(start, start + 8) for start in range(100, 900, 8)] + [
        range(20),
        [1, 2],
        [1, 2],
    ]
    order_baskets = baskets.build_baskets(
        create_order_lines_df(spark, orders), block_size=10
    )
    written_counts = track_written_rows(monkeypatch)
    assert list(map(tuple, baskets.frequent_pairs(order_baskets, 3).collect())) == [
        (1, 2, 3)
    ]
    assert max(written_counts) <= 20


def test_finds_frequent_itemsets_of_all_sizes(spark):
    rng = random.Random(6)
    orders = [
        rng.choices(range(11), weights=range(1, 12), k=rng.randint(1, 14))
        for _ in range(90)
    ]
    counts = Counter(
        itemset
        for products in orders
        for size in range(1, 12)
        for itemset in combinations(sorted(set(products)), size)
    )
    expected = {itemset: count for itemset, count in counts.items() if count >= 6}
    assert max(map(len, expected)) >= 5
    actual = baskets.frequent_itemsets(
        baskets.build_baskets(create_order_lines_df(spark, orders), block_size=6), 6
    ).collect()
    assert sorted((tuple(row.products), row.baskets) for row in actual) == sorted(
        expected.items()
    )
