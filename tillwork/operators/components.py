"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass merges every node into its lowest-hash neighbour. This shrinks the graph by a constant fraction regardless of
topology, so long chains need only O(log n) passes. Aggregations and salted joins handle skew from high-degree nodes.
"""

import logging
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.frames import map_partitions_in_order
from tillwork.operators.joins import lookup
from tillwork.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    drop_materialized,
)

log = logging.getLogger(__name__)

# At or below this edge count, union-find in a single task is faster than further contraction passes.
EDGES_PER_TASK = 200_000


def connected_components(
    edges: DataFrame, *, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, the id of one member, given edges ``a``-``b`` between bigint nodes."""
    return materialize_with_cleanup(
        edges.sparkSession, lambda: _components(edges, edges_per_task)
    )


def _components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    edges = materialize(edges.select("a", "b"))
    leaders_by_pass = []
    while (edge_count := edges.count()) > edges_per_task:
        log.info("Contracting %d edges", edge_count)
        leaders = materialize(_select_leaders(edges, seed=len(leaders_by_pass)))
        leaders_by_pass.append(leaders)
        previous_edges = edges
        edges = materialize(_contract_edges(edges, leaders))
        drop_materialized(previous_edges)

    components = map_partitions_in_order(
        edges.coalesce(1), _union_find, "node long, component long"
    )
    for leaders in reversed(leaders_by_pass):
        resolved = lookup(
            leaders,
            materialize(components).withColumnRenamed("node", "leader"),
            "leader",
            "left",
        )
        components = resolved.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return components


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's ``leader``: the node with the lowest hash among itself and its neighbours."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_endpoint.alias("leader")
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", hash_node("leader")).alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    with_leader_a = lookup(edges, leaders.toDF("a", "first"), "a")
    with_leaders = lookup(
        with_leader_a, leaders.toDF("b", "second"), "b", keys_like=edges
    ).filter(F.col("first") != F.col("second"))
    return with_leaders.select(
        F.least("first", "second").alias("a"), F.greatest("first", "second").alias("b")
    ).distinct()


def _union_find(edges: Iterator[tuple]) -> Iterator[tuple]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    for node in parent:
        yield node, find_root(node)
