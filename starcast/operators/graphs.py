"""Undirected graph algorithms over materialized, distinct `edges` with bigint nodes `a` and `b`.

Adjacency lists are never collected. Neighbors are only combined through sum and min aggregates,
which support map-side aggregation, and lookup joins, which salt the edges of high-degree nodes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.edge_blocks import block_leaders
from starcast.operators.joins import Lookup, RepeatedLookup, lookup_join
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from starcast.operators.sizing import fits_broadcast

# Number of edges a task contracts at a time, using about 200 bytes of memory per edge.
BLOCK_EDGES = 2**18

_ITERATIONS_PER_CHECKPOINT = 5
# The first passes rank nodes by ID, which contracts a star centered on its minimum ID in one step.
_PASSES_BY_NUMBER = 2


def build_undirected_edges(pairs: DataFrame, one: str, other: str) -> DataFrame:
    """Build distinct undirected edges from two node columns, dropping self-loops."""
    endpoints = (f"least({one}, {other}) AS a", f"greatest({one}, {other}) AS b")
    return pairs.filter(f"{one} != {other}").selectExpr(*endpoints).distinct()


def label_components(
    nodes: DataFrame, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Replace each `node` in the materialized input with its connected component's leader."""
    leaders = Lookup(component_leaders(edges, block_edges), "node", "left")
    labeled = lookup_join(nodes, leaders, stored=True)
    return labeled.withColumn("node", F.coalesce("leader", "node")).drop("leader")


def component_leaders(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Map each non-isolated `node` to a `leader` that represents its connected component.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each pass merges every node
    into the minimum-rank node it can reach within any single edge block; the candidates include all
    its neighbors. With random ranks the graph shrinks by a constant factor on average, and faster
    as the block count drops, so even a long chain needs few passes. Only the progressively smaller
    leader map of each pass is retained, and the maps are composed at the end.

    `block_edges` bounds per-task memory and does not affect the components.
    """
    if block_edges < 1:
        raise ValueError("a block has at least one edge")
    with scratch_scope() as materialize_result:
        leader_maps, edge_count = [], None
        while edge_count != 0:
            leader_maps.append(
                materialize(
                    _select_leaders(edges, len(leader_maps), block_edges), "leaders"
                )
            )
            edges, edge_count = _contract_edges(edges, leader_maps[-1])
        return materialize_result(_compose_leader_maps(*leader_maps), "components")


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the `degree` and PageRank `score` of each non-isolated `node`; scores start at 1."""
    directed_edges = _symmetrize_edges(edges)
    degree = F.count("*").alias("degree")
    score = (1 - damping + damping * F.sum("share")).alias("score")
    scores = directed_edges.groupBy("node").agg(degree, F.lit(1.0).alias("score"))
    with scratch_scope() as materialize_result, RepeatedLookup(
        directed_edges, "node"
    ) as out_edges:
        for iteration in range(1, iterations + 1):
            contributions = out_edges.join(
                scores.selectExpr("node", "score / degree AS share")
            )
            # Edges are symmetric, so a node's incoming contribution count equals its degree.
            scores = contributions.groupBy(F.expr("neighbour AS node")).agg(
                degree, score
            )
            if iteration == iterations:
                scores = materialize_result(scores, "scores")
            elif iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize(scores, "scores")
    return scores


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _select_leaders(edges: DataFrame, pass_index: int, block_edges: int) -> DataFrame:
    # xxHash is a bijection on a single bigint, so node ranks are unique.
    rank = (
        "{}" if pass_index < _PASSES_BY_NUMBER else f"xxhash64({pass_index}, {{}})"
    ).format
    return (
        edges.selectExpr("a", "b", f"{rank('a')} AS rank_a", f"{rank('b')} AS rank_b")
        .mapInArrow(
            partial(block_leaders, block_edges=block_edges),
            "node bigint, leader bigint",
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(leader, {rank('leader')}) AS leader"))
    )


def _compose_leader_maps(leaders: DataFrame, *later_maps: DataFrame) -> DataFrame:
    """Resolve leaders through `later_maps`, composing those first if too large to broadcast."""
    if len(later_maps) > 1 and not fits_broadcast(later_maps[0]):
        later_maps = [materialize(_compose_leader_maps(*later_maps), "later-leaders")]
    for next_map in later_maps:
        lookup = Lookup(next_map.toDF("leader", "later"), "leader", "left")
        joined = lookup_join(leaders, lookup, stored=True)
        leaders = joined.selectExpr("node", "coalesce(later, leader) AS leader")
    return leaders


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> tuple[DataFrame, int]:
    lookups = (
        Lookup(leaders.toDF(endpoint, f"leader_{endpoint}"), endpoint)
        for endpoint in ("a", "b")
    )
    contracted = build_undirected_edges(
        lookup_join(edges, *lookups, stored=True), "leader_a", "leader_b"
    )
    materialized, totals = materialize_with_totals(
        contracted, "edges", F.count("*").alias("edges")
    )
    return materialized, totals["edges"]
