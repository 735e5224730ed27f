"""Test the graph algorithms against brute-force reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from starcast.operators import graphs
from starcast.operators.scratch import materialize
from tests.support import NO_BROADCAST_CONF, settings, make_df

NUM_NODES = 1500


@pytest.fixture(scope="module")
def neighbours() -> dict[int, set[int]]:
    """Return adjacency sets for a chain, a hub and small random components.

    The chain is far longer than the number of iterations. Some nodes are left isolated.
    """
    rng = random.Random(1)
    chain = [(node, node + 1) for node in range(500)]
    hub = [(600, node) for node in range(601, 1100)]
    random_edges = [rng.sample(range(1100, NUM_NODES), 2) for _ in range(180)]
    adjacency = defaultdict(set)
    for src, dst in chain + hub + random_edges:
        adjacency[src].add(dst)
        adjacency[dst].add(src)
    return dict(adjacency)


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def edges(request, spark, neighbours):
    pairs = [
        (src, dst) for src, adjacent in neighbours.items() for dst in (src, *adjacent)
    ]
    pairs_df = make_df(spark, "one bigint, other bigint", pairs)
    with settings(spark, request.param):
        yield materialize(
            graphs.build_undirected_edges(pairs_df, "one", "other"), "edges"
        )


@pytest.mark.parametrize("block_edges", [64, graphs.BLOCK_EDGES])
def test_connected_components_match_bfs(spark, edges, neighbours, block_edges):
    expected, unvisited = set(), set(range(NUM_NODES))
    while unvisited:
        component = frontier = {unvisited.pop()}
        while (
            frontier := {dst for src in frontier for dst in neighbours.get(src, ())}
            & unvisited
        ):
            component = component | frontier
            unvisited = unvisited - frontier
        expected.add(frozenset(component))

    nodes_df = materialize(
        spark.range(NUM_NODES).selectExpr("id", "id AS node"), "nodes"
    )
    actual = defaultdict(set)
    for row in graphs.label_components(nodes_df, edges, block_edges).collect():
        actual[row.node].add(row.id)
    assert set(map(frozenset, actual.values())) == expected


def test_each_iteration_materializes_fewer_rows(spark, monkeypatch):
    row_counts = defaultdict(list)

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts[label].append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(graphs, "materialize", materialize_and_count)
    chain_df = (
        spark.range(300)
        .selectExpr("xxhash64(id) AS a", "xxhash64(id + 1) AS b")
        .orderBy("a")
    )
    leaders = graphs.component_leaders(
        materialize(chain_df, "edges"), block_edges=16
    ).collect()
    assert len(leaders) == 301 and len({row.leader for row in leaders}) == 1
    assert 2 < len(row_counts["leaders"]) < 10
    assert all(later < earlier for earlier, later in pairwise(row_counts["leaders"]))


def test_graph_without_edges_has_no_leaders(spark):
    edges_df = materialize(make_df(spark, "a bigint, b bigint", []), "edges")
    assert graphs.component_leaders(edges_df).isEmpty()


def test_page_rank_matches_power_iteration(edges, neighbours):
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(7):
        scores = {
            node: 0.25
            + 0.75 * sum(scores[src] / len(neighbours[src]) for src in adjacent)
            for node, adjacent in neighbours.items()
        }
    ranks = graphs.page_rank(edges, iterations=7, damping=0.75).collect()
    assert {row.node: row.score for row in ranks} == pytest.approx(scores)
    assert all(row.degree == len(neighbours[row.node]) for row in ranks)
