"""Edges, connected components and PageRank scores for the friend graph.

Two users share an edge if either lists the other as a friend. Self-references and references to
unknown users are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.operators import graphs
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize
from starcast.operators.sizing import materialize_if_large
from starcast.plans.operational import Layer

PAGERANK_ITERATIONS = 10
DAMPING_FACTOR = 0.85


def build_friend_edges(layer: Layer) -> DataFrame:
    """Return one row per undirected edge, with the smaller id first and a `mutual` flag."""
    user_lookup = Lookup(
        materialize_if_large(_get_distinct_user_ids(layer)).toDF("friend_id"),
        "friend_id",
        "left_semi",
    )
    return (
        lookup_join(get_directed_friend_pairs(layer), user_lookup)
        .groupBy(
            F.expr("least(user_id, friend_id) AS user_a"),
            F.expr("greatest(user_id, friend_id) AS user_b"),
        )
        .agg(
            F.expr(
                "bool_or(user_id < friend_id) AND bool_or(user_id > friend_id) AS mutual"
            )
        )
    )


def compute_friend_components(layer: Layer) -> DataFrame:
    """Return each user's connected `component`, labeled by its minimum user id, and its size."""
    labeled_users_df = graphs.label_components(*_build_indexed_graph(layer))
    components_df = labeled_users_df.groupBy("node").agg(
        F.min("user_id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(
        labeled_users_df, Lookup(components_df, "node"), stored=True
    ).drop("node")


def compute_influence_scores(
    layer: Layer, iterations: int = PAGERANK_ITERATIONS, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Return each user's degree and PageRank `score`. Scores average 1 over users with edges."""
    nodes_df, edges_df = _build_indexed_graph(layer)
    return nodes_df.join(
        graphs.page_rank(edges_df, iterations, damping), "node", "left"
    ).selectExpr(
        "user_id",
        "coalesce(degree, 0) AS link_count",
        f"coalesce(score, 1 - {damping:f}) AS score",
    )


def _get_distinct_user_ids(layer: Layer) -> DataFrame:
    return layer.rows(model.USER, "user_id").filter("user_id IS NOT NULL").distinct()


def get_directed_friend_pairs(layer: Layer) -> DataFrame:
    """Return (`user_id`, `friend_id`) pairs without self-loops, keeping duplicates and unknown ids."""
    user_friends_df = layer.rows(model.USER_FRIEND, "user_id_1", "user_id_2")
    trimmed_df = user_friends_df.selectExpr(
        "user_id_1 AS user_id", "trim(user_id_2) AS friend_id"
    )
    return trimmed_df.filter("user_id != friend_id")


def _build_indexed_graph(layer: Layer) -> tuple[DataFrame, DataFrame]:
    """Return nodes and edges, assigning each user a bigint `node` id to reduce shuffle size."""
    indexed_users_df = _get_distinct_user_ids(layer).withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes_df = materialize(indexed_users_df, "nodes")
    pairs_df = lookup_join(
        get_directed_friend_pairs(layer),
        Lookup(nodes_df, "user_id"),
        Lookup(nodes_df.toDF("friend_id", "friend_node"), "friend_id"),
    )
    return nodes_df, materialize(
        graphs.build_undirected_edges(pairs_df, "node", "friend_node"), "edges"
    )
