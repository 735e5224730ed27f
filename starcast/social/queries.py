"""Entry points for friend graph queries. Each takes a Spark session and the staging directory.

If `store_dir` is given, the queries read the operational tables stored there instead.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.plans.operational import operational_layer
from starcast.social import friends


def friend_links(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the undirected edges between known users, flagging mutual friendships."""
    return friends.build_friend_edges(operational_layer(spark, staging_dir, store_dir))


def friend_components(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each user's connected component in the friend graph."""
    return friends.compute_friend_components(
        operational_layer(spark, staging_dir, store_dir)
    )


def friend_influence(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    iterations: int = friends.PAGERANK_ITERATIONS,
) -> DataFrame:
    """Return each user's PageRank influence score in the friend graph."""
    return friends.compute_influence_scores(
        operational_layer(spark, staging_dir, store_dir), iterations
    )
