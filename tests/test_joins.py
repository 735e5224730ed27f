"""Test broadcast and shuffle lookup joins, including skew where one key has a third of the rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcast.operators.joins import Lookup, RepeatedLookup, lookup_join
from starcast.operators.sizing import (
    BROADCAST_LIMIT,
    fits_broadcast,
    materialize_if_large,
)
from tests.support import (
    NO_BROADCAST_CONF,
    collect_multiset,
    get_physical_plan,
    settings,
)

NUM_ROWS = 24_000


@pytest.fixture
def rows(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 5 = 0 THEN NULL ELSE id % 1000 END AS key"
    return spark.range(NUM_ROWS).selectExpr(key_expr, "id % 2 AS part")


@pytest.fixture
def dimension(spark):
    """Return a dimension with duplicate keys, null keys and a narrower key type than `rows`."""
    return spark.range(1800).selectExpr(
        "nullif(int(id % 900), 0) AS key", "id % 2 AS part", "id"
    )


@pytest.mark.parametrize("on", [["key"], ["key", "part"]])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_shuffle_paths_match_plain_join(spark, rows, dimension, how, on):
    lookup = Lookup(dimension.select(*on, "id"), on, how)
    expected_df = rows.join(lookup.dimension, on, how)
    assert collect_multiset(
        lookup_join(rows, lookup), *expected_df.columns
    ) == collect_multiset(expected_df)
    with settings(spark, NO_BROADCAST_CONF):
        shuffled_df = lookup_join(rows, lookup)
        assert shuffled_df.columns == expected_df.columns
        assert collect_multiset(shuffled_df) == collect_multiset(expected_df)


def test_dimension_is_broadcast_only_within_limit(spark, rows, dimension):
    lookup = Lookup(dimension.drop("part"), "key")
    assert "hashpartitioning" not in get_physical_plan(lookup_join(rows, lookup))
    with settings(spark, NO_BROADCAST_CONF):
        assert "SortMergeJoin Inner" in get_physical_plan(lookup_join(rows, lookup))
        assert "Broadcast" not in get_physical_plan(
            lookup_join(spark.range(NUM_ROWS).toDF("key"), lookup)
        )


def test_repeated_lookup_shuffles_once_and_unpersists_on_exit(spark, rows, dimension):
    dimensions = [
        dimension.filter(F.col("part") == part).select("key", "id") for part in (0, 1)
    ]
    with settings(spark, NO_BROADCAST_CONF), RepeatedLookup(rows, "key") as lookup:
        for dim_df in dimensions:
            joined_df = lookup.join(dim_df)
            assert collect_multiset(joined_df) == collect_multiset(
                rows.join(dim_df, "key")
            )
            plan = get_physical_plan(joined_df)
            assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]
    assert "InMemoryTableScan" not in get_physical_plan(joined_df.select("*"))


def test_hot_and_null_keys_are_balanced_across_partitions(spark, rows, dimension):
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, NO_BROADCAST_CONF | no_coalesce_conf):
        joined_df = lookup_join(
            rows, Lookup(dimension.select("key", "id"), "key", "left")
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id(), "id").collect()
        )
    assert max(partition_sizes.values()) < 3 * partition_sizes.total() / 32


def test_small_result_of_large_table_fits_broadcast_once_materialized(spark):
    keys_df = spark.range(200_000).selectExpr("id % 10 AS key").distinct()
    with settings(spark, {BROADCAST_LIMIT: "100000"}):
        assert not fits_broadcast(keys_df)
        assert fits_broadcast(materialize_if_large(keys_df))
        assert not fits_broadcast(materialize_if_large(spark.range(200_000)))


def test_rejects_join_types_incompatible_with_salting(dimension):
    with pytest.raises(ValueError, match="full"):
        Lookup(dimension, "key", "full")


def test_hot_struct_key_supports_mismatched_nullability(spark):
    skewed_df = spark.range(3000).selectExpr(
        "named_struct('part', least(id, 1)) AS key"
    )
    dim_df = spark.range(2).selectExpr("named_struct('part', nullif(id, 0)) AS key")
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            lookup_join(skewed_df, Lookup(dim_df, "key"), stored=True).count() == 2999
        )
