"""Tests for writing and reading declared tables through TableStore."""

import pytest
from pyspark.errors import PySparkException

from starcast.model import Table
from starcast.operators.concurrency import spark_jobs
from starcast.sources.store import SchemaMismatchError, IncompleteTableError
from tests.support import collect_multiset

NAMES_TABLE = Table("trial", "names", "id bigint, name string")
VERSIONED_TABLE = Table("trial", "live", "id bigint, name string", generations=3)
PARTITIONED_TABLE = Table("trial", "parts", "id bigint, part int", partition_by="part")


def test_replace_overwrites_table_and_orders_columns_by_schema(spark, store):
    store.replace(NAMES_TABLE, spark.range(3).selectExpr("'old' AS name", "id"))
    store.replace(NAMES_TABLE, spark.range(1).selectExpr("'new' AS name", "id"))
    assert collect_multiset(store.read(NAMES_TABLE)) == {(0, "new"): 1}


@pytest.mark.parametrize(
    "columns",
    [["id"], ["id", "'a' AS name", "1 AS extra"], ["int(id) AS id", "'a' AS name"]],
)
def test_schema_mismatch_raises_and_preserves_existing_table(spark, store, columns):
    store.replace(NAMES_TABLE, spark.range(1).selectExpr("id", "'kept' AS name"))
    with pytest.raises(SchemaMismatchError):
        store.replace(NAMES_TABLE, spark.range(1).selectExpr(*columns))
    assert collect_multiset(store.read(NAMES_TABLE)) == {(0, "kept"): 1}


def test_read_raises_after_failed_write(spark, store):
    store.replace(NAMES_TABLE, spark.range(1).selectExpr("id", "'old' AS name"))
    failing_df = spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('stop'), 'new') AS name"
    )
    with pytest.raises(PySparkException):
        store.replace(NAMES_TABLE, failing_df)
    with pytest.raises(IncompleteTableError):
        store.read(NAMES_TABLE)


def test_replace_partition_overwrites_only_target_partition(spark, store):
    assert store.read(PARTITIONED_TABLE).collect() == []
    assert store.replace_partition(PARTITIONED_TABLE, 1, spark.range(2)) == 2
    store.replace_partition(PARTITIONED_TABLE, 2, spark.range(5))
    store.replace_partition(PARTITIONED_TABLE, 2, spark.range(1))
    assert set(collect_multiset(store.read(PARTITIONED_TABLE))) == {
        (0, 1),
        (1, 1),
        (0, 2),
    }


def test_versioned_table_stays_readable_during_failed_and_concurrent_writes(
    spark, store
):
    def write_version(name_expr: str) -> None:
        store.replace(
            VERSIONED_TABLE, spark.range(8).selectExpr("id", f"{name_expr} AS name")
        )

    write_version("'old'")
    with pytest.raises(PySparkException):
        write_version("if(id = 7, raise_error('stop'), 'lost')")
    snapshot_df = store.read(VERSIONED_TABLE)
    with spark_jobs(spark, 1) as submit:
        write_future = submit(write_version, "'new'")
        while not write_future.done():
            assert collect_multiset(store.read(VERSIONED_TABLE), "name") in (
                {("old",): 8},
                {("new",): 8},
            )
    assert collect_multiset(snapshot_df, "name") == {("old",): 8}
    for i in range(4):
        write_version(f"'{i}'")
        assert collect_multiset(store.read(VERSIONED_TABLE), "name") == {(str(i),): 8}
