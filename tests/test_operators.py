"""Tests for surrogate keys, reshaping, scratch tables and concurrent jobs."""

from collections import Counter
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from starcast.operators import keys, reshape
from starcast.operators.concurrency import spark_jobs
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from tests.support import assert_sequential_ids, collect_multiset, settings, make_df


def test_ids_are_sequential_with_empty_or_skewed_partitions(spark):
    df = (
        spark.range(1000, numPartitions=10)
        .toDF("value")
        .filter("value NOT BETWEEN 30 AND 650")
    )
    numbered_df = keys.number_rows(df)
    assert_sequential_ids(numbered_df, "id")
    assert collect_multiset(numbered_df, "value") == collect_multiset(df)


def test_number_rows_respects_start_and_step(spark):
    numbered_df = keys.number_rows(
        spark.range(4, numPartitions=3), "key", start=10, step=5
    )
    assert sorted(row.key for row in numbered_df.collect()) == [10, 15, 20, 25]


def test_ids_are_stable_across_input_split_sizes(spark):
    numbered_df = keys.number_rows(spark.range(500).repartition(7).toDF("value"))
    expected = collect_multiset(numbered_df)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        assert collect_multiset(numbered_df.filter("id > 0")) == expected


def test_task_retries_do_not_cause_id_gaps_or_double_counting(spark):
    @F.udf("bigint")
    def fail_on_first_attempt(value):
        if value % 20_000 == 19_999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return value

    df = spark.range(40_000, numPartitions=2).select(
        fail_on_first_attempt("id").alias("value")
    )
    numbered_df = keys.number_rows(df)
    assert_sequential_ids(numbered_df, "id")
    assert collect_multiset(numbered_df, "value") == Counter(zip(range(40_000)))
    _, totals = materialize_with_totals(df, "retried", F.count("value").alias("rows"))
    assert totals == {"rows": 40_000}


def test_clustered_numbering_splits_skewed_key_and_is_stable_across_retries(spark):
    @F.udf("bigint")
    def fail_on_first_attempt(value):
        if value % 500 == 0 and TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")
        return value

    df = spark.range(4000).selectExpr("least(id, 1000) AS key", "id AS tie")
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf), scratch_scope():
        numbered_df = keys.number_in_clusters(df, "id", ["key"])
        assert (
            max(collect_multiset(numbered_df, F.spark_partition_id()).values()) < 1000
        )
        assert_sequential_ids(
            materialize(
                numbered_df.withColumn("id", fail_on_first_attempt("id")), "ids"
            ),
            "id",
        )


def test_scratch_scope_deletes_tables_unless_retained(spark):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with scratch_scope():
        with scratch_scope() as retain, spark_jobs(spark, 1) as submit:
            temp_df = submit(materialize, spark.range(3), "passing").result()
            retained_df = retain(temp_df, "kept")
        assert not exists(temp_df) and retained_df.count() == 3
    assert not exists(retained_df)


@pytest.mark.parametrize("partitions", [1, 13])
def test_ordered_numbering_matches_global_sort_with_skewed_key(spark, partitions):
    names = ["same"] * 3000 + [None, "", "Z", "a", "\uffff", "\U0001f327"] * 50
    df = make_df(spark, "name string", zip(names)).repartition(partitions)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = keys.number_rows_in_order(df, ["name"])
    sorted_names = sorted(names, key=lambda name: (name is None, name))
    assert collect_multiset(numbered_df) == Counter(enumerate(sorted_names, 1))


def test_number_days_orders_by_date_with_nulls_last(spark):
    dates_df = make_df(spark, "date date", [("2020-01-02",), (None,), ("2019-05-05",)])
    date_by_id = dict(keys.number_days(dates_df.repartition(3), start=7).collect())
    assert date_by_id == {7: date(2019, 5, 5), 8: date(2020, 1, 2), 9: None}


@pytest.mark.parametrize("split", [reshape.split_to_rows, reshape.split_to_rows_evenly])
def test_split_preserves_empty_elements_and_whitespace(spark, split):
    large_list = [str(i) for i in range(10_000)]
    rows = [(1, "a| b||"), (2, ""), (3, None), (4, "|".join(large_list))]
    expected = [
        (1, "a"),
        (1, " b"),
        (1, ""),
        (1, ""),
        (2, ""),
        *((4, item) for item in large_list),
    ]
    exploded_df = split(make_df(spark, "id int, list string", rows), "list", "|")
    assert collect_multiset(exploded_df) == Counter(expected)


@pytest.mark.parametrize("evenly", [False, True])
def test_repeat_rows_emits_exact_copy_counts(spark, evenly):
    copies = {"none": 0, "one": 1, "chunk": 4096, "more": 4097, "many": 10_000}
    df = make_df(spark, "name string, copies bigint", [*copies.items(), ("null", None)])
    actual_counts = Counter(
        row.name for row in reshape.repeat_rows(df, evenly).collect()
    )
    assert actual_counts == Counter(copies)


def test_pivot_takes_max_value_and_preserves_null_group(spark):
    rows = [("a", "x", 1), ("a", "x", 3), ("a", "X", 9), (None, "y", 2), ("b", "z", 1)]
    df = make_df(spark, "id string, key string, value int", rows)
    pivoted_df = reshape.pivot_max(df, "id", "key", "value", ["x", "y"])
    assert set(collect_multiset(pivoted_df)) == {
        ("a", 3, None),
        (None, None, 2),
        ("b", None, None),
    }


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(
        spark.range(10).withColumn("draw", F.expr("uuid()")), "draws"
    )
    assert materialized_df.inputFiles()
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_job_failure_is_raised_after_other_jobs_finish(spark):
    with pytest.raises(ZeroDivisionError), spark_jobs(spark, 2) as submit:
        submit(divmod, 1, 0)
        count_future = submit(spark.range(5).count)
    assert count_future.done() and count_future.result() == 5
