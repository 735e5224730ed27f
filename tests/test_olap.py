"""Test star schema queries with non-default parameters, approximate counts and sampling."""

import inspect
import math
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from starcast import model
from starcast.olap import estimates, queries, sql
from starcast.olap.cube import summarize
from starcast.plans.facts import stored_facts
from starcast.plans.loads import STAR_TABLES
from starcast.plans.refresh import build_tables
from starcast.plans.sql import WITH_TABLES
from starcast.plans.summary import write_summary
from tests.support import (
    assert_matches_sql,
    collect_multiset,
    get_physical_plan,
    run_duckdb_sql,
    settings,
    make_climate_feeds,
    write_staging,
)

QUERIES_REQUIRING_STAGING = (
    "olap_attribute_weather audit_row_counts audit_star_drift quarantine_reviews"
)


def test_summary_table_is_bypassed_when_too_coarse_or_stale(spark, empty_dir, copy):
    def query_measure(measure: str, where: str | None = None) -> int:
        query_args = ([], [measure], where, None)
        return queries.olap_adhoc_query(
            spark, empty_dir, copy.root, *query_args
        ).first()[0]

    write_summary(copy)
    assert query_measure("business_count") == 3
    assert query_measure("fact_count", "BUSINESS_ID = 'b3'") == 2
    build_tables(spark, empty_dir, copy.root, [model.REVIEW, *STAR_TABLES])
    assert query_measure("fact_count") == 0


def test_report_pushes_down_business_id_filter(spark, empty_dir, awkward_store):
    report_df = queries.report_business(spark, empty_dir, awkward_store.root, "b3")
    assert collect_multiset(report_df, "business_name", "star") == {
        (None, 10): 1,
        (None, 1): 1,
    }
    assert get_physical_plan(report_df).count("EqualTo(business_id,b3)") >= 2
    assert queries.report_business(spark, empty_dir, awkward_store.root, "B3").isEmpty()


def test_adhoc_filtered_cube_matches_reference_sql(spark, awkward_dir, awkward_store):
    query_args = (
        ["weekday", "star"],
        ["day_count", "cool_sum"],
        "band != 'dry'",
        "cube",
    )
    expected_sql = f"""{WITH_TABLES}
    SELECT grouping(weekday, star)::INT AS rolled_up, weekday, star,
           count(DISTINCT date) AS day_count, sum(cool)::BIGINT AS cool_sum
    FROM (SELECT *, isodow(date)::INT AS weekday FROM facts WHERE band != 'dry')
    GROUP BY CUBE (weekday, star)"""
    result_df = queries.olap_adhoc_query(
        spark, awkward_dir, awkward_store.root, *query_args
    )
    assert_matches_sql(result_df, expected_sql, awkward_dir)


@pytest.mark.parametrize(
    ("by", "measures", "subtotals", "complaint"),
    [
        (["season"], ["fact_count"], None, "unknown dimension 'season'"),
        (["year"], ["median"], None, "unknown measure 'median'"),
        (["year"], [], None, "at least one measure"),
        (["year"], ["fact_count"], "sets", "unknown kind of subtotals"),
    ],
)
def test_summarize_rejects_invalid_arguments(
    awkward_store, by, measures, subtotals, complaint
):
    with pytest.raises(ValueError, match=complaint):
        summarize(stored_facts(awkward_store), by, measures, subtotals=subtotals)


def test_sql_resolves_both_schemas_without_replacing_existing_views(
    spark, awkward_store, copy
):
    statement = """SELECT count(*) FROM warehouse.fact_rating JOIN ods.business USING (business_id)
                   WHERE name = 'Two'"""

    def run_sql(store, query=statement):
        return queries.sql_named_schemas(spark, "no staging", store.root, query)

    assert run_sql(awkward_store).first()[0] == run_sql(copy).first()[0] == 25
    assert (
        run_sql(copy, "TABLE warehouse.fact_rating").columns
        == model.FACT_RATING.columns
    )

    copy.replace(model.DIM_DATE, awkward_store.read(model.DIM_DATE))
    with pytest.raises(AnalysisException, match="fact_rating"):
        run_sql(copy)

    spark.sql("CREATE VIEW warehouse.fact_rating AS SELECT 1 AS other")
    with pytest.raises(ValueError, match="already has"):
        run_sql(awkward_store)
    spark.sql("DROP VIEW warehouse.fact_rating")


def test_adhoc_query_groups_and_filters_by_business_name(spark, awkward_store):
    result_df = queries.adhoc_by_business_name(
        spark, "no staging", awkward_store.root, ["year"], "business_name = 'Two'"
    )
    assert collect_multiset(result_df, "year", "fact_count") == {
        (2020, 24): 1,
        (2021, 1): 1,
    }


def test_approx_distinct_counts_are_close_to_exact_counts(spark, staging_dir):
    exact_counts = {
        row[:3]: row[3:]
        for row in run_duckdb_sql(sql.EXACT_DISTINCT_COUNTS_SQL, staging_dir)[1]
    }
    rows = queries.approx_reviewers_by_weather(spark, staging_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(exact_counts.keys())
    for row in rows:
        assert row[3:] == pytest.approx(exact_counts[row[:3]], rel=0.03)


def test_approx_distinct_counts_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    reviews_df = spark.range(300_000).selectExpr(
        "DATE '2020-06-01' AS date",
        "'dry' AS band",
        "string(id) AS user_id",
        "'' AS business_id",
    )
    for row in estimates.approx_distinct_users_and_businesses(reviews_df).collect():
        assert row.user_estimate == pytest.approx(300_000, rel=0.03)
        assert row.business_estimate == 1


def test_stratified_sample_draws_source_rows_at_per_band_rates(spark, staging_dir):
    columns = "review_id, business_id, date, star, band"
    reviews = Counter(
        run_duckdb_sql(f"{WITH_TABLES} SELECT {columns} FROM reviews", staging_dir)[1]
    )
    sample_df = queries.sample_reviews_by_weather(spark, staging_dir)
    assert collect_multiset(sample_df.drop("weight")) <= reviews
    sample_sizes = collect_multiset(sample_df, "band", "weight")
    assert set(sample_sizes) <= set(estimates.SAMPLE_WEIGHTS.items())
    for band, weight in estimates.SAMPLE_WEIGHTS.items():
        expected = (
            sum(count for row, count in reviews.items() if row[-1] == band) / weight
        )
        assert abs(sample_sizes[band, weight] - expected) <= 2 + 4 * math.sqrt(expected)


def test_sampling_is_deterministic_per_seed_and_downsamples_duplicates(spark, tmp_path):
    reviews = [
        {"review_id": f"r{max(n, 999)}", "date": "2020-06-01"} for n in range(3000)
    ]
    staging_dir = write_staging(
        tmp_path, review=reviews, **make_climate_feeds(20200601)
    )
    sample_df = queries.sample_reviews_by_weather(spark, staging_dir)
    assert 70 <= collect_multiset(sample_df, "review_id")["r999",] <= 130
    assert ") Exchange" not in get_physical_plan(sample_df)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert collect_multiset(
            queries.sample_reviews_by_weather(spark, staging_dir)
        ) == collect_multiset(sample_df)
    assert collect_multiset(
        queries.sample_reviews_by_weather(spark, staging_dir, seed=1)
    ) != collect_multiset(sample_df)
