"""Tests comparing each SQL-expressible entry point to its reference SQL on all staging datasets."""

import pytest
from starcast.plans import queries as loads
from starcast.plans import sql as loads_sql
from tests.statements import NONDETERMINISTIC_ID_LOADS
from tests.support import assert_matches_sql, assert_sequential_ids


@pytest.mark.parametrize("query", NONDETERMINISTIC_ID_LOADS)
def test_table_with_surrogate_key_matches_sql(spark, staging_dir, query):
    result_df = query(spark, staging_dir)
    assert result_df.dtypes[0] == ("id", "bigint")
    assert_sequential_ids(result_df, "id")
    assert_matches_sql(
        result_df.drop("id"), NONDETERMINISTIC_ID_LOADS[query], staging_dir
    )


def test_category_ids_resolve_to_category_names(spark, staging_dir):
    links_df = loads.load_category_business(spark, staging_dir)
    assert_sequential_ids(links_df, "id")
    assert_sequential_ids(
        links_df.select("category_id", "category_name").distinct(), "category_id"
    )
    assert_matches_sql(
        links_df.drop("id", "category_id"), loads_sql.CATEGORY_LINKS_SQL, staging_dir
    )


def test_review_climate_ids_resolve_to_expected_weather(spark, staging_dir):
    reviews_df = loads.load_review(spark, staging_dir).drop(
        "temperature_id", "precipitation_id"
    )
    assert_matches_sql(reviews_df, loads_sql.REVIEWS_SQL, staging_dir)


def test_checkin_climate_ids_resolve_to_expected_weather(spark, staging_dir):
    checkins_df = loads.load_checkin(spark, staging_dir)
    assert_sequential_ids(checkins_df, "id")
    actual_df = checkins_df.drop("id", "temperature_id", "precipitation_id")
    assert_matches_sql(actual_df, loads_sql.CHECKINS_SQL, staging_dir)


def test_fact_dimension_ids_resolve_to_expected_date_and_weather(spark, staging_dir):
    facts_df = loads.fact_rating(spark, staging_dir)
    assert_sequential_ids(facts_df, "fact_id")
    actual_df = facts_df.drop("fact_id", "date_id", "atmospheric_condition_id")
    assert_matches_sql(actual_df, loads_sql.RATING_FACTS_SQL, staging_dir)
