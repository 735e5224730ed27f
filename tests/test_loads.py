"""Test tables loaded from the edge-case feeds against hand-computed expected values."""

from collections import Counter
from datetime import date, datetime

import pytest

from starcast import model
from starcast.olap.queries import FEATURED_BUSINESS as CAFE
from starcast.plans.loads import ALL_TABLES
from tests import awkward_data
from tests.support import assert_sequential_ids, collect_multiset


@pytest.mark.parametrize(
    "table", [table for table in ALL_TABLES if table.surrogate_key], ids=repr
)
def test_surrogate_keys_are_sequential_from_one(awkward_store, table):
    assert_sequential_ids(awkward_store.read(table), table.surrogate_key)


def test_malformed_lines_are_stored_with_feed_name(awkward_store):
    feeds = ("business", "checkin", "covid", "review", "tip", "user")
    expected = Counter(
        (feed, line) for feed in feeds for line in awkward_data.MALFORMED_LINES
    )
    assert collect_multiset(awkward_store.read(model.REJECTED_LINE)) == expected


def test_climate_rows_with_unparseable_date_or_reading_are_retained(awkward_store):
    precipitation = collect_multiset(
        awkward_store.read(model.PRECIPITATION), "date", "precipitation"
    )
    assert precipitation.total() == len(awkward_data.PRECIPITATION)
    assert precipitation[None, 1] == 2
    assert {
        (date(2020, 6, 2), 1),
        (date(2019, 12, 31), -3),
        (date(2020, 6, 5), None),
    } <= set(precipitation)
    temperatures = collect_multiset(awkward_store.read(model.TEMPERATURE).drop("id"))
    assert (date(2020, 6, 2), -3, -1, 11, 22) in temperatures
    assert (date(2020, 6, 7), None, None, None, None) in temperatures


def test_is_open_is_true_only_when_source_value_is_one(awkward_store):
    is_open = dict(
        collect_multiset(
            awkward_store.read(model.BUSINESS), "business_id", "is_open"
        ).keys()
    )
    assert is_open == {CAFE: True, "B2": True, "b2": False, "b3": False, None: False}


def test_only_empty_address_fields_become_null(awkward_store):
    addresses = collect_multiset(
        awkward_store.read(model.ADDRESS),
        "business_id",
        "street",
        "city",
        "postal_code",
    )
    assert {("b3", None, " ", None), ("B2", None, None, "4711")} <= set(addresses)


def test_categories_trim_spaces_but_preserve_tabs_and_duplicates(awkward_store):
    category_ids = {
        row.name: row.id for row in awkward_store.read(model.CATEGORY).collect()
    }
    assert set(category_ids) == {"Cafés", "Food", "food", "\tGifts", "", "Hidden"}
    links = collect_multiset(
        awkward_store.read(model.CATEGORY_BUSINESS), "business_id", "category_id"
    )
    assert links[CAFE, category_ids["Food"]] == 6
    assert links[None, category_ids["Hidden"]] == 1


def test_flags_are_true_if_any_record_is_true_and_null_if_missing(awkward_store):
    ambience_df = awkward_store.read(model.AMBIENCE_ATTRIBUTE)
    flags = collect_multiset(
        ambience_df, "business_id", "romantic", "divey", "casual", "classy"
    )
    assert flags == {(CAFE, True, True, None, None): 1}
    parking = collect_multiset(
        awkward_store.read(model.BUSINESS_PARKING_ATTRIBUTE), "business_id", "lot"
    )
    assert parking == {(None, False): 1}
    meals = collect_multiset(
        awkward_store.read(model.GOOD_FOR_MEAL_ATTRIBUTE), "business_id", "lunch"
    )
    assert meals == {(CAFE, True): 1, ("b3", None): 1}


def test_scalar_attributes_are_cast_and_preserve_quotes(awkward_store):
    columns = ("business_id", "has_tv", "cater", "wifi", "restaurants_price_range")
    assert set(
        collect_multiset(awkward_store.read(model.OTHER_ATTRIBUTE), *columns)
    ) == {
        (CAFE, None, True, "u'free'", 3),
        ("b3", None, None, None, None),
        (None, None, None, None, None),
    }


def test_opening_hours_with_unparseable_times_are_retained(awkward_store):
    assert {
        (CAFE, "08:00:00", "22:30:00", "MONDAY"),
        (CAFE, "18:00:00", "02:00:00", "SUNDAY"),
        (CAFE, None, None, "TUESDAY"),
        ("b3", None, "09:05:00", "MONDAY"),
        ("b3", "09:00:00", None, "TUESDAY"),
    } <= set(collect_multiset(awkward_store.read(model.OPEN_AND_CLOSE_TIME).drop("id")))


def test_only_exact_placeholder_becomes_null_in_covid_fields(awkward_store):
    covid_df = awkward_store.read(model.COVID)
    assert collect_multiset(covid_df, "covid_banner") == {("False",): 1, (None,): 4}
    assert collect_multiset(covid_df, "temporary_closed_until") == {
        (datetime(2020, 9, 1),): 1,
        (None,): 4,
    }


def test_exploded_user_lists_preserve_every_element(awkward_store):
    elite_years = collect_multiset(
        awkward_store.read(model.USER_ELITE).filter("user_id = 'u1'"), "elite"
    )
    assert elite_years == {(2019,): 1, (2020,): 2, (20,): 1, (None,): 1}
    friends = collect_multiset(awkward_store.read(model.USER_FRIEND).drop("id"))
    assert {("u1", " u3"), ("u1", ""), ("u3", "None"), ("u4", "")} <= set(friends)


def test_fact_joins_fan_out_on_duplicate_keys_and_drop_unmatched_rows(awkward_store):
    fact_counts = Counter(
        row.review_id for row in awkward_store.read(model.FACT_RATING).collect()
    )
    num_names, num_texts = 2, 3
    assert fact_counts["plain"] == num_names
    assert fact_counts["edited"] == (1 + 2) * num_names * num_texts
    assert fact_counts["multiplied"] == (2 * 3) * (2 * 2)
    assert not {
        None,
        "no business",
        "wrong case",
        "dry feed only",
        "impossible day",
    } & set(fact_counts)
