"""Tests for job edge cases with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from starcast.learning import queries as learning
from starcast.olap import queries as olap
from starcast.plans import gate
from starcast.plans import queries as loads
from starcast.quality import queries as quality
from starcast.sources.staging import Staging
from tests.support import collect_multiset, write_staging

MONDAY = date(2020, 6, 1)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def stage_ratings(
    staging_dir, ratings, rain_by_day: dict[int, str] | None = None
) -> str:
    """Stage (business, day offset, stars[, user]) ratings and precipitation in mm by day offset."""
    rain_by_day = rain_by_day or {rating[1]: "0" for rating in ratings}
    reviews = [
        {
            "review_id": f"r{n}",
            "business_id": b,
            "date": str(day(d)),
            "stars": s,
            "user_id": user,
        }
        for n, (b, d, s, user) in enumerate((*rating, "u")[:4] for rating in ratings)
    ]
    return write_staging(
        staging_dir,
        review=reviews,
        business=[
            {"business_id": b, "name": b} for b in {rating[0] for rating in ratings}
        ],
        temperature=[
            (int(f"{day(d):%Y%m%d}"), 1.0, 2.0, 1.0, 2.0) for d in rain_by_day
        ],
        precipitation=[
            (f"{day(d):%Y%m%d}", amount, "1") for d, amount in rain_by_day.items()
        ],
    )


def test_trailing_average_looks_back_exactly_29_days(spark, tmp_path):
    staging_dir = stage_ratings(tmp_path, [("b", 0, 1), ("b", 29, 3), ("b", 30, 5)])
    trend = olap.olap_rating_trend(spark, staging_dir).orderBy("date").collect()
    assert [row.trailing_avg_star for row in trend] == [1, 2, 4]


def test_top_businesses_breaks_ties_by_rating_count_then_id_and_limits_to_ten(
    spark, tmp_path
):
    ratings = [(business, 0, 4) for business in "abcdefghijk" for _ in range(5)]
    ratings += [("k", 0, 4)] + [("too few", 0, 5)] * 4 + [("z", 0, 5)] * 5
    top_df = olap.olap_top_businesses_by_weather(
        spark, stage_ratings(tmp_path, ratings)
    )
    assert dict(top_df.select("position", "business_id").collect()) == dict(
        enumerate("zkabcdefgh", 1)
    )


def test_rating_effects_after_one_iteration(spark, tmp_path):
    staging_dir = stage_ratings(
        tmp_path, [("b1", 0, 5, "u1"), ("b1", 0, 5, "u2"), ("b2", 0, 2, "u1")]
    )
    effects_df = learning.rating_effects(spark, staging_dir, iterations=1)
    assert dict(effects_df.select("member", "effect").collect()) == pytest.approx(
        {"b1": 2 / 7, "b2": -1 / 3, "u1": -20 / 147, "u2": 5 / 42, "dry": -25 / 294 / 8}
    )


def test_missing_day_resets_wet_spell(spark, tmp_path):
    rain_by_day = {0: "5", 1: "5", 3: "5", 4: "0"}
    staging_dir = stage_ratings(
        tmp_path, [("b", 1, 2), ("b", 3, 4), ("b", 4, 5)], rain_by_day
    )
    spells_df = olap.olap_wet_spell_rating(spark, staging_dir)
    assert {row[0]: row.avg_star for row in spells_df.collect()} == {2: 2, 1: 4, 0: 5}


def test_conflict_audit_covers_attributes_flags_hours_and_null_names(spark, tmp_path):
    def make_business(name, stars, wifi, tv, casual, hours) -> dict:
        attributes = {"WiFi": wifi, "HasTV": tv, "Ambience": f"{{'casual': {casual}}}"}
        fields = {
            "name": name,
            "stars": stars,
            "attributes": attributes,
            "hours": hours,
        }
        return {"business_id": "b", **fields}

    documents = [
        make_business(
            "A", 4, "free", "True", True, {"Monday": "8:0-9:0", "Friday": "8:0-9:0"}
        ),
        make_business(None, "4.0", "no", True, False, {"Monday": "8:0-10:0"}),
    ]
    conflicts_df = quality.audit_business_conflicts(
        spark, write_staging(tmp_path, business=documents)
    )
    assert set(collect_multiset(conflicts_df.drop("business_id"))) == {
        ("name", 2, "A", "A"),
        ("attributes.WiFi", 2, "free", "no"),
        ("attributes.Ambience.casual", 2, "false", "true"),
        ("hours.MONDAY", 2, "08:00:00-09:00:00", "08:00:00-10:00:00"),
    }


def test_profile_min_max_of_doubles_uses_numeric_ordering(spark, tmp_path):
    documents = [{"latitude": degrees} for degrees in (9.5, 10.25, -2, None)]
    staging_dir = write_staging(tmp_path, business=documents)
    profile_df = quality.profile_stored_table(spark, staging_dir, table_name="address")
    assert ("latitude", 4, 1, 3, "-2.0", "10.25") in collect_multiset(profile_df)


def test_injected_closing_brackets_do_not_bypass_json_validation(spark, tmp_path):
    # Each suffix intentionally makes the line malformed.
    suffixes = (",null]}", ',null],"x":[0', '],"elements":[{}', ",{}", '],"x":[{}')
    lines = ['{"text":"a"}' + suffix for suffix in suffixes] + [
        '{"text":"b","line seal":{}}'
    ]
    assert collect_multiset(
        loads.load_tip(spark, write_staging(tmp_path, tip=lines)), "text"
    ) == {("b",): 1}


def test_string_field_preserves_numeric_literal_format(spark, tmp_path):
    literals = ["12345678.5", "1.50", "1e2", "-0.0", "1E400", "7"]
    lines = [
        f'{{"x": {{"text": 3.25}}, "text" : {literal}}}'
        for literal in (*literals, '"1.0E1"')
    ]
    tips_df = loads.load_tip(spark, write_staging(tmp_path, tip=lines))
    assert {row.text for row in tips_df.collect()} == {*literals, "1.0E1"}


def test_exponents_are_allowed_only_in_numeric_values_and_precision_is_preserved(
    spark, tmp_path
):
    expected_counts = {
        "1e1": 10,
        "-25E-1": -3,
        "1.5e+18": 15 * 10**17,
        "1e-30": 0,
        "1e19": None,
        "9007199254740993.0": 9007199254740993,
        "2.49999999999999999999": 2,
        '"1.0E1"': None,
    }
    lines = [
        f'{{"text": {literal}, "compliment_count": {literal}}}'
        for literal in expected_counts
    ]
    staging_dir = write_staging(
        tmp_path,
        tip=lines,
        precipitation=[("20200601", "1.0E1", "1e1")],
        temperature=[(20200601, -1e-7, 1.25e7, None, None)],
    )
    tips = loads.load_tip(spark, staging_dir).collect()
    assert {row.text: row.compliment_count for row in tips} == {
        literal.strip('"'): count for literal, count in expected_counts.items()
    }
    assert loads.load_precipitation(spark, staging_dir).first()[2:] == (None, None)
    assert loads.load_temperature(spark, staging_dir).first()[2:4] == (0, 12_500_000)


def test_feed_validation_detects_invalid_elements_in_large_list(spark, tmp_path):
    timestamps = ", ".join(["2020-06-01 10:00:00"] * 60_000)
    lines = [
        {"date": timestamps},
        *[{"date": f"{timestamps},x,y"}] * 2,
        {"date": "x"},
        f'{{"date": "{timestamps}',
    ]
    staging = Staging(spark, write_staging(tmp_path, checkin=lines))
    assert ("checkin", 5, 1, 3, False) in collect_multiset(gate.validate_feeds(staging))
