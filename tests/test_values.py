"""Tests for raw value parsers and text column expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions import text, values, weather
from tests.support import make_df


def read(spark, parser, raw_values) -> dict:
    df = make_df(spark, "text string", [(value,) for value in raw_values])
    return dict(df.select("text", parser(F.col("text"))).collect())


def assert_parsed_values(
    spark, parser, valid_cases: dict, invalid_inputs: list
) -> None:
    expected = {**valid_cases, **dict.fromkeys([None, "", *invalid_inputs])}
    assert read(spark, parser, expected) == expected


def test_integer_parsing_rounds_half_away_from_zero(spark):
    assert_parsed_values(
        spark,
        values.whole_number,
        {"0.05": 0, "0.5": 1, "2.5": 3, "-2.5": -3, " 4 ": 4, "+.5": 1},
        [
            "T",
            "n/a",
            "1,2",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "4\n",
            "\t4",
            "٤",
            "1.0E1",
            "1e1",
        ],
    )


def test_integer_parsing_supports_full_bigint_range(spark):
    limits = {str(limit): limit for limit in (2**63 - 1, -(2**63))}
    assert_parsed_values(spark, values.whole_number, limits, [str(2**63), "9" * 60])


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**15), 10**15, places=3), min_size=50))
def test_integer_parsing_matches_decimal_rounding(spark, numbers):
    expected = {
        f"{number:f}": int(number.quantize(Decimal(1), ROUND_HALF_UP))
        for number in numbers
    }
    assert read(spark, values.whole_number, expected) == expected


def test_number_parsing_preserves_fractional_part(spark):
    assert_parsed_values(
        spark, values.number, {"-39.25": -39.25, " 4 ": 4.0}, ["NaN", "M", "1f"]
    )


def test_boolean_parsing_accepts_only_case_insensitive_true_and_false(spark):
    valid_cases = {"TRUE": True, "true": True, "False": False}
    assert_parsed_values(
        spark, values.flag, valid_cases, ["None", "yes", "1", "t", " true"]
    )


def test_timestamp_parsing_applies_no_time_zone_conversion(spark):
    assert_parsed_values(
        spark,
        values.timestamp,
        {
            " 2020-06-01 23:30:00 ": datetime(2020, 6, 1, 23, 30),
            "2020-06-01T23:30:00.250Z": datetime(2020, 6, 1, 23, 30, 0, 250_000),
            "2020-06-01": datetime(2020, 6, 1),
            # This time falls in a DST gap in the session time zone.
            "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
        },
        [
            "2020-02-30",
            "2020",
            "2020-6-1",
            "2020-06-01 24:00:00",
            "2020-06-01 10:00",
            "now",
        ],
    )


def test_compact_date_parsing_requires_valid_calendar_date(spark):
    valid_cases = {"20080101": date(2008, 1, 1), "20200229": date(2020, 2, 29)}
    assert_parsed_values(
        spark,
        values.compact_day,
        valid_cases,
        ["20210229", "2020061", "202006011", "0"],
    )


def test_time_of_day_parsing(spark):
    invalid_inputs = ["25:0", "24:0", "8:60", "8", "8:0:0", "Closed"]
    assert_parsed_values(
        spark,
        values.clock_time,
        {"8:0": "08:00:00", "23:59": "23:59:00"},
        invalid_inputs,
    )
    assert_parsed_values(
        spark, values.minute_of_day, {"0:0": 0, "22:30": 1350}, invalid_inputs
    )


def test_flag_group_parses_python_and_json_syntax(spark):
    assert_parsed_values(
        spark,
        text.flag_group,
        {
            "{'lot': True, u'valet': None}": {"lot": True, "valet": None},
            '{"lot":false,"valet":null}': {"lot": False, "valet": None},
            "{'menu': False, 'True': None}": {"menu": False, "True": None},
            "{'a, b: }': True}": {"a, b: }": True},
            "{}": {},
        },
        [
            "None",
            "u'free'",
            "{'lot': True",
            "{'lot': Tru}",
            "{'lot': True} x",
            "{'lot': 3}",
            "[]",
        ],
    )


def test_large_flag_group_is_fully_parsed(spark):
    flags = {f"flag{i}": i % 2 == 0 for i in range(20_000)}
    assert read(spark, text.flag_group, [repr(flags)]) == {repr(flags): flags}


def test_contains_any_word_matches_whole_words_anywhere_in_text(spark):
    expected = {
        "RAIN!": True,
        "érain_y": True,
        "dry " * 50_000 + "storm": True,
        "The train rains.": False,
        "ſtorm": False,
        None: False,
    }
    actual = read(
        spark,
        lambda column: text.contains_any_word(column, ["rain", "Storm"]),
        expected,
    )
    assert actual == expected


@pytest.mark.parametrize("words", [[], ["rain|"], ["two words"], ["pluie", "été"]])
def test_contains_any_word_rejects_invalid_word_lists(spark, words):
    with pytest.raises(ValueError, match="ASCII letters"):
        text.contains_any_word(F.col("text"), words)


def test_weather_classification_at_boundary_values(spark):
    schema = (
        "precipitation bigint, temperature_max bigint, temperature_normal_max bigint"
    )
    rows = [
        (-1, -1, 3),
        (0, 0, 3),
        (1, 4, 1),
        (9, 5, 1),
        (10, -5, None),
        (None, None, 1),
    ]
    classified_df = make_df(spark, schema, rows).select(
        weather.band(), weather.temperature_band(), weather.temperature_anomaly()
    )
    assert list(map(tuple, classified_df.collect())) == [
        ("dry", -5, "colder"),
        ("dry", 0, "usual"),
        ("light", 0, "usual"),
        ("light", 5, "warmer"),
        ("heavy", -5, "unknown"),
        ("unknown", None, "unknown"),
    ]
