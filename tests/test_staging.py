"""Tests for landing downloaded files and reading staging tables."""

import json
from collections import Counter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from starcast.sources import feeds, landing
from starcast.sources.staging import Staging, broken_lines
from tests import awkward_data
from tests.support import collect_multiset, get_physical_plan, settings, write_staging


def test_valid_line_must_contain_exactly_one_json_object(spark, tmp_path):
    # Intentionally malformed: a parser that stops after the first value would accept these.
    edge_cases = [
        '{"text": "a"},null',
        '{"text": "a"},{}',
        '{"text": "a"}]',
        '{"text": NaN}',
    ]
    malformed_lines = awkward_data.MALFORMED_LINES + edge_cases
    tip = Staging(
        spark, write_staging(tmp_path, tip=[*malformed_lines, " {} ", {"text": "kept"}])
    ).tip
    assert collect_multiset(broken_lines(tip)) == Counter(
        ("tip", line) for line in malformed_lines
    )
    assert collect_multiset(tip.records("text")) == Counter([(None,), ("kept",)])


@pytest.mark.parametrize(
    "fields", [(), ("business_id", "name"), ("attributes", "hours")]
)
def test_malformed_line_detection_matches_strict_parser_for_any_projection(
    spark, tmp_path, fields
):
    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    # Truncate or corrupt a synthetic document at every position.
    line = json.dumps(
        {"business_id": 'é"', "attributes": {"a": "\\"}, "hours": [1], "name": "é"}
    )
    mutated_lines = {
        line[:pos] + replacement + suffix
        for pos in range(len(line))
        for replacement in ("", *'{}[]",:\\\tx')
        for suffix in ("", line[pos + 1 :])
    }
    business = Staging(
        spark, write_staging(tmp_path, business=list(mutated_lines))
    ).business
    validity_by_line = {
        row.line: not row.is_broken for row in business.lines(*fields).collect()
    }
    assert validity_by_line == {line: is_json_object(line) for line in mutated_lines}


def test_map_field_parses_only_json_objects_and_preserves_value_text(spark, tmp_path):
    raw_values = [
        {"a": 2.0, "b": None, "c": {"z": 1, "y": True}},
        '{"a": "1"}',
        "None",
        [{"a": 1}],
        3,
    ]
    lines = [
        {"attributes": value, "name": str(i)} for i, value in enumerate(raw_values)
    ]
    business = Staging(spark, write_staging(tmp_path, business=lines)).business
    assert dict(business.records("name", "attributes").collect()) == {
        "0": {"a": "2.0", "b": None, "c": '{"z":1,"y":true}'},
        **dict.fromkeys("1234"),
    }


def test_string_field_reads_any_json_value_as_text(spark, tmp_path):
    lines = [
        {"text": 12},
        {"text": True},
        {"text": {"a": [1]}},
        {"text": "é\n"},
        {"Text": "no"},
    ]
    tip = Staging(spark, write_staging(tmp_path, tip=lines)).tip
    texts = {row.text for row in tip.records("text").collect()}
    assert texts == {"12", "true", '{"a":[1]}', "é\n", None}


def test_filters_do_not_duplicate_json_or_field_parsing(spark, sample_dir):
    reviews_df = Staging(spark, sample_dir).review.records("star", "date")
    plan = get_physical_plan(reviews_df.filter("star > 2 AND date IS NOT NULL"))
    assert plan.count("StructField(stars") == 1
    assert plan.count("from_json") == get_physical_plan(reviews_df).count("from_json")
    assert (
        plan.count("RLIKE") == 2 + 3
    ), "one for each reader, and three for all spellings"


@pytest.mark.parametrize("parsed_once", [False, True])
def test_large_list_is_fully_exploded_across_multiple_tasks(
    spark, tmp_path, parsed_once
):
    friends = [f"friend {i:06}" for i in range(100_000)]
    lines = [
        {"user_id": "hub", "friends": ",".join(friends)},
        {"user_id": "u", "friends": "a, b,"},
    ]
    user = Staging(spark, write_staging(tmp_path, user=[*lines, {}, None])).user
    exploded_df = (user.parsed_once() if parsed_once else user).pieces(
        "user_id", "friends"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = exploded_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.friends for row in rows) == Counter([*friends, "a", " b", ""])
    assert max(Counter(row.task for row in rows).values()) < len(friends) / 4


def _write_download_files(download_dir, contents_by_feed: dict[str, list[str]]) -> str:
    for feed in feeds.ALL_FEEDS:
        (download_dir / feed.name).mkdir(parents=True)
        for i, content in enumerate(contents_by_feed.get(feed.name, [])):
            (download_dir / feed.name / f"part-{i}").write_text(
                content, encoding="utf-8"
            )
    return str(download_dir)


def test_landing_preserves_raw_lines_and_overwrites_previous_load(spark, tmp_path):
    line = json.dumps({"text": "\U0001f327 \u2028 é"}, ensure_ascii=False)
    contents = [f"{line}\n\n{line}\r\n", '{"cut off\n { }']
    download_dir = _write_download_files(tmp_path / "in", {"tip": contents})
    staging_dir = str(tmp_path / "out")
    for _ in range(2):
        counts = collect_multiset(
            landing.land_json_files(spark, download_dir, staging_dir)
        )
        assert ("tip", 3, 2, 2 * len(line) + 4) in counts
        assert ("review", 0, 0, 0) in counts
    assert collect_multiset(Staging(spark, staging_dir).tip.rows) == Counter(
        {(line,): 2, (" { }",): 1}
    )


def test_landing_preserves_commas_quotes_and_whitespace_in_climate_values(
    spark, tmp_path
):
    csv_text = 'date,precipitation,precipitation_normal\n20200601, 3 ,"1,""2"""\n,,\n'
    download_dir = _write_download_files(
        tmp_path / "in", {"precipitation": [csv_text, csv_text]}
    )
    summary_df = landing.land_climate_files(spark, download_dir, str(tmp_path))
    staged_rows = collect_multiset(Staging(spark, str(tmp_path)).precipitation.rows)
    assert staged_rows == {("20200601", " 3 ", '1,"2"'): 2, (None, None, None): 2}
    assert collect_multiset(summary_df.drop("feed")) == {
        (2020, 2, 1, 2, 3.0): 1,
        (None, 2, 0, 0, None): 1,
    }


def test_landing_rejects_reordered_climate_columns(spark, tmp_path):
    reordered_csv = "date,max,min,normal_min,normal_max\n20200601,20,10,11,21\n"
    download_dir = _write_download_files(
        tmp_path / "in", {"temperature": [reordered_csv]}
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        landing.land_climate_files(spark, download_dir, str(tmp_path))
