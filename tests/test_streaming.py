"""Tests that batch boundaries, arrival order, failures and restarts do not affect stream output."""

from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from starcast.sources import feeds
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore
from starcast.streaming import jobs, queries, sql
from starcast.streaming.runner import BYTES_PER_TRIGGER_KEY
from tests import awkward_data
from tests.support import (
    add_staging_file,
    assert_matches_sql,
    collect_multiset,
    settings,
    make_climate_feeds,
    write_staging,
)

# Job -> (source feed, TableStore method for each micro-batch's final write, expected-result SQL).
STREAMS = {
    queries.stream_review_weather: (
        feeds.REVIEW,
        "replace_partition",
        sql.REVIEW_WEATHER_SQL,
    ),
    queries.stream_unique_reviews: (
        feeds.REVIEW,
        "replace_partition",
        sql.UNIQUE_REVIEWS_SQL,
    ),
    queries.stream_daily_rating: (feeds.REVIEW, "replace", sql.DAILY_RATING_SQL),
    queries.stream_checkin_hourly: (feeds.CHECKIN, "replace", sql.HOURLY_CHECKINS_SQL),
}


@pytest.mark.parametrize("stream", STREAMS)
def test_incremental_stream_matches_batch_result_after_failure(
    spark, tmp_path, store, stream
):
    feed, write_method, expected_sql = STREAMS[stream]
    lines = awkward_data.FEEDS[feed.name]
    staging_dir = write_staging(
        tmp_path,
        temperature=awkward_data.TEMPERATURE,
        precipitation=awkward_data.PRECIPITATION,
        **{feed.name: lines[2::3]},
    )
    stream(spark, staging_dir, store.root)

    def write_then_fail(
        *args, original_write=getattr(TableStore, write_method), **kwargs
    ):
        original_write(*args, **kwargs)
        raise OSError("stopped after writing, before the batch was committed")

    add_staging_file(staging_dir, feed, lines[1::3])
    with patch.object(TableStore, write_method, write_then_fail), pytest.raises(
        StreamingQueryException
    ):
        stream(spark, staging_dir, store.root)

    add_staging_file(staging_dir, feed, lines[0::3])
    add_staging_file(staging_dir, feed, lines[:3])
    with settings(spark, {BYTES_PER_TRIGGER_KEY: "1"}):
        assert_matches_sql(
            stream(spark, staging_dir, store.root), expected_sql, staging_dir
        )


def test_stream_records_malformed_lines_exactly_once(spark, awkward_dir, store):
    for _ in range(2):
        queries.stream_review_weather(spark, awkward_dir, store.root)
    expected = Counter(("review", line) for line in awkward_data.MALFORMED_LINES)
    assert collect_multiset(store.read(jobs.REJECTED_LINE), "feed", "line") == expected


def test_most_duplicates_are_dropped_before_shuffle(spark, tmp_path, store):
    duplicates = [{"review_id": "r", "date": "2020-06-01"}] * 30_000
    staging = Staging(spark, write_staging(tmp_path, review=duplicates))
    query = jobs.start_unique_reviews(staging, store)
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 100
    assert store.read(jobs.UNIQUE_REVIEW).count() == 1


def test_running_stream_processes_late_arriving_reviews_and_weather(
    spark, tmp_path, store
):
    staging_dir = write_staging(tmp_path, review=[{"date": "2020-06-01", "stars": 5}])
    query = jobs.start_daily_rating(
        Staging(spark, staging_dir), store, "200 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_multiset(store.read(jobs.DAILY_RATING).drop("date")) == {
            (1, 5.0, None, None): 1
        }
        add_staging_file(
            staging_dir,
            feeds.PRECIPITATION,
            make_climate_feeds(20200601)["precipitation"],
        )
        add_staging_file(
            staging_dir, feeds.REVIEW, [{"date": "2020-06-01", "stars": 2}]
        )
        query.processAllAvailable()
        assert collect_multiset(store.read(jobs.DAILY_RATING).drop("date")) == {
            (2, 3.5, None, 3): 1
        }
    finally:
        query.stop()
