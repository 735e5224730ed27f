"""Test incremental loads for idempotency, out-of-order deliveries and failure recovery."""

import json
from contextlib import contextmanager
from datetime import date
from itertools import permutations
from unittest.mock import patch

import pytest

from starcast.incremental import facts, late_weather, queries, versions
from starcast.incremental.ledger import Ledger
from starcast.sources.staging import Staging
from tests.support import (
    NO_BROADCAST_CONF,
    assert_sequential_ids,
    collect_multiset,
    settings,
    make_climate_feeds,
    write_staging,
)


@pytest.fixture
def deliver(tmp_path_factory):
    """Return a function that stages reviews, one business and weather for days in June 2020."""

    def stage_delivery(*reviews, days=(1, 2, 3)) -> str:
        return write_staging(
            tmp_path_factory.mktemp("delivery"),
            review=reviews,
            business=[{"business_id": "b"}],
            **make_climate_feeds(*(20200600 + day for day in days)),
        )

    return stage_delivery


def review(review_id, day, text="") -> dict:
    review_date = day and f"2020-06-{day:02}"
    return {
        "text": text,
        "review_id": review_id,
        "business_id": "b",
        "date": review_date,
    }


@contextmanager
def stopped_before_recording():
    """Fail the job after it writes its tables but before it commits to the ledger."""
    with patch.object(Ledger, "record", side_effect=OSError), pytest.raises(OSError):
        yield


def test_append_assigns_sequential_ids_and_preserves_existing_rows(
    spark, store, deliver
):
    first_dir = deliver(review("a", 3), review("a", 3), review("b", 2), review(None, 2))
    rows_before = collect_multiset(
        queries.append_facts(spark, first_dir, store.root, 1)
    )
    files_before = set(store.read(facts.FACTS).inputFiles())

    second_dir = deliver(review("c", 1), review("d", 3), review("no weather", 9))
    facts_df = queries.append_facts(spark, second_dir, store.root, 2)
    assert collect_multiset(facts_df.filter("delivery = 1")) == rows_before
    assert files_before < set(store.read(facts.FACTS).inputFiles())
    assert_sequential_ids(facts_df, "fact_id")
    assert collect_multiset(facts_df, "date_id", "date") == {
        (1, date(2020, 6, 2)): 1,
        (2, date(2020, 6, 3)): 3,
        (3, date(2020, 6, 1)): 1,
    }
    assert not facts.load_delivery(Staging(spark, second_dir), store, 2)


def test_failed_delivery_is_uncommitted_and_can_be_retried_out_of_order(
    spark, store, deliver
):
    failed_dir = deliver(review("a", 1), review("b", 2))
    with stopped_before_recording():
        queries.append_facts(spark, failed_dir, store.root, 1)
    assert facts.read_committed_facts(store).isEmpty()

    queries.append_facts(spark, deliver(review("c", 2)), store.root, 2)
    facts_df = queries.append_facts(spark, failed_dir, store.root, 1)
    assert collect_multiset(facts_df, "review_id", "date_id") == {
        ("c", 1): 1,
        ("b", 1): 1,
        ("a", 2): 1,
    }
    assert_sequential_ids(facts_df, "fact_id")


VERSION_DELIVERIES = (
    [
        review("edited", 1, "first"),
        review("tied", 2, "b"),
        review("dated", None, "undated"),
    ],
    [
        review("edited", 3, "last"),
        review("tied", 2, "a"),
        review("undated", None, "z"),
        "broken",
    ],
    [
        review("edited", 2, "second"),
        review("tied", 2, "c"),
        review("tied", 2, "c"),
        review("dated", 1, "dated"),
        review("undated", None, "y"),
        review(None, 1),
    ],
)


@pytest.mark.parametrize("deliveries", list(permutations(VERSION_DELIVERIES)))
def test_merge_keeps_latest_version_in_any_delivery_order(
    spark, store, deliver, deliveries
):
    for lines in deliveries:
        current_df = queries.merge_reviews(spark, deliver(*lines), store.root)
    expected = [("edited", "last"), ("tied", "c"), ("dated", "dated"), ("undated", "z")]
    assert collect_multiset(current_df, "review_id", "text") == dict.fromkeys(
        expected, 1
    )


def test_merge_compacts_when_superseded_versions_exceed_broadcast_limit(
    spark, store, deliver
):
    with settings(spark, NO_BROADCAST_CONF):
        for lines in VERSION_DELIVERIES:
            current_df = queries.merge_reviews(spark, deliver(*lines), store.root)
    assert sorted(row.text for row in current_df.collect()) == [
        "c",
        "dated",
        "last",
        "z",
    ]
    assert len({file.rpartition("/")[0] for file in current_df.inputFiles()}) == 1


def test_merge_is_atomic_and_idempotent(spark, store, deliver):
    initial_dir = deliver(review("a", 1, "old"), review("b", 1))
    update_dir = deliver(review("a", 2, "new"))
    rows_before = collect_multiset(
        queries.merge_reviews(spark, initial_dir, store.root)
    )
    with stopped_before_recording():
        queries.merge_reviews(spark, update_dir, store.root)
    assert collect_multiset(versions.read_current_reviews(store)) == rows_before

    rows_after = collect_multiset(queries.merge_reviews(spark, update_dir, store.root))
    assert rows_after.total() == 2 and rows_after != rows_before
    for delivery_dir in (initial_dir, update_dir):
        assert not versions.merge_delivery(Staging(spark, delivery_dir).review, store)
    assert collect_multiset(versions.read_current_reviews(store)) == rows_after


def test_merge_records_insert_and_update_counts(spark, store, deliver):
    existing = (
        review("a", 1),
        review("b", 2),
        review("c", 1, "m"),
        review("d", None, "m"),
    )
    queries.merge_reviews(spark, deliver(*existing), store.root)
    updates = (
        review("a", 2),
        review("b", 1),
        review("c", 1, "a"),
        review("d", None, "z"),
    )
    inserts = (
        review("e", 1),
        review("f", 1),
        review("f", 1),
        review("g", 1),
        review("g", 2),
    )
    queries.merge_reviews(spark, deliver(*updates, *inserts), store.root)
    metrics = Ledger(store, "version_steps").details(2)
    assert (metrics["inserted_count"], metrics["updated_count"]) == (3, 2)
    assert store.read_partitions(versions.REVIEW_VERSION, [2]).count() == 5


def test_merge_breaks_ties_on_full_raw_line(spark, store, deliver):
    texts = ["same " * 5000 + suffix for suffix in ("\U0001f327", "\uffff")]
    for text in texts:
        line = json.dumps(review("a", 1, text), ensure_ascii=False)
        current_df = queries.merge_reviews(spark, deliver(line), store.root)
    assert collect_multiset(current_df, "text") == {(texts[0],): 1}


def test_pending_reviews_are_backfilled_when_weather_arrives(spark, store, deliver):
    def collect_statuses():
        return collect_multiset(
            late_weather.read_review_statuses(store), "review_id", "status"
        )

    reviews = (review("a", 1), review("b", 2), review("b", 2), review("undated", None))
    for _ in range(2):
        queries.load_or_hold_reviews(spark, deliver(*reviews, days=[1]), store.root, 1)
    queries.load_or_hold_reviews(
        spark, deliver(review("c", 3), days=[1]), store.root, 2
    )
    initial_statuses = {("a", "loaded"): 1, ("b", "waiting"): 2, ("c", "waiting"): 1}
    assert collect_statuses() == initial_statuses

    late_weather_dir = deliver(days=[1, 2])
    with stopped_before_recording():
        queries.release_held_reviews(spark, late_weather_dir, store.root)
    assert collect_statuses() == initial_statuses

    for _ in range(2):
        queries.release_held_reviews(spark, late_weather_dir, store.root)
        assert collect_statuses() == {
            ("a", "loaded"): 1,
            ("b", "backfilled"): 2,
            ("c", "waiting"): 1,
        }
