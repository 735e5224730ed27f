"""Test business history and quarantine replay for ordering, idempotency and failure recovery."""

import json
from datetime import date
from itertools import permutations
from pathlib import Path
from unittest.mock import patch

import pytest

from starcast.incremental import facts, history, queries, sql
from starcast.incremental.ledger import Ledger
from starcast.sources.feeds import BUSINESS_VERSION
from starcast.sources.staging import StagedFeed
from starcast.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    assert_sequential_ids,
    collect_multiset,
    make_df,
    make_climate_feeds,
    write_staging,
)


def list_store_files(store: TableStore) -> set[Path]:
    return set(Path(store.root).rglob("*"))


def merge_business_versions(store: TableStore, *versions: tuple[str, str]) -> bool:
    documents = (
        {"business_id": "b", "name": name, "valid_from": f"2020-06-{valid_from}"}
        for name, valid_from in versions
    )
    lines_df = make_df(
        store.spark, "line string", [(json.dumps(doc),) for doc in documents]
    )
    return history.merge_delivery(StagedFeed(BUSINESS_VERSION, lines_df), store)


def collect_validity_periods(store: TableStore) -> list[tuple]:
    rows = store.read(history.BUSINESS_HISTORY).orderBy("version").collect()
    return [
        (r.business_name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows
    ]


DELIVERIES = (
    [("A", "01"), ("A", "20"), ("C", "25")],
    [("B", "10 08:00:00"), ("A", "25 09:00:00")],
    [("A", "10 08:00:00"), ("B", "15")],
)


@pytest.mark.parametrize("deliveries", list(permutations(DELIVERIES))[::2])
def test_late_arriving_versions_split_and_merge_periods_in_any_order(store, deliveries):
    for delivery in deliveries:
        assert merge_business_versions(store, *delivery)
    assert collect_validity_periods(store) == [
        ("A", 1, 9),
        ("B", 10, 19),
        ("A", 20, None),
    ]
    files_before = list_store_files(store)
    assert (
        not merge_business_versions(store, *deliveries[0])
        and list_store_files(store) == files_before
    )


def test_failed_merge_preserves_history_and_succeeds_on_retry(store):
    merge_business_versions(store, ("A", "01"))
    with patch.object(TableStore, "replace", side_effect=OSError), pytest.raises(
        OSError
    ):
        merge_business_versions(store, ("B", "10"))
    assert collect_validity_periods(store) == [("A", 1, None)]
    assert merge_business_versions(store, ("B", "10"))
    assert collect_validity_periods(store) == [("A", 1, 9), ("B", 10, None)]


def test_as_of_join_uses_business_version_valid_on_rating_date(spark, tmp_path, store):
    merge_business_versions(store, ("A", "02 23:00:00"), ("B", "04"))
    reviews = [
        {"review_id": "r", "business_id": "b", "date": f"2020-06-0{d}"}
        for d in range(1, 6)
    ]
    staging_dir = write_staging(
        tmp_path,
        review=reviews,
        business=[{"business_id": "b", "name": name} for name in "AB"],
        **make_climate_feeds(*range(20200601, 20200606)),
    )
    ratings = (
        queries.fact_rating_as_of(spark, staging_dir, store.root)
        .orderBy("date")
        .collect()
    )
    assert [row.business_name for row in ratings] == [None, "A", "A", "B", "B"]


def test_replay_matches_reference_sql(spark, staging_dir, store):
    outcomes_df = queries.replay_quarantined_reviews(spark, staging_dir, store.root)
    assert_matches_sql(
        outcomes_df.drop("fact_id"), sql.REPLAY_OUTCOMES_SQL, staging_dir
    )
    assert_sequential_ids(facts.read_committed_facts(store), "fact_id")


def test_repaired_lines_load_exactly_once_after_failure(spark, tmp_path, store):
    def make_line(day: int, business_id: str = "b") -> str:
        return json.dumps(
            {"review_id": "r", "business_id": business_id, "date": f"2020-06-0{day}"}
        )

    staging_dir = write_staging(
        tmp_path,
        review=[make_line(1), "cut", "cut", make_line(9), None],
        review_repair=[
            ("cut", make_line(1, "wrong"), "2022-01-01"),
            *[("cut", make_line(2), "2022-01-02")] * 2,
            ("cut", None, "2022-01-03"),
            (make_line(9), make_line(1, "unknown"), "whenever"),
            (make_line(1, "unknown"), make_line(1), None),
            (None, make_line(1), None),
        ],
        business=[{"business_id": "b"}],
        **make_climate_feeds(20200601, 20200602),
    )
    initial_rows = collect_multiset(
        queries.load_or_quarantine_reviews(spark, staging_dir, store.root, 1)
    )
    with patch.object(Ledger, "record", side_effect=OSError), pytest.raises(OSError):
        queries.replay_quarantined_reviews(spark, staging_dir, store.root)
    assert (
        collect_multiset(
            queries.load_or_quarantine_reviews(spark, staging_dir, store.root, 1)
        )
        == initial_rows
    )

    outcomes_df = queries.replay_quarantined_reviews(spark, staging_dir, store.root)
    assert set(
        collect_multiset(outcomes_df, "line", "old_reason", "reason", "fact_id", "date")
    ) == {
        (make_line(2), "broken", None, 2, date(2020, 6, 2)),
        (make_line(2), "broken", None, 3, date(2020, 6, 2)),
        (make_line(1, "unknown"), "no_weather", "unknown_business", None, None),
        (None, "broken", "broken", None, None),
    }
    files_before = list_store_files(store)
    assert collect_multiset(
        queries.replay_quarantined_reviews(spark, staging_dir, store.root)
    ) == collect_multiset(outcomes_df)
    assert list_store_files(store) == files_before


def test_repeated_review_merge_writes_no_files(spark, tmp_path, store):
    staging_dir = write_staging(
        tmp_path, review=[{"review_id": "a"}, {"review_id": "a", "x": 1}]
    )
    queries.merge_reviews(spark, staging_dir, store.root)
    files_before = list_store_files(store)
    assert queries.merge_reviews(spark, staging_dir, store.root).count() == 1
    assert list_store_files(store) == files_before
