"""Tests for refreshes, resuming an interrupted refresh, and the strict pre-load quality gate."""

import pytest

from starcast import model
from starcast.plans import gate, queries, refresh
from starcast.plans.facts import stored_facts
from starcast.plans.loads import STAR_TABLES, resolve_loads
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore, IncompleteTableError
from tests.support import (
    assert_sequential_ids,
    collect_multiset,
    make_climate_feeds,
    write_staging,
)

STAR_REFRESH_LOADS = resolve_loads(STAR_TABLES)


class SimulatedWriteError(Exception):
    pass


class PartialWriteStore(TableStore):
    """Table store that partially writes one table, then raises SimulatedWriteError."""

    def __init__(self, store: TableStore, stop_at: model.Table):
        super().__init__(store.spark, store.root)
        self.stop_at = stop_at

    def replace(self, table, rows, **stamp):
        if table is self.stop_at:
            rows.limit(1).write.parquet(self.path(table), mode="overwrite")
            raise SimulatedWriteError
        super().replace(table, rows, **stamp)


def _collect_facts(store: TableStore):
    return collect_multiset(stored_facts(store).drop("fact_id"))


def _read_commit_markers(store: TableStore) -> dict:
    return {load.table: store.stamp(load.table) for load in STAR_REFRESH_LOADS}


@pytest.mark.parametrize(
    "stop_at", [model.TEMPERATURE, model.REVIEW, model.FACT_RATING], ids=repr
)
def test_restart_skips_committed_tables_and_matches_uninterrupted_run(
    spark, awkward_dir, awkward_store, store, stop_at
):
    staging = Staging(spark, awkward_dir)
    with pytest.raises(SimulatedWriteError):
        refresh.run_loads(
            STAR_REFRESH_LOADS, PartialWriteStore(store, stop_at), staging, "night"
        )
    with pytest.raises(IncompleteTableError):
        store.read(stop_at)
    committed = {
        table: marker for table, marker in _read_commit_markers(store).items() if marker
    }
    assert model.DIM_BUSINESS in committed

    written_tables = refresh.run_loads(STAR_REFRESH_LOADS, store, staging, "night")
    assert set(written_tables) == _read_commit_markers(store).keys() - committed.keys()
    assert all(store.stamp(table) == marker for table, marker in committed.items())
    assert _collect_facts(store) == _collect_facts(awkward_store)
    assert_sequential_ids(store.read(model.FACT_RATING), "fact_id")


def test_restart_rebuilds_tables_downstream_of_changed_table(spark, awkward_dir, store):
    staging = Staging(spark, awkward_dir)
    refresh.run_loads(STAR_REFRESH_LOADS, store, staging, "night")
    assert refresh.run_loads(STAR_REFRESH_LOADS, store, staging, "night") == []
    queries.load_business(spark, awkward_dir, store.root)
    written_tables = refresh.run_loads(STAR_REFRESH_LOADS, store, staging, "night")
    assert written_tables == [model.BUSINESS, model.DIM_BUSINESS, model.FACT_RATING]


def test_star_schema_is_rebuilt_from_stored_ods_tables(
    spark, awkward_dir, empty_dir, awkward_store, store
):
    first_result = collect_multiset(
        queries.warehouse_full_build(spark, awkward_dir, store.root)
    )
    old_markers = _read_commit_markers(store)
    assert (
        collect_multiset(queries.warehouse_full_build(spark, empty_dir, store.root))
        == first_result
    )
    assert {
        table for table in old_markers if store.stamp(table) != old_markers[table]
    } == set(STAR_TABLES)
    assert _collect_facts(store) == _collect_facts(awkward_store)


def test_new_refresh_overwrites_all_tables(spark, awkward_dir, empty_dir, store):
    initial_counts = queries.ods_full_load(spark, awkward_dir, store.root).collect()
    assert all(row.row_count for row in initial_counts)
    assert collect_multiset(
        queries.ods_full_load(spark, empty_dir, store.root), "row_count"
    ) == {(0,): 18}
    assert store.read(model.REJECTED_LINE).isEmpty()


@pytest.mark.parametrize(
    ("share", "accepted"), [(0.29, True), (0.28, False), (0, False)]
)
def test_feed_error_rate_threshold_is_inclusive(spark, tmp_path, share, accepted):
    tips = [{}] * 71 + [{"date": ""}] * 20 + ["broken"] * 9
    results_df = gate.validate_feeds(
        Staging(spark, write_staging(tmp_path, tip=tips)), share
    )
    assert ("tip", 100, 9, 20, accepted) in collect_multiset(results_df)
    assert ("user", 0, 0, 0, True) in collect_multiset(results_df)


def test_rejected_feed_keeps_existing_tables_and_valid_climate_ids(
    spark, tmp_path, store
):
    review = {"review_id": "old", "date": "2020-06-02"}
    first_dir = write_staging(
        tmp_path / "first", review=[review], **make_climate_feeds(20200602)
    )
    gate.load_accepted_feeds(Staging(spark, first_dir), store)

    second_dir = write_staging(
        tmp_path / "second",
        review=[{**review, "review_id": "new"}, "broken"],
        tip=[{"text": "new"}],
        **make_climate_feeds(20200601, 20200602),
    )
    gate.load_accepted_feeds(Staging(spark, second_dir), store)
    assert collect_multiset(store.read(model.TIP), "text") == {("new",): 1}
    (stored_review,) = store.read(model.REVIEW).collect()
    date_by_id = dict(store.read(model.TEMPERATURE).select("id", "date").collect())
    assert stored_review.review_id == "old"
    assert (
        len(date_by_id) == 2
        and date_by_id[stored_review.temperature_id] == stored_review.date.date()
    )


def test_reviews_join_previously_loaded_weather_when_climate_feed_is_rejected(
    spark, tmp_path, store
):
    feeds = {
        "review": [{"review_id": "new", "date": "2020-06-02"}],
        **make_climate_feeds(20200602),
    }
    invalid_dir = write_staging(
        tmp_path / "spoilt", **feeds | {"precipitation": [("soon", "1", "1")]}
    )
    gate.load_accepted_feeds(Staging(spark, invalid_dir), store)
    assert store.is_finished(model.TEMPERATURE) and not store.is_finished(model.REVIEW)

    gate.load_accepted_feeds(
        Staging(
            spark, write_staging(tmp_path / "good", **make_climate_feeds(20200602))
        ),
        store,
    )
    gate.load_accepted_feeds(Staging(spark, invalid_dir), store)
    assert collect_multiset(store.read(model.REVIEW), "review_id") == {("new",): 1}
