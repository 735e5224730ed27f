"""Test that a store reused across runs returns correct rows or raises on stale references."""

from datetime import date

import pytest

from starcast import model
from starcast.olap import queries as olap
from starcast.plans import gate, queries, refresh
from starcast.plans.loads import ALL_TABLES, STAR_TABLES, resolve_loads
from starcast.quality import queries as quality
from starcast.sources import feeds
from starcast.sources.staging import Staging
from starcast.sources.store import StaleTableError, TableStore
from tests.support import collect_multiset, make_climate_feeds, write_staging


class FailOnFactWriteStore(TableStore):
    def replace(self, table, rows, **stamp):
        if table is model.FACT_RATING:
            raise InterruptedError
        super().replace(table, rows, **stamp)


def stage_daily_reviews(directory, *days: int, lines=()) -> str:
    """Stage one review and matching weather data for each given day in June 2020."""
    reviews = [
        {"review_id": f"r{d}", "business_id": "b", "date": f"2020-06-0{d}"}
        for d in days
    ]
    weather = make_climate_feeds(*(20200600 + day for day in days))
    business = [{"business_id": "b"}]
    return write_staging(
        directory, review=[*reviews, *lines], business=business, **weather
    )


def test_facts_are_stale_after_dimension_keys_are_reassigned(spark, tmp_path, store):
    first_dir = stage_daily_reviews(tmp_path / "first", 5)
    second_dir = stage_daily_reviews(tmp_path / "second", 1, 5)
    queries.warehouse_full_build(spark, first_dir, store.root)
    with pytest.raises(InterruptedError):
        failing_store = FailOnFactWriteStore(spark, store.root)
        refresh.run_loads(
            resolve_loads(STAR_TABLES), failing_store, Staging(spark, second_dir)
        )
    for reader in (olap.report_business, olap.olap_cube, quality.validate_warehouse):
        with pytest.raises(StaleTableError, match="fact_rating must be rebuilt"):
            reader(spark, second_dir, store.root)

    queries.warehouse_full_build(spark, second_dir, store.root)
    report_df = olap.report_business(spark, second_dir, store.root, "b")
    assert set(collect_multiset(report_df, "date")) == {
        (date(2020, 6, 1),),
        (date(2020, 6, 5),),
    }


def test_single_table_load_leaves_upstream_tables_unchanged(spark, tmp_path, copy):
    stamps = {table: copy.stamp(table) for table in ALL_TABLES}
    queries.load_checkin(spark, stage_daily_reviews(tmp_path, 9), copy.root)
    assert [table for table in stamps if copy.stamp(table) != stamps[table]] == [
        model.CHECKIN
    ]
    assert all(map(copy.is_current, ALL_TABLES))


@pytest.mark.parametrize(
    ("load", "dependant"),
    [
        (queries.dim_date, model.FACT_RATING),
        (queries.load_temperature, model.REVIEW),
        (queries.load_category, model.CATEGORY_BUSINESS),
    ],
)
def test_single_table_load_invalidates_downstream_tables(
    spark, awkward_dir, copy, load, dependant
):
    load(spark, awkward_dir, copy.root)
    with pytest.raises(StaleTableError):
        copy.read(dependant)
    assert dependant in refresh.refresh_changed(Staging(spark, awkward_dir), copy, [])
    assert all(map(copy.is_current, ALL_TABLES))


def test_refresh_rebuilds_only_tables_of_changed_feeds(spark, empty_dir, copy):
    stamps = {table: copy.stamp(table) for table in ALL_TABLES}
    refresh.refresh_changed(Staging(spark, empty_dir), copy, [feeds.TIP, feeds.USER])
    rebuilt = {table.name for table in stamps if copy.stamp(table) != stamps[table]}
    assert rebuilt == {"tip", "user", "user_elite", "user_friend"}
    assert copy.read(model.TIP).isEmpty()


def test_retained_review_references_same_weather_date_across_gated_loads(
    spark, tmp_path, store
):
    loads = ((2,), ()), ((), ["broken"]), ((9,), ["broken"])
    for index, (days, lines) in enumerate(loads):
        gate.load_accepted_feeds(
            Staging(
                spark, stage_daily_reviews(tmp_path / str(index), *days, lines=lines)
            ),
            store,
        )
    (retained_review,) = store.read(model.REVIEW).collect()
    for table in (model.TEMPERATURE, model.PRECIPITATION):
        days = dict(store.read(table).select("id", "date").collect())
        assert len(days) == 2 and days[retained_review[f"{table.name}_id"]] == date(
            2020, 6, 2
        )
