"""Tests that data quality checks pass on a valid build and detect corrupted tables."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starcast import model
from starcast.plans.loads import ALL_TABLES
from starcast.quality import conformance, queries, validation
from starcast.sources.store import SchemaMismatchError
from tests.support import collect_multiset


def test_valid_build_conforms_to_declared_schemas(spark, awkward_dir, awkward_store):
    report_df = queries.schema_conformance(spark, awkward_dir, awkward_store.root)
    assert set(
        collect_multiset(report_df, "table_name", "position", "stored_name", "conforms")
    ) == {
        (table.name, position, column, True)
        for table in ALL_TABLES
        for position, column in enumerate(table.columns, 1)
    }
    assert len(ALL_TABLES) == 23


@pytest.mark.parametrize(
    "columns",
    [["name", "id"], ["int(id) AS id", "name"], ["id"], ["id", "name", "1 AS extra"]],
)
def test_table_with_mismatched_schema_fails_conformance(
    spark, awkward_dir, awkward_store, copy, columns
):
    mismatched_df = awkward_store.read(model.CATEGORY).selectExpr(*columns)
    schema = ", ".join(map(" ".join, mismatched_df.dtypes))
    copy.replace(model.Table(model.ODS_NAMESPACE, "category", schema), mismatched_df)
    assert (False,) in collect_multiset(
        conformance.compare_schemas(copy, [model.CATEGORY]), "conforms"
    )
    with pytest.raises(SchemaMismatchError, match="category column"):
        queries.schema_conformance(spark, awkward_dir, copy.root)


@pytest.mark.parametrize("columns", [["string(id) AS id", "id AS other"], ["id"]])
def test_single_file_with_mismatched_schema_fails_conformance(
    spark, awkward_store, copy, columns
):
    mismatched_df = awkward_store.read(model.DIM_DATE).selectExpr(*columns)
    pq.write_table(
        mismatched_df.toArrow(), f"{copy.path(model.DIM_DATE)}/z stray.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="dim_date column 2"):
        queries.schema_conformance(spark, "no staging", copy.root)


def test_climate_ids_referencing_wrong_date_fail_validation(spark, awkward_store, copy):
    shifted_df = awkward_store.read(model.TEMPERATURE).withColumn(
        "date", F.date_add("date", 100)
    )
    copy.replace(model.TEMPERATURE, shifted_df, **copy.stamp(model.TEMPERATURE))
    checks_df = queries.validate_ods(spark, "no staging", copy.root)
    assert checks_df.count() == 47
    assert set(
        collect_multiset(
            checks_df.filter("check_name = 'weather_day' AND NOT passed").drop("passed")
        )
    ) == {
        (table.name, "temperature_id", "weather_day", copy.read(table).count())
        for table in (model.REVIEW, model.CHECKIN)
    }


def test_validation_records_counts_duplicates_and_orphans(copy):
    validation.validate_tables(copy, ALL_TABLES)
    assert {("business", 8), ("tip", 3)} <= set(
        collect_multiset(copy.read(validation.ROW_COUNT))
    )
    assert {
        ("user", "user_id", "u1", 2),
        ("user", "user_id", None, 1),
        ("precipitation", "date", "2020-06-04", 3),
    } <= set(collect_multiset(copy.read(validation.DUPLICATE_KEY)))
    orphan_counts = {
        row.reference: row[1:] for row in copy.read(validation.ORPHAN_COUNT).collect()
    }
    assert len(orphan_counts) == sum(len(table.foreign_keys) for table in ALL_TABLES)
    assert orphan_counts["tip.business_id"] == (3, 1, 1, 1)
    assert orphan_counts["fact_rating.date_id"][1:] == (0, 0, 0)


def test_orphaned_facts_fail_referential_integrity_check(
    spark, awkward_dir, awkward_store, copy
):
    incomplete_dim_df = awkward_store.read(model.DIM_DATE).filter(
        "date != '2020-06-04'"
    )
    copy.replace(model.DIM_DATE, incomplete_dim_df, **copy.stamp(model.DIM_DATE))
    checks = collect_multiset(queries.validate_warehouse(spark, awkward_dir, copy.root))
    assert ("fact_references", 24, False) in checks
    assert collect_multiset(copy.read(validation.STAR_CHECK)) == checks


def test_drift_audit_detects_missing_facts_and_changed_values(
    spark, awkward_dir, awkward_store, copy
):
    facts_df = awkward_store.read(model.FACT_RATING, True).filter(
        "review_id != 'multiplied'"
    )
    modified_star = F.expr("if(review_id = 'ten stars', 5, star)")
    copy.replace(model.FACT_RATING, facts_df.withColumn("star", modified_star))
    drift_df = queries.audit_star_drift(spark, awkward_dir, copy.root).filter(
        "NOT in_step"
    )
    assert set(collect_multiset(drift_df.drop("in_step"))) == {
        (date(2020, 6, 4), 0, 24),
        (date(2020, 6, 7), 1, 1),
    }


def test_profiling_unknown_table_raises_error_listing_valid_tables(spark, awkward_dir):
    with pytest.raises(ValueError, match="fact_rating"):
        queries.profile_stored_table(spark, awkward_dir, table_name="facts")
