"""Entry points for audits, validation and profiling. Each takes a session and a staging directory.

When `store_dir` is given, checks run against the tables stored there, and validations write their
results there. Otherwise they read from staging, building tables in a scratch directory as needed.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast import model
from starcast.plans.facts import staged_facts, stored_facts
from starcast.plans.loads import ALL_TABLES, OPERATIONAL_TABLES, STAR_TABLES, get_table
from starcast.plans.operational import operational_layer
from starcast.plans.refresh import get_or_build_store
from starcast.quality import (
    conformance,
    constraints,
    plausibility,
    profiles,
    quarantine,
    reconciliation,
    validation,
)
from starcast.sources.feeds import JSON_FEEDS, VOTES
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore


def validate_warehouse(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the star schema's keys, foreign keys, grain and ratings, and store the results."""
    return validation.validate_star(
        get_or_build_store(spark, staging_dir, store_dir, STAR_TABLES)
    )


def validate_ods(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the operational tables' primary, unique and foreign keys, and store the results."""
    store = get_or_build_store(spark, staging_dir, store_dir, OPERATIONAL_TABLES)
    return validation.validate_operational(store)


def schema_conformance(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare each column of the 23 stored tables with the declared schema.

    Raises `SchemaMismatchError` if a table differs.
    """
    store = get_or_build_store(spark, staging_dir, store_dir, ALL_TABLES)
    return conformance.require_declared_schemas(store, ALL_TABLES)


def audit_star_drift(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Check for each date whether the stored facts match those derived from staging."""
    store = get_or_build_store(spark, staging_dir, store_dir, STAR_TABLES)
    expected = staged_facts(Staging(spark, staging_dir), *VOTES)
    return reconciliation.daily_drift(stored_facts(store), expected)


def audit_business_conflicts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find fields with conflicting values among documents with the same business ID."""
    return plausibility.business_conflicts(Staging(spark, staging_dir).business)


def audit_row_counts(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count rows from staging to the fact table to show where they are dropped or duplicated.

    If `store_dir` is given, the operational and fact counts come from the tables stored there.
    """
    counts = reconciliation.flow_counts(Staging(spark, staging_dir))
    if store_dir:
        return reconciliation.with_stored_counts(counts, TableStore(spark, store_dir))
    return counts


def audit_weather_gaps(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find dates where missing or duplicate climate rows drop or fan out reviews and check-ins."""
    return reconciliation.weather_gaps(Staging(spark, staging_dir))


def audit_fact_fanout(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Find reviews that fan out into multiple fact rows, and report the causes."""
    return reconciliation.fact_fanout(Staging(spark, staging_dir))


def audit_business_totals(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Reconcile each business's reported review count and rating with the review feed."""
    return reconciliation.business_totals(Staging(spark, staging_dir))


def audit_pk_duplicates(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find IDs and dates that violate the natural keys of the operational tables."""
    layer = operational_layer(spark, staging_dir, store_dir)
    tables = (
        model.BUSINESS,
        model.USER,
        model.REVIEW,
        model.TEMPERATURE,
        model.PRECIPITATION,
    )
    key_dfs = {
        table: layer.rows(table, *constraints.checked_keys(table)) for table in tables
    }
    return constraints.duplicate_keys(key_dfs).drop("key_column")


def audit_fk_orphans(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count operational rows that reference a missing business or user.

    Foreign keys derived from the parent's own document cannot be orphaned and are skipped.
    """
    layer = operational_layer(spark, staging_dir, store_dir)
    keys = {
        model.BUSINESS: ["business_id"],
        model.USER: ["user_id"],
        model.REVIEW: ["business_id", "user_id"],
        model.CHECKIN: ["business_id"],
        model.TIP: ["business_id", "user_id"],
        model.COVID: ["business_id"],
        model.USER_FRIEND: ["user_id_2"],
    }
    return constraints.orphan_counts(
        {table: layer.rows(table, *keys[table]) for table in keys}
    )


def audit_coercion_loss(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count source values that type coercion converts to null or rounds to an integer."""
    return plausibility.coercion_losses(Staging(spark, staging_dir))


def audit_value_ranges(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Count range violations in star ratings, votes, coordinates and climate readings."""
    return plausibility.range_violations(Staging(spark, staging_dir))


def quarantine_reviews(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store and return the raw review lines that produce no fact rows, with rejection reasons."""
    return quarantine.quarantine_reviews(
        Staging(spark, staging_dir), TableStore(spark, store_dir)
    )


def profile_json_keys(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Profile the top-level keys and JSON types observed in the six raw feeds."""
    staging = Staging(spark, staging_dir)
    return profiles.profile_key_types(*(staging[feed] for feed in JSON_FEEDS))


def profile_review_table(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return null counts, distinct counts and ranges for the review table's source columns."""
    fields = (
        "review_id",
        "business_id",
        "user_id",
        "text",
        "cool",
        "funny",
        "star",
        "useful",
    )
    reviews = operational_layer(spark, staging_dir, store_dir).reviews(*fields)
    return profiles.column_profile(reviews.selectExpr(*fields, "date"))


def profile_stored_table(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    table_name: str = "user",
) -> DataFrame:
    """Return null counts, distinct counts and ranges per column of an operational or star table."""
    table = get_table(table_name)
    store = get_or_build_store(spark, staging_dir, store_dir, [table])
    return profiles.column_profile_with_all_ranges(store.read(table))
