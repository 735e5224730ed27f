"""Entry points for the load jobs. Each takes a SparkSession and the staging directory.

Jobs that write tables use `store_dir` (a scratch directory by default) and read their results back
from it. A load also builds any upstream tables missing from the store. Replacing a table makes its
downstream tables unreadable until they are rebuilt.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast import model
from starcast.model import Table
from starcast.olap.reports import yearly_business_summary
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.keys import number_rows_in_order
from starcast.plans import activity, businesses, climate, facts, gate, refresh, summary
from starcast.plans.loads import (
    ALL_TABLES,
    LOAD_BY_TABLE,
    OPERATIONAL_TABLES,
    STAR_TABLES,
)
from starcast.plans.operational import StoredLayer
from starcast.quality.constraints import row_counts
from starcast.quality.validation import build_refresh_report, validate_tables
from starcast.sources.feeds import feed_named
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore


def load_precipitation(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load daily precipitation in whole millimetres. Trace and missing readings become null."""
    return _load(spark, staging_dir, store_dir, model.PRECIPITATION)


def load_temperature(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load daily measured and normal temperatures in whole degrees."""
    return _load(spark, staging_dir, store_dir, model.TEMPERATURE)


def load_business(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one typed row per business document."""
    return _load(spark, staging_dir, store_dir, model.BUSINESS)


def load_address(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the address and coordinates from each business document."""
    return _load(spark, staging_dir, store_dir, model.ADDRESS)


def load_category(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the distinct business categories."""
    return _load(spark, staging_dir, store_dir, model.CATEGORY)


def load_category_business(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the business-category bridge table and return it joined with category names."""
    store = refresh.build_tables(
        spark, staging_dir, store_dir, [model.CATEGORY_BUSINESS]
    )
    category_lookup = Lookup(
        store.read(model.CATEGORY).toDF("category_id", "category_name"), "category_id"
    )
    bridge_df = lookup_join(
        store.read(model.CATEGORY_BUSINESS), category_lookup, stored=True
    )
    return bridge_df.select(*model.CATEGORY_BUSINESS.columns, "category_name")


def load_ambience_attribute(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load ambience flags for businesses that specify at least one."""
    return _load(spark, staging_dir, store_dir, model.AMBIENCE_ATTRIBUTE)


def load_good_for_meal_attribute(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load meal flags for businesses that specify at least one."""
    return _load(spark, staging_dir, store_dir, model.GOOD_FOR_MEAL_ATTRIBUTE)


def load_business_parking_attribute(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load parking flags for businesses that specify at least one."""
    return _load(spark, staging_dir, store_dir, model.BUSINESS_PARKING_ATTRIBUTE)


def load_other_attribute(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load scalar attributes as one typed row per business."""
    return _load(spark, staging_dir, store_dir, model.OTHER_ATTRIBUTE)


def load_open_and_close_time(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load opening and closing times, one row per business document and weekday."""
    return _load(spark, staging_dir, store_dir, model.OPEN_AND_CLOSE_TIME)


def load_covid(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load businesses' COVID-19 services and announcements."""
    return _load(spark, staging_dir, store_dir, model.COVID)


def load_user(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one typed profile per user document."""
    return _load(spark, staging_dir, store_dir, model.USER)


def load_user_elite(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the years in which each user had elite status."""
    return _load(spark, staging_dir, store_dir, model.USER_ELITE)


def load_user_friend(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load friend lists as an edge table, preserving each element's raw value."""
    return _load(spark, staging_dir, store_dir, model.USER_FRIEND)


def load_tip(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load one typed row per tip document."""
    return _load(spark, staging_dir, store_dir, model.TIP)


def load_review(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load reviews linked to climate rows by date and return them with the referenced readings."""
    return _load_with_readings(spark, staging_dir, store_dir, model.REVIEW)


def load_checkin(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load check-ins linked to climate rows by date and return them with the referenced readings."""
    return _load_with_readings(spark, staging_dir, store_dir, model.CHECKIN)


def dim_business(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the business dimension from distinct (business id, name) pairs."""
    business_df = Staging(spark, staging_dir).business.records("business_id", "name")
    return _load_dimension(
        TableStore(spark, store_dir), model.DIM_BUSINESS, business_df
    )


def dim_date(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the date dimension from the loaded reviews' dates, assigning ids in date order."""
    review_df = activity.reviews_with_weather(Staging(spark, staging_dir))
    return _load_dimension(TableStore(spark, store_dir), model.DIM_DATE, review_df)


def dim_review(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the review dimension from distinct (review id, text) pairs."""
    review_df = activity.reviews_with_weather(
        Staging(spark, staging_dir), "review_id", "text"
    )
    return _load_dimension(TableStore(spark, store_dir), model.DIM_REVIEW, review_df)


def dim_atmospheric_condition(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the weather dimension from distinct readings on dates present in both climate feeds."""
    staging = Staging(spark, staging_dir)
    climate_dfs = map(climate.readings, (staging.temperature, staging.precipitation))
    return _load_dimension(
        TableStore(spark, store_dir), model.DIM_ATMOSPHERIC_CONDITION, *climate_dfs
    )


def fact_rating(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the star schema and return the fact table joined with date and weather attributes."""
    store = refresh.build_tables(spark, staging_dir, store_dir, STAR_TABLES)
    return facts.stored_facts(store).select(
        *model.FACT_RATING.columns, "date", "temperature_max", "precipitation"
    )


def rating_summary(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Pre-aggregate the stored facts so date and weather queries avoid a fact table scan."""
    store = refresh.get_or_build_store(spark, staging_dir, store_dir, STAR_TABLES)
    summary.write_summary(store)
    return store.read(summary.RATING_SUMMARY)


def fact_rating_semi(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return one fact per valid review document, with no fan-out from duplicate dimension keys."""
    return facts.facts_without_fanout(Staging(spark, staging_dir))


def surrogate_key_checkins(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return all check-ins with deterministic surrogate keys, assigned by time and business."""
    checkins_df = activity.checkin_times(Staging(spark, staging_dir).checkin)
    return number_rows_in_order(checkins_df, ["date", "business_id"])


def attr_default_false(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Return every business's ambience, meal and parking flags, defaulting missing ones to false."""
    return businesses.flags_with_defaults(Staging(spark, staging_dir).business)


def flatten_business_attributes(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Flatten all business attributes into key-value rows, including those not in the model."""
    return businesses.attribute_rows(Staging(spark, staging_dir).business)


def strict_load_gate(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    max_bad_share: float = gate.DEFAULT_MAX_BAD_RATIO,
) -> DataFrame:
    """Load only the feeds within the bad-record threshold and return each feed's result."""
    return gate.load_accepted_feeds(
        Staging(spark, staging_dir), TableStore(spark, store_dir), max_bad_share
    )


def ods_full_load(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the 18 operational tables and the reject table, and return operational row counts."""
    store = TableStore(spark, store_dir)
    refresh.refresh_operational(Staging(spark, staging_dir), store)
    return row_counts(store.read_all(OPERATIONAL_TABLES))


def warehouse_full_build(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema from the stored operational tables and return its row counts.

    Missing operational tables are loaded from staging first.
    """
    store = TableStore(spark, store_dir)
    refresh.refresh_star(Staging(spark, staging_dir), store)
    return row_counts(store.read_all(STAR_TABLES))


def end_to_end_refresh(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Rebuild and validate both layers, then summarise each business's ratings per year.

    Pass the `run_id` of an interrupted refresh to resume it, reusing its completed tables.
    """
    store = TableStore(spark, store_dir)
    refresh.refresh_all(Staging(spark, staging_dir), store, run_id)
    validate_tables(store, ALL_TABLES)
    return yearly_business_summary(facts.stored_facts(store))


def refresh_feeds(
    spark: SparkSession, staging_dir: str, store_dir: str, changed: Sequence[str] = ()
) -> DataFrame:
    """Rebuild tables that are stale or downstream of the changed feeds, and report on all tables."""
    store = TableStore(spark, store_dir)
    current_tables = store.read_all(filter(store.is_current, ALL_TABLES))
    counts_before = dict(row_counts(current_tables).collect()) if current_tables else {}
    changed_feeds = list(map(feed_named, changed))
    rebuilt_tables = refresh.refresh_changed(
        Staging(spark, staging_dir), store, changed_feeds
    )
    return build_refresh_report(store, counts_before, rebuilt_tables)


def _load(
    spark: SparkSession, staging_dir: str, store_dir: str | None, table: Table
) -> DataFrame:
    return refresh.build_tables(spark, staging_dir, store_dir, [table]).read(table)


def _load_dimension(
    store: TableStore, table: Table, *operational: DataFrame
) -> DataFrame:
    """Write a dimension directly from staging, using only the operational columns it needs."""
    store.replace(table, LOAD_BY_TABLE[table].rows(*operational))
    return store.read(table)


def _load_with_readings(
    spark: SparkSession, staging_dir: str, store_dir: str | None, table: Table
) -> DataFrame:
    store = refresh.build_tables(spark, staging_dir, store_dir, [table])
    enriched_df = StoredLayer(store).with_readings(table)
    return enriched_df.select(*table.columns, "temperature_max", "precipitation")
