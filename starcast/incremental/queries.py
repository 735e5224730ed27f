"""Entry points for the incremental jobs.

Each job takes a Spark session, a staging directory containing the new delivery, and the store
containing previous deliveries. It returns the updated table.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.incremental import facts, history, late_weather, replay, versions
from starcast.sources.feeds import BUSINESS_VERSION
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore


def append_facts(
    spark: SparkSession, staging_dir: str, store_dir: str, delivery: int
) -> DataFrame:
    """Idempotently append a numbered review delivery to the fact table, preserving existing ids."""
    store = TableStore(spark, store_dir)
    facts.load_delivery(Staging(spark, staging_dir), store, delivery)
    return facts.read_committed_facts(store)


def merge_reviews(spark: SparkSession, staging_dir: str, store_dir: str) -> DataFrame:
    """Upsert a delivery of new, edited and re-sent reviews into the table of current versions."""
    store = TableStore(spark, store_dir)
    versions.merge_delivery(Staging(spark, staging_dir).review, store)
    return versions.read_current_reviews(store)


def load_or_hold_reviews(
    spark: SparkSession, staging_dir: str, store_dir: str, delivery: int
) -> DataFrame:
    """Load a numbered review delivery, deferring reviews whose weather data has not arrived."""
    store = TableStore(spark, store_dir)
    late_weather.load_reviews(Staging(spark, staging_dir), store, delivery)
    return late_weather.read_review_statuses(store)


def release_held_reviews(
    spark: SparkSession, staging_dir: str, store_dir: str
) -> DataFrame:
    """Backfill pending reviews whose weather data is now in staging."""
    store = TableStore(spark, store_dir)
    late_weather.backfill(Staging(spark, staging_dir), store)
    return late_weather.read_review_statuses(store)


def load_or_quarantine_reviews(
    spark: SparkSession, staging_dir: str, store_dir: str, delivery: int
) -> DataFrame:
    """Append a numbered delivery to the fact table and quarantine the rejected lines."""
    store = TableStore(spark, store_dir)
    replay.load_or_quarantine(Staging(spark, staging_dir), store, delivery)
    return replay.read_replay_outcomes(store)


def replay_quarantined_reviews(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load quarantined lines fixed by staged repairs, keeping the rest with a rejection reason.

    If no delivery has been committed yet, the staged reviews are first loaded as delivery 1.
    """
    staging = Staging(spark, staging_dir)
    store = TableStore(spark, store_dir)
    if not facts.open_fact_ledger(store).steps:
        replay.load_or_quarantine(staging, store, delivery=1)
    replay.replay(staging, store)
    return replay.read_replay_outcomes(store)


def merge_business_history(
    spark: SparkSession, staging_dir: str, store_dir: str
) -> DataFrame:
    """Merge staged, dated business documents into the SCD Type 2 name and address history."""
    store = TableStore(spark, store_dir)
    history.merge_delivery(Staging(spark, staging_dir)[BUSINESS_VERSION], store)
    return store.read(history.BUSINESS_HISTORY)


def fact_rating_as_of(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build one fact per rating, with the business name and location as of the review date.

    If the store has no business history, it is first built from staging.
    """
    staging = Staging(spark, staging_dir)
    store = TableStore(spark, store_dir)
    if not store.is_finished(history.BUSINESS_HISTORY):
        history.merge_delivery(staging[BUSINESS_VERSION], store)
    history.write_facts_as_of(staging, store)
    return history.read_facts_as_of(store)
