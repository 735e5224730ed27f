"""Handle late-arriving weather data by keeping reviews pending until they can be backfilled.

Each step appends to the review table and writes a full snapshot of the pending reviews. Both writes
commit atomically when the step is recorded, so a review is always in exactly one of the two tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.incremental import NAMESPACE
from starcast.incremental.ledger import Ledger
from starcast.model import Table
from starcast.operators.concurrency import spark_jobs
from starcast.operators.reshape import union_all
from starcast.plans import climate
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore

_REVIEW_SCHEMA = """review_id string, business_id string, user_id string, date timestamp_ntz,
                     star bigint, cool bigint, funny bigint, useful bigint, text string"""

WAITING_REVIEW = Table(
    NAMESPACE, "waiting_review", f"{_REVIEW_SCHEMA}, step int", partition_by="step"
)
WEATHER_REVIEW = Table(
    NAMESPACE,
    "review",
    f"""{_REVIEW_SCHEMA}, temperature_min bigint, temperature_max bigint, precipitation bigint,
        status string, step int""",
    partition_by="step",
)
_REVIEW_FIELDS = [column for column in WAITING_REVIEW.columns if column != "step"]
_LEDGER_NAME = "review_steps"


def load_reviews(staging: Staging, store: TableStore, delivery: int) -> bool:
    """Load staged reviews that have weather data, and keep the other dated reviews pending.

    Returns False without writing if the delivery is already loaded.
    """
    ledger = Ledger(store, _LEDGER_NAME)
    if any(ledger.details(step).get("delivery") == delivery for step in ledger.steps):
        return False
    incoming_df = staging.review.records(*_REVIEW_FIELDS).filter("date IS NOT NULL")
    pending_df = _read_waiting_reviews(ledger).unionByName(
        _filter_missing_weather(incoming_df, staging)
    )
    _commit(
        store,
        ledger,
        _enrich_with_weather(incoming_df, staging, "loaded"),
        pending_df,
        delivery=delivery,
    )
    return True


def backfill(staging: Staging, store: TableStore) -> bool:
    """Load pending reviews whose weather data is now staged. Returns whether any were loaded."""
    ledger = Ledger(store, _LEDGER_NAME)
    pending_df = _read_waiting_reviews(ledger)
    backfilled_df = _enrich_with_weather(pending_df, staging, "backfilled")
    if backfilled_df.isEmpty():
        return False
    _commit(store, ledger, backfilled_df, _filter_missing_weather(pending_df, staging))
    return True


def read_review_statuses(store: TableStore) -> DataFrame:
    """Read all stored reviews with their `status`: 'loaded', 'backfilled' or 'waiting'."""
    ledger = Ledger(store, _LEDGER_NAME)
    pending_df = _read_waiting_reviews(ledger).withColumn("status", F.lit("waiting"))
    return union_all([ledger.read(WEATHER_REVIEW), pending_df]).selectExpr(
        "review_id",
        "business_id",
        "date",
        "star",
        "temperature_max",
        "precipitation",
        "status",
    )


def _read_waiting_reviews(ledger: Ledger) -> DataFrame:
    return ledger.read(WAITING_REVIEW, since=ledger.last_step).drop("step")


def _enrich_with_weather(
    reviews_df: DataFrame, staging: Staging, status: str
) -> DataFrame:
    return climate.with_weather(reviews_df, staging).withColumn("status", F.lit(status))


def _filter_missing_weather(reviews_df: DataFrame, staging: Staging) -> DataFrame:
    weather_df = climate.climate_days(staging).filter(climate.HAS_WEATHER)
    return climate.join_on_day(reviews_df, weather_df.select("date"), how="left_anti")


def _commit(
    store: TableStore,
    ledger: Ledger,
    enriched_df: DataFrame,
    pending_df: DataFrame,
    **metadata,
) -> None:
    step = ledger.last_step + 1
    with spark_jobs(store.spark, 2) as submit:
        enriched_future = submit(
            store.replace_partition, WEATHER_REVIEW, step, enriched_df
        )
        pending_future = submit(
            store.replace_partition, WAITING_REVIEW, step, pending_df
        )
    ledger.record(
        step,
        added_count=enriched_future.result(),
        waiting_count=pending_future.result(),
        **metadata,
    )
