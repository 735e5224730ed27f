"""Quarantine review lines that produce no fact rows so they can be repaired and replayed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.model import Table
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import scratch_scope
from starcast.plans import climate
from starcast.plans.star import business_name_counts
from starcast.sources.staging import StagedFeed, Staging
from starcast.sources.store import TableStore

QUARANTINED_REVIEW = Table(
    model.QUALITY_NAMESPACE, "quarantined_review", "line string, reason string"
)

_REJECTION_REASON = """CASE WHEN is_broken THEN 'broken'
                  WHEN date IS NULL THEN 'bad_date'
                  WHEN has_weather IS NULL THEN 'no_weather'
                  WHEN review_id IS NULL THEN 'no_review_id'
                  WHEN name_count = 0 THEN 'unknown_business' END"""


def quarantine_reviews(staging: Staging, store: TableStore) -> DataFrame:
    """Overwrite the quarantine table with each rejected line and its first rejection reason."""
    with scratch_scope():
        store.replace(QUARANTINED_REVIEW, rejected_lines(staging))
    return store.read(QUARANTINED_REVIEW)


def rejected_lines(staging: Staging) -> DataFrame:
    """Return each staged review `line` that produces no fact row, with its rejection `reason`."""
    validated = with_rejection_reason(staging.review, staging)
    return validated.filter("reason IS NOT NULL").select("line", "reason")


def with_rejection_reason(
    review_feed: StagedFeed, staging: Staging, *fields: str
) -> DataFrame:
    """Return review lines with their IDs, date, `fields` and rejection `reason` (null if valid).

    Only small lookup tables are joined, so the review lines are not shuffled.
    """
    weather_days = climate.climate_days(staging).filter(climate.HAS_WEATHER)
    business_ids = staging.business.records("business_id").distinct()
    name_lookup, name_count = business_name_counts(
        review_feed.records("business_id"), business_ids
    )
    lines = review_feed.typed_lines("review_id", "business_id", "date", *fields)
    joined = lookup_join(
        lines.withColumn("date", F.expr("date(date)")),
        Lookup(weather_days.selectExpr("date", "true AS has_weather"), "date", "left"),
        name_lookup,
    )
    validated = joined.withColumn("name_count", name_count).withColumn(
        "reason", F.expr(_REJECTION_REASON)
    )
    return validated.drop("is_broken", "has_weather", "name_count")
