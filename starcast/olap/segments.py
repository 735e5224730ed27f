"""Ratings by business segment: location, category, and attributes.

Each analysis pre-aggregates the facts per business before joining, so high-volume businesses do
not skew the join.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import weighted
from starcast.functions.weather import DRY_CONDITION, WET_CONDITION, band
from starcast.olap.cube import label_rollup_levels

PANDEMIC_START = date(2020, 3, 1)


def ratings_by_place(facts: DataFrame, addresses: DataFrame) -> DataFrame:
    """Roll up wet-day and dry-day ratings by state and city, including a grand total.

    A business with multiple addresses is assigned to the one that sorts first.
    """
    place_sql = (
        "struct(coalesce(state, 'unknown') AS state, coalesce(city, 'unknown') AS city)"
    )
    places = addresses.groupBy("business_id").agg(F.expr(f"min({place_sql}) AS place"))
    rollup_df = (
        _wet_and_dry_totals(facts)
        .join(places.select("business_id", "place.*"), "business_id", "left")
        .fillna("unknown", ["state", "city"])
        .rollup("state", "city")
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("fact_count").alias("fact_count"),
            *_wet_and_dry_means(),
        )
    )
    return label_rollup_levels(rollup_df, ["state", "city"]).selectExpr(
        "level", "state", "city", "fact_count", "wet_avg_star", "dry_avg_star"
    )


def ratings_by_category(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute wet-day and dry-day ratings by category; `categories` has `business_id`, `name`."""
    memberships = categories.filter("name != ''").selectExpr(
        "business_id", "name AS category"
    )
    return _ratings_by_segment(facts, memberships)


def ratings_by_attribute(facts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute wet-day and dry-day ratings by `attribute`, `flag_key` and non-null `value`.

    Variants in the feed such as `u'free'`, `'free'` and `Free` are normalized to `free`.
    """
    normalized = F.lower(F.regexp_replace("value", r"(?s)\Au?'(.*)'\z", "$1"))
    return _ratings_by_segment(
        facts, attributes.dropna(subset="value").withColumn("value", normalized)
    )


def ratings_by_outdoor_seating(facts: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute ratings by precipitation band and `outdoor_seating` status."""
    return _ratings_by_flag_status(
        facts, _flag_status_by_business(attributes, "outdoor_seating", "seating")
    )


def ratings_by_delivery(
    facts: DataFrame, offers: DataFrame, pandemic_start: date = PANDEMIC_START
) -> DataFrame:
    """Compute ratings by band and `delivery_or_take_out`, before and during the pandemic."""
    period = F.when(F.col("date") < pandemic_start, "before").otherwise("during")
    statuses = _flag_status_by_business(offers, "delivery_or_take_out", "delivery")
    return _ratings_by_flag_status(
        facts.withColumn("period", period), statuses, "period"
    )


def _ratings_by_segment(facts: DataFrame, memberships: DataFrame) -> DataFrame:
    """Aggregate by the segment columns of `memberships`, counting a business once per segment."""
    return (
        _wet_and_dry_totals(facts)
        .join(memberships.distinct(), "business_id")
        .groupBy(*memberships.drop("business_id").columns)
        .agg(
            F.count("*").alias("business_count"),
            F.sum("fact_count").alias("fact_count"),
            F.sum("wet_fact_count").alias("wet_count"),
            F.sum("dry_fact_count").alias("dry_count"),
            *_wet_and_dry_means(),
        )
    )


def _wet_and_dry_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy("business_id").agg(
        weighted.count().alias("fact_count"),
        *weighted.partial_star_aggregates("wet_", WET_CONDITION),
        *weighted.partial_star_aggregates("dry_", DRY_CONDITION),
    )


def _wet_and_dry_means() -> list[Column]:
    prefixes = ("wet_", "dry_")
    return [
        weighted.mean_star_from_partials(prefix).alias(f"{prefix}avg_star")
        for prefix in prefixes
    ]


def _flag_status_by_business(
    df: DataFrame, flag_col: str, status_col: str
) -> DataFrame:
    """Label each business 'yes' if any of its flag values is true, else 'no' if any is false."""
    status = F.expr(
        f"CASE max({flag_col}) WHEN true THEN 'yes' WHEN false THEN 'no' END"
    )
    return df.groupBy("business_id").agg(status.alias(status_col))


def _ratings_by_flag_status(
    facts: DataFrame, statuses: DataFrame, *dimensions: str
) -> DataFrame:
    _, status_col = statuses.columns
    return (
        facts.groupBy("business_id", *dimensions, band().alias("band"))
        .agg(*weighted.partial_star_aggregates())
        .join(statuses, "business_id", "left")
        .fillna({status_col: "unknown"})
        .groupBy(status_col, *dimensions, "band")
        .agg(
            F.count("*").alias("business_count"),
            F.sum("fact_count").alias("fact_count"),
            weighted.mean_star_from_partials().alias("avg_star"),
        )
    )
