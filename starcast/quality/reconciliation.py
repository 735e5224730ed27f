"""Reconciliation checks for rows dropped or duplicated between staging and the fact table.

Most read only from staging, so they can run before a refresh or be used to debug one afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.functions import weighted
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import literal_rows, union_all
from starcast.operators.scratch import materialize
from starcast.plans import activity, climate, facts
from starcast.plans.climate import HAS_WEATHER
from starcast.plans.loads import get_table
from starcast.sources import feeds
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore

_ROW_COUNT = "count(*) AS row_count"
_PLAIN_FEEDS = (feeds.BUSINESS, feeds.USER, feeds.TIP, feeds.COVID)
_STAGES = {
    **{feed.name: ("lines", "documents", "operational") for feed in _PLAIN_FEEDS},
    "checkin": ("lines", "documents", "pieces", "dated", "with_weather", "operational"),
    "review": ("lines", "documents", "dated", "with_weather", "operational", "facts"),
}


def flow_counts(staging: Staging) -> DataFrame:
    """Return the `row_count` for each feed (`flow`) at each pipeline `stage`.

    Each row is mapped to its contribution to each stage, so one aggregation covers all flows.
    """
    weather_days = climate.climate_days(staging).filter(HAS_WEATHER)
    fanout = weather_days.selectExpr(
        "date", "temperature_rows * precipitation_rows AS copies"
    )
    reviews = materialize(facts.project_reviews(staging.review), "reviews")
    checkin_dates = activity.explode_checkin_dates(staging.checkin)
    rating_facts = facts.weighted_facts(
        facts.join_weather_conditions(reviews, staging), staging
    )

    def select_counts(flow: str, df: DataFrame, **stage_exprs: str) -> DataFrame:
        count_exprs = (
            f"bigint({expr}) AS {stage}" for stage, expr in stage_exprs.items()
        )
        return df.selectExpr(f"'{flow}' AS flow", *count_exprs)

    def select_weather_counts(
        flow: str, df: DataFrame, **stage_exprs: str
    ) -> DataFrame:
        return select_counts(
            flow,
            climate.join_on_day(df, fanout, how="left"),
            dated="date IS NOT NULL",
            with_weather="copies IS NOT NULL",
            operational="copies",
            **stage_exprs,
        )

    parse_stages = {"lines": "1", "documents": "NOT is_broken"}
    counts = union_all(
        [
            *(
                select_counts(
                    feed.name,
                    staging[feed].lines(),
                    **parse_stages,
                    operational="NOT is_broken",
                )
                for feed in _PLAIN_FEEDS
            ),
            select_counts("checkin", staging.checkin.lines(), **parse_stages),
            select_weather_counts("checkin", checkin_dates, pieces="1"),
            select_weather_counts("review", reviews, **parse_stages),
            select_counts("review", rating_facts, facts="copies"),
        ]
    )
    # Seed with zeros so empty feeds are reported; stages that do not apply to a flow stay null.
    zero_rows = [
        {"flow": flow, **dict.fromkeys(stages, 0)} for flow, stages in _STAGES.items()
    ]
    stages = counts.drop("flow").columns
    return (
        counts.union(
            literal_rows(staging.spark, zero_rows, counts.schema.simpleString())
        )
        .groupBy("flow")
        .agg(*(F.sum(stage).alias(stage) for stage in stages))
        .unpivot("flow", stages, "stage", "row_count")
        .filter("row_count IS NOT NULL")
    )


def with_stored_counts(counts: DataFrame, store: TableStore) -> DataFrame:
    """Replace the operational and fact counts from `flow_counts` with stored table row counts."""
    tables = {(flow, "operational"): get_table(flow) for flow in _STAGES}
    tables["review", "facts"] = model.FACT_RATING
    stored_counts = (
        store.read(table).selectExpr(
            f"'{flow}' AS flow", f"'{stage}' AS stage", _ROW_COUNT
        )
        for (flow, stage), table in tables.items()
    )
    return union_all(
        [counts.filter("stage NOT IN ('operational', 'facts')"), *stored_counts]
    )


def weather_gaps(staging: Staging) -> DataFrame:
    """Find dates where joining the climate feeds drops or fans out reviews and check-ins."""
    events = union_all(
        [
            staging.review.records("date").withColumn("is_review", F.lit(True)),
            activity.checkin_times(staging.checkin).selectExpr(
                "date", "false AS is_review"
            ),
        ]
    )
    return (
        events.groupBy(F.expr("date(date) AS date"))
        .agg(
            F.expr("count_if(is_review) AS review_count"),
            F.expr("count_if(NOT is_review) AS checkin_count"),
        )
        .join(climate.climate_days(staging), "date", "left")
        .fillna(0, ["temperature_rows", "precipitation_rows"])
        .filter("date IS NOT NULL AND temperature_rows * precipitation_rows != 1")
        .selectExpr(
            "date",
            "temperature_rows",
            "precipitation_rows",
            "review_count",
            "checkin_count",
            f"if({HAS_WEATHER}, 'multiplied', 'dropped') AS effect",
        )
    )


def fact_fanout(staging: Staging) -> DataFrame:
    """Find reviews that fan out into multiple fact rows, with diagnostic counts and flags."""
    reviews = facts.project_reviews(staging.review).filter("review_id IS NOT NULL")
    temperature, precipitation = (
        climate.readings(staging[feed])
        .groupBy("date")
        .agg(
            F.expr(f"count(*) AS {feed.name}_rows"),
            F.expr(f"count(DISTINCT struct(*)) AS {feed.name}_variants"),
        )
        for feed in (feeds.TEMPERATURE, feeds.PRECIPITATION)
    )
    ratings = materialize(
        climate.join_on_day(reviews, temperature, precipitation), "ratings"
    )
    matched_ratings = facts.match_staged_dimensions(ratings, staging)
    climate_fanout = "temperature_rows * precipitation_rows"
    dimension_fanout = (
        "temperature_variants * precipitation_variants * name_count * text_count"
    )
    return (
        matched_ratings.groupBy("review_id")
        .agg(
            F.expr(f"sum({climate_fanout} * {dimension_fanout}) AS fact_count"),
            F.expr("count(*) AS document_count"),
            F.expr("max(text_count) AS text_count"),
            F.expr(f"bool_or({climate_fanout} > 1) AS repeated_day"),
            F.expr("bool_or(name_count > 1) AS renamed_business"),
        )
        .filter("fact_count > 1")
    )


def business_totals(staging: Staging) -> DataFrame:
    """Reconcile each business document's reported review count and rating with the review feed."""
    actual = (
        staging.review.records("business_id", "review_id", "star")
        .groupBy("business_id")
        .agg(
            F.count_distinct("review_id").alias("found_count"),
            F.avg("star").alias("found_star"),
        )
    )
    reported = staging.business.records("business_id", "review_count", "star")
    return (
        lookup_join(
            reported.filter("business_id IS NOT NULL"),
            Lookup(actual, "business_id", "left"),
        )
        .fillna({"found_count": 0})
        .selectExpr(
            "business_id",
            "review_count AS stated_count",
            "star AS stated_star",
            "found_count",
            "found_star",
            "review_count <=> found_count AS count_matches",
        )
    )


def daily_drift(stored_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return stored and staged fact counts per `date`, with `in_step` true if the facts match.

    Both the row count and a checksum (the sum of row hashes) must match, so changed ratings or
    readings are also detected. Only daily aggregates are joined or shuffled.
    """
    hash_columns = sorted(set(staged_df.columns) - {"copies"})
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*hash_columns, *map(F.isnull, hash_columns))
    checksum = F.sum(row_hash.cast("decimal(19)") * F.col("copies"))

    def aggregate_by_date(prefix: str, df: DataFrame) -> DataFrame:
        return df.groupBy("date").agg(
            weighted.count().alias(f"{prefix}_count"),
            checksum.alias(f"{prefix}_checksum"),
        )

    return (
        aggregate_by_date("stored", stored_df)
        .join(aggregate_by_date("staged", staged_df), "date", "full")
        .fillna(0, ["stored_count", "staged_count"])
        .selectExpr(
            "date",
            "stored_count",
            "staged_count",
            "stored_count = staged_count AND stored_checksum <=> staged_checksum AS in_step",
        )
    )
