"""Business-level rating reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions import weighted
from starcast.functions.weather import DRY_CONDITION, WET_CONDITION, band
from starcast.olap.cube import summarize
from starcast.plans.facts import facts_with_business_names
from starcast.sources.store import TableStore


def business_report(store: TableStore, business_id: str) -> DataFrame:
    """Return a business's stored ratings with daily weather, one row per rating and business name.

    Each month's facts are clustered and sorted by business, so the filter can skip files and
    pages that contain only other businesses.
    """
    return facts_with_business_names(store, business_id).select(
        "business_name",
        "date",
        "cool",
        "funny",
        "star",
        "useful",
        "temperature_min",
        "temperature_max",
        "precipitation",
    )


def yearly_business_summary(facts: DataFrame) -> DataFrame:
    """Compute rating counts, average rating and rating date range by business and year."""
    measures = ["fact_count", "avg_star", "wet_count", "first_day", "last_day"]
    return summarize(facts, ["business_id", "year"], measures)


def rating_trend(facts: DataFrame, days: int = 30) -> DataFrame:
    """Compute each business's daily average rating and trailing average over `days` calendar days.

    The window includes the current day and runs over daily aggregates, so even the busiest
    business has at most one row per day in its window partition.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    daily_stats = facts.groupBy("business_id", "date").agg(
        F.max("precipitation").alias("precipitation"),
        *weighted.partial_star_aggregates(),
    )
    window = (
        Window.partitionBy("business_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - days, 0)
    )
    star_sum, star_count = (
        F.sum(name).over(window) for name in ("star_sum", "star_count")
    )
    return daily_stats.select(
        "business_id",
        "date",
        "fact_count",
        F.try_divide("star_sum", "star_count").alias("avg_star"),
        "precipitation",
        F.sum("fact_count").over(window).alias("trailing_count"),
        F.try_divide(star_sum, star_count).alias("trailing_avg_star"),
    )


def rain_effect(facts: DataFrame) -> DataFrame:
    """Compute wet-day and dry-day mean ratings per business, with the difference's standard error.

    Only businesses with ratings on both wet and dry days are included.
    """
    aggregates = (
        aggregate
        for group, condition in (("wet", WET_CONDITION), ("dry", DRY_CONDITION))
        for aggregate in (
            weighted.count(condition).alias(f"{group}_count"),
            weighted.total("double(star)", condition).alias(f"{group}_sum"),
            weighted.total("double(star) * star", condition).alias(f"{group}_squares"),
        )
    )

    def variance_of_mean(group: str) -> str:
        sum_sq_dev = f"greatest({group}_squares - {group}_sum * ({group}_sum / {group}_count), 0)"
        return f"try_divide({sum_sq_dev}, {group}_count - 1) / {group}_count"

    return (
        facts.filter("star IS NOT NULL")
        .groupBy("business_id")
        .agg(*aggregates)
        .filter("wet_count > 0 AND dry_count > 0")
        .selectExpr(
            "business_id",
            "wet_count",
            "dry_count",
            "wet_sum / wet_count AS wet_avg_star",
            "dry_sum / dry_count AS dry_avg_star",
            f"sqrt({variance_of_mean('wet')} + {variance_of_mean('dry')}) AS standard_error",
        )
    )


def top_rated_businesses(
    facts: DataFrame, names: DataFrame, top_n: int = 10, min_facts: int = 5
) -> DataFrame:
    """Return the `top_n` businesses by average rating for each precipitation band and year.

    Spark pushes the limit on `position` below the shuffle, so the final ranking for each band and
    year processes only each task's top rows. `names` has `business_id` and `business_name` columns.
    If a business has multiple names, the lexicographically smallest is used.
    """
    business_ratings = (
        facts.filter("star IS NOT NULL")
        .groupBy(band().alias("band"), F.year("date").alias("year"), "business_id")
        .agg(
            weighted.count().alias("fact_count"),
            weighted.mean("star").alias("avg_star"),
        )
        .filter(F.col("fact_count") >= min_facts)
    )
    rank_window = Window.partitionBy("band", "year").orderBy(
        F.desc("avg_star"), F.desc("fact_count"), "business_id"
    )
    top_rated = business_ratings.withColumn(
        "position", F.row_number().over(rank_window)
    ).filter(F.col("position") <= top_n)
    name_lookup = names.groupBy("business_id").agg(
        F.min("business_name").alias("business_name")
    )
    return top_rated.join(name_lookup, "business_id", "left").selectExpr(
        "band",
        "year",
        "position",
        "business_id",
        "business_name",
        "fact_count",
        "avg_star",
    )
