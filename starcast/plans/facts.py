"""Rating facts denormalized with date and weather: the base table for analyses.

Columns are `review_id`, `business_id`, `date`, `star`, the votes, the six weather dimension
columns, and `copies`, the number of identical facts a row represents. Aggregate with
`starcast.functions.weighted`. The stored star schema and staging both yield the same facts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast import model
from starcast.functions.text import digest
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize
from starcast.operators.sizing import materialize_if_large
from starcast.plans import climate, star
from starcast.sources.feeds import VOTES
from starcast.sources.staging import StagedFeed, Staging
from starcast.sources.store import TableStore


def rating_facts(staging: Staging, store_dir: str | None, *votes: str) -> DataFrame:
    """Read facts from the star schema in `store_dir` if given, or derive them from staging."""
    if store_dir:
        return stored_facts(TableStore(staging.spark, store_dir))
    return staged_facts(staging, *votes)


def stored_facts(store: TableStore) -> DataFrame:
    """Read facts from the stored star schema, including their surrogate and foreign keys.

    Filters on `year`, `month` or `date` prune the scan to the matching monthly partitions.
    """
    dates = star.with_month(store.read(model.DIM_DATE)).withColumnRenamed(
        "id", "date_id"
    )
    condition_id = "atmospheric_condition_id"
    conditions = store.read(model.DIM_ATMOSPHERIC_CONDITION).withColumnRenamed(
        "id", condition_id
    )
    facts = lookup_join(
        store.read(model.FACT_RATING, with_folders=True),
        Lookup(dates, ["date_id", *model.FACT_RATING.folders]),
        Lookup(conditions.drop("date"), condition_id),
        stored=True,
    )
    return facts.withColumn("copies", F.expr("1L"))


def facts_with_business_names(
    store: TableStore, business_id: str | None = None
) -> DataFrame:
    """Return stored facts once per matching `business_name`, optionally for a single business."""
    facts = stored_facts(store)
    names = store.read(model.DIM_BUSINESS)
    if business_id is not None:
        predicate = F.col("business_id") == business_id
        facts = facts.filter(predicate)
        names = materialize_if_large(names.filter(predicate))
    return lookup_join(facts, Lookup(names, "business_id"), stored=True)


def staged_facts(staging: Staging, *votes: str) -> DataFrame:
    """Derive the facts a refresh would store, with only `votes`, without building the star schema.

    The review feed is parsed once into a narrow scratch table. Duplicate climate dates, business
    names and review texts fan out a review's stored facts. Here they multiply `copies` instead,
    so the cost does not grow with the number of duplicates.
    """
    ratings = join_weather_conditions(
        project_reviews(staging.review, "star", *votes), staging
    )
    return weighted_facts(materialize(ratings, "ratings"), staging)


def project_reviews(review: StagedFeed, *measures: str) -> DataFrame:
    """Project each line to `is_broken`, the ids, calendar `date`, measures and hashed `text`."""
    parsed = review.typed_lines("review_id", "business_id", "date", "text", *measures)
    derived_columns = {"date": F.expr("date(date)"), "text": digest(F.col("text"))}
    return parsed.drop("line").withColumns(derived_columns)


def join_weather_conditions(reviews: DataFrame, staging: Staging) -> DataFrame:
    """Join projected reviews with a non-null id to each weather dimension row for their date.

    `copies` is the number of temperature and precipitation row pairs for that date.
    """
    joined = climate.join_on_day(
        reviews.filter("review_id IS NOT NULL"),
        _distinct_readings(staging.temperature).withColumnsRenamed(
            star.TEMPERATURE_COLUMNS
        ),
        _distinct_readings(staging.precipitation),
    )
    weighted = joined.withColumn(
        "copies", F.expr("temperature_rows * precipitation_rows")
    )
    return weighted.drop("is_broken", "temperature_rows", "precipitation_rows")


def weighted_facts(ratings: DataFrame, staging: Staging) -> DataFrame:
    """Build weighted facts from the materialized output of `join_weather_conditions`."""
    matched = match_staged_dimensions(ratings, staging).filter("name_count > 0")
    weighted = matched.withColumn("copies", F.expr("copies * name_count * text_count"))
    return weighted.drop("name_count", "text_count")


def match_staged_dimensions(ratings: DataFrame, staging: Staging) -> DataFrame:
    """Apply `star.match_dimensions` to all materialized reviews with an id and weather data."""
    businesses = star.dim_business(staging.business.records("business_id", "name"))
    return star.match_dimensions(
        ratings.drop("text"), businesses, star.dim_review(ratings)
    )


def facts_without_fanout(staging: Staging) -> DataFrame:
    """Return one fact per review document with matching dimension rows, however many match."""
    reviews = staging.review.records("review_id", "business_id", "date", "star", *VOTES)
    ratings = climate.filter_days_with_weather(
        reviews.filter("review_id IS NOT NULL"), staging
    )
    business_lookup = Lookup(distinct_business_ids(staging), "business_id", "left_semi")
    return lookup_join(ratings, business_lookup).selectExpr(
        "review_id",
        "business_id",
        "date(date) AS date",
        "cool",
        "funny",
        "star",
        "useful",
    )


def distinct_business_ids(staging: Staging) -> DataFrame:
    """Return the distinct `business_id` values in the business feed."""
    return materialize_if_large(staging.business.records("business_id").distinct())


def _distinct_readings(feed: StagedFeed) -> DataFrame:
    """Deduplicate a climate feed's readings and add the original row count for each date."""
    readings = climate.readings(feed).filter("date IS NOT NULL")
    daily_row_count = F.sum(F.count("*")).over(Window.partitionBy("date"))
    grouped = readings.repartition("date").groupBy(*readings.columns)
    return grouped.agg(daily_row_count.alias(f"{feed.feed.name}_rows"))
