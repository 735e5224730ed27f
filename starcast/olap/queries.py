"""Entry points for reports and analyses. Each takes a SparkSession and the staging directory.

Queries that accept `store_dir` read the star schema and operational tables stored there, or compute
the same rows from staging if it is omitted. The others require data available only in staging,
such as check-ins on days with no weather data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import model
from starcast.functions.weather import HEAVY_PRECIPITATION_MM
from starcast.olap import authors, estimates, marts, reports, segments, weather_effects
from starcast.olap.cube import label_rollup_levels, needs_ids, needs_names, summarize
from starcast.plans import activity, businesses, climate
from starcast.plans.facts import facts_with_business_names, rating_facts, stored_facts
from starcast.plans.loads import ALL_TABLES, STAR_TABLES
from starcast.plans.operational import operational_layer
from starcast.plans.refresh import get_or_build_store
from starcast.plans.summary import facts_without_ids, read_summary_or_facts
from starcast.sources import catalog, feeds
from starcast.sources.feeds import VOTES
from starcast.sources.staging import Staging

FEATURED_BUSINESS = "Hx7qLm2VcR9tBn4KdW0sZg"


def report_business(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    business_id: str = FEATURED_BUSINESS,
) -> DataFrame:
    """Return all ratings for one business with daily weather, read from the star schema."""
    store = get_or_build_store(spark, staging_dir, store_dir, STAR_TABLES)
    return reports.business_report(store, business_id)


def olap_adhoc_query(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    by: Sequence[str] = ("year", "quarter", "band"),
    measures: Sequence[str] = ("fact_count", "avg_star", "low_count", "useful_sum"),
    where: str | None = None,
    subtotals: str | None = "rollup",
) -> DataFrame:
    """Run an ad hoc aggregation, drill-down, slice or dice on the star schema.

    See `starcast.olap.cube` for the dimensions, measures and arguments. An empty `subtotals` value
    disables subtotals. A query that groups or filters by `business_name` counts each fact
    once for every name its business has.
    """
    store = get_or_build_store(spark, staging_dir, store_dir, STAR_TABLES)
    if needs_names(by, where):
        facts = facts_with_business_names(store)
    else:
        facts = (
            stored_facts(store)
            if needs_ids(by, measures, where)
            else read_summary_or_facts(store)
        )
    return summarize(facts, by, measures, where, subtotals)


def adhoc_by_business_name(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    by: Sequence[str] = ("business_name", "band"),
    where: str | None = None,
) -> DataFrame:
    """Aggregate ratings by business name and precipitation band, combining a chain's locations."""
    measures = ("fact_count", "avg_star", "useful_sum")
    return olap_adhoc_query(
        spark, staging_dir, store_dir, by, measures, where, subtotals=None
    )


def sql_named_schemas(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    statement: str = authors.COHORT_RATINGS_STATEMENT,
) -> DataFrame:
    """Run SQL on the stored tables, using qualified names like `ods.review` or `warehouse.dim_date`.

    The default statement aggregates yearly ratings by reviewer signup year. The tables are
    registered in the session catalog and remain available to later statements.
    """
    store = get_or_build_store(spark, staging_dir, store_dir, ALL_TABLES)
    return catalog.run_sql(store, ALL_TABLES, statement)


def business_mart(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the business mart: services, ratings and visits per business."""
    store = get_or_build_store(spark, staging_dir, store_dir, marts.BUSINESS_SOURCES)
    return marts.write_business_mart(store)


def reviewer_mart(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write and return the reviewer mart: membership, activity and friend ratings per user."""
    store = get_or_build_store(spark, staging_dir, store_dir, marts.REVIEWER_SOURCES)
    return marts.write_reviewer_mart(store)


def olap_rating_by_weather(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate ratings and votes by precipitation band and five-degree band of the daily high."""
    facts = facts_without_ids(Staging(spark, staging_dir), store_dir, *VOTES)
    measures = ["fact_count", "avg_star", "useful_sum", "funny_sum", "cool_sum"]
    return summarize(facts, ["band", "temperature_band"], measures)


def olap_drilldown_date(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll up ratings and weather by year, month and day, with a grand total."""
    facts = facts_without_ids(Staging(spark, staging_dir), store_dir)
    hierarchy = ["year", "month", "day"]
    measures = ["fact_count", "wet_count", "avg_star", "avg_temperature_max"]
    return label_rollup_levels(
        summarize(facts, hierarchy, measures, subtotals="rollup"), hierarchy
    )


def olap_cube(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate facts by precipitation band, year and star rating, with all subtotals."""
    facts = rating_facts(Staging(spark, staging_dir), store_dir, "useful")
    measures = ["fact_count", "business_count", "useful_sum"]
    return summarize(facts, ["band", "year", "star"], measures, subtotals="cube")


def olap_slice(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    min_precipitation: int = HEAVY_PRECIPITATION_MM,
) -> DataFrame:
    """Aggregate ratings by business and year for days with heavy precipitation."""
    return summarize(
        rating_facts(Staging(spark, staging_dir), store_dir),
        ["business_id", "year"],
        ["fact_count", "low_count", "avg_star", "avg_precipitation"],
        where=F.col("precipitation") >= min_precipitation,
    )


def olap_dice(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    years: tuple[int, int] = (2016, 2020),
    months: tuple[int, int] = (6, 8),
    min_temperature: int = 25,
    max_precipitation: int = 0,
) -> DataFrame:
    """Return the star rating distribution on warm, dry summer days. All bounds are inclusive."""
    return summarize(
        rating_facts(Staging(spark, staging_dir), store_dir, "useful"),
        ["year", "month", "star"],
        ["fact_count", "business_count", "useful_sum"],
        where=F.col("year").between(*years)
        & F.col("month").between(*months)
        & (F.col("temperature_max") >= min_temperature)
        & (F.col("precipitation") <= max_precipitation),
    )


def olap_stars_by_temperature_anomaly(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cross-tabulate star ratings against colder, normal and warmer days per calendar month."""
    facts = facts_without_ids(Staging(spark, staging_dir), store_dir)
    measures = ["star_1", "star_2", "star_3", "star_4", "star_5", "star_other"]
    return summarize(facts, ["month", "anomaly"], measures)


def olap_weather_correlation(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute yearly correlations of star ratings with temperature and precipitation."""
    facts = facts_without_ids(Staging(spark, staging_dir), store_dir)
    return weather_effects.yearly_correlations(facts)


def olap_wet_spell_rating(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Measure how ratings change over consecutive wet days."""
    staging = Staging(spark, staging_dir)
    layer = operational_layer(spark, staging_dir, store_dir)
    temperature = layer.rows(model.TEMPERATURE, "date", "max")
    precipitation = layer.rows(model.PRECIPITATION, "date", "precipitation")
    daily_weather = climate.daily_weather(temperature, precipitation).filter(
        climate.HAS_WEATHER
    )
    return weather_effects.wet_spell_ratings(
        facts_without_ids(staging, store_dir), daily_weather
    )


def olap_weather_lag(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    max_lag: int = 7,
) -> DataFrame:
    """Aggregate ratings by lagged precipitation, since a visit may precede its review by days."""
    staging = Staging(spark, staging_dir)
    layer = operational_layer(spark, staging_dir, store_dir)
    readings = climate.daily_precipitation(
        layer.rows(model.PRECIPITATION, "date", "precipitation")
    )
    return weather_effects.lagged_ratings(
        facts_without_ids(staging, store_dir), readings, max_lag
    )


def olap_rating_trend(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None, days: int = 30
) -> DataFrame:
    """Return each business's daily and trailing average ratings, with daily precipitation."""
    return reports.rating_trend(
        rating_facts(Staging(spark, staging_dir), store_dir), days
    )


def olap_business_rain_effect(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare wet-day and dry-day ratings per business, with the difference's standard error."""
    return reports.rain_effect(rating_facts(Staging(spark, staging_dir), store_dir))


def olap_top_businesses_by_weather(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    places: int = 10,
    min_facts: int = 5,
) -> DataFrame:
    """Return the top-rated businesses for each precipitation band and year."""
    staging = Staging(spark, staging_dir)
    layer = operational_layer(spark, staging_dir, store_dir)
    names = layer.rows(model.BUSINESS, "business_id", "name").toDF(
        "business_id", "business_name"
    )
    return reports.top_rated_businesses(
        rating_facts(staging, store_dir), names, places, min_facts
    )


def olap_drilldown_place(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll up wet-day and dry-day ratings by state and city, with a grand total."""
    staging = Staging(spark, staging_dir)
    layer = operational_layer(spark, staging_dir, store_dir)
    addresses = layer.rows(model.ADDRESS, "business_id", "state", "city")
    return segments.ratings_by_place(rating_facts(staging, store_dir), addresses)


def olap_category_weather(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate wet-day and dry-day ratings by business category."""
    staging = Staging(spark, staging_dir)
    layer = operational_layer(spark, staging_dir, store_dir)
    return segments.ratings_by_category(
        rating_facts(staging, store_dir), layer.categories()
    )


def olap_attribute_weather(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Aggregate wet-day and dry-day ratings for each value of every business attribute and flag.

    Attributes are always read from staging because the stored tables hold only the declared ones.
    """
    staging = Staging(spark, staging_dir)
    attributes = businesses.attribute_rows(staging.business)
    return segments.ratings_by_attribute(rating_facts(staging, store_dir), attributes)


def olap_outdoor_seating_weather(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare the effect of rain on ratings for businesses with and without outdoor seating."""
    staging = Staging(spark, staging_dir)
    layer = operational_layer(spark, staging_dir, store_dir)
    attributes = layer.rows(model.OTHER_ATTRIBUTE, "business_id", "outdoor_seating")
    return segments.ratings_by_outdoor_seating(
        rating_facts(staging, store_dir), attributes
    )


def olap_covid_offer_rating(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    pandemic_start: date = segments.PANDEMIC_START,
) -> DataFrame:
    """Compare ratings before and during the pandemic for businesses with and without delivery."""
    staging = Staging(spark, staging_dir)
    layer = operational_layer(spark, staging_dir, store_dir)
    services = layer.rows(model.COVID, "business_id", "delivery_or_take_out")
    return segments.ratings_by_delivery(
        rating_facts(staging, store_dir), services, pandemic_start
    )


def olap_elite_weather(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare ratings from elite and non-elite users in each precipitation band."""
    layer = operational_layer(spark, staging_dir, store_dir)
    elite_years = layer.rows(model.USER_ELITE, "user_id", "elite")
    return authors.elite_ratings(layer.reviews("user_id", "star"), elite_years)


def olap_user_weather_shift(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compare ratings in each precipitation band with the same users' baseline ratings."""
    reviews = operational_layer(spark, staging_dir, store_dir).reviews(
        "user_id", "star"
    )
    return authors.rating_shift_from_baseline(reviews)


def olap_weather_mentions(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    words: Sequence[str] = authors.RAIN_WORDS,
) -> DataFrame:
    """Aggregate review counts and ratings by precipitation band and whether rain is mentioned."""
    reviews = operational_layer(spark, staging_dir, store_dir).reviews("text", "star")
    return authors.ratings_by_mention(reviews, words)


def approx_reviewers_by_weather(
    spark: SparkSession, staging_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users and businesses by year and precipitation band."""
    reviews = operational_layer(spark, staging_dir, store_dir).reviews(
        "user_id", "business_id"
    )
    return estimates.approx_distinct_users_and_businesses(reviews)


def approx_review_length_quantiles(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    percents: Sequence[int] = estimates.PERCENTS,
) -> DataFrame:
    """Compute review length percentiles for each precipitation band."""
    reviews = operational_layer(spark, staging_dir, store_dir).reviews("text")
    return estimates.text_length_quantiles(reviews, percents)


def approx_busiest_businesses(
    spark: SparkSession, staging_dir: str, one_in: int = 500
) -> DataFrame:
    """Return businesses that account for at least `1 / one_in` of all check-ins."""
    checkins = activity.checkin_times(Staging(spark, staging_dir).checkin)
    return estimates.busiest_businesses(checkins, one_in)


def sample_reviews_by_weather(
    spark: SparkSession, staging_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of reviews that oversamples rarer weather bands."""
    source = Staging(spark, staging_dir)
    input_feeds = (feeds.REVIEW, *feeds.CLIMATE_FEEDS)
    staging = Staging(
        spark, staging_dir, {feed: source.positioned(feed) for feed in input_feeds}
    )
    reviews = activity.reviews_with_weather(staging, "review_id", "business_id", "star")
    key_columns = [f"{feed.name}_position" for feed in input_feeds]
    sample = estimates.stratified_sample(reviews, key_columns, seed=seed)
    return sample.select("review_id", "business_id", "date", "star", "band", "weight")
