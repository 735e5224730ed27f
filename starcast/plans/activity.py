"""Operational tables for user activity: reviews, check-ins and tips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast import model
from starcast.functions.values import timestamp
from starcast.functions.weather import band
from starcast.operators.documents import with_pushdown_barrier
from starcast.plans.climate import join_on_day, with_weather
from starcast.sources.staging import StagedFeed, Staging


def reviews(
    review: StagedFeed, temperature: DataFrame, precipitation: DataFrame
) -> DataFrame:
    """Return typed reviews with climate foreign keys, dropping dates without weather data."""
    records = review.records(*review.feed.field_names)
    return _with_climate_ids(records, temperature, precipitation)


def reviews_with_weather(staging: Staging, *fields: str) -> DataFrame:
    """Build review rows directly from staging, for jobs that do not need the stored table.

    Returns `date`, the requested fields, and weather readings and `band` instead of climate ids.
    """
    return with_weather(staging.review.records("date", *fields), staging).withColumn(
        "band", band()
    )


def explode_checkin_dates(checkin: StagedFeed) -> DataFrame:
    """Explode check-in lists into `business_id` and `date` rows. Unparseable dates become null."""
    exploded = checkin.pieces("business_id", "dates")
    return exploded.select(
        "business_id", with_pushdown_barrier(timestamp(F.col("dates")).alias("date"))
    )


def checkin_times(checkin: StagedFeed) -> DataFrame:
    """Return one row per valid check-in, with `business_id` and the `date` timestamp."""
    return explode_checkin_dates(checkin).filter("date IS NOT NULL")


def checkins(
    checkin: StagedFeed, temperature: DataFrame, precipitation: DataFrame
) -> DataFrame:
    """Return check-ins with climate foreign keys, dropping dates without weather data."""
    return _with_climate_ids(checkin_times(checkin), temperature, precipitation)


def tips(tip: StagedFeed) -> DataFrame:
    """Return one typed row per tip document."""
    return tip.records(*model.TIP.data_columns)


def _with_climate_ids(
    df: DataFrame, temperature: DataFrame, precipitation: DataFrame
) -> DataFrame:
    return join_on_day(
        df,
        temperature.selectExpr("date", "id AS temperature_id"),
        precipitation.selectExpr("date", "id AS precipitation_id"),
    )
