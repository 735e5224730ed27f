"""Temperature and precipitation tables, and helpers for joining weather data by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import union_all
from starcast.sources.staging import StagedFeed, Staging

HAS_WEATHER = "temperature_rows > 0 AND precipitation_rows > 0"


def readings(climate: StagedFeed) -> DataFrame:
    """Return all rows of a climate feed, with parsed dates and integer measurements."""
    return climate.records(*climate.feed.field_names)


def join_on_day(df: DataFrame, *daily_dfs: DataFrame, how: str = "inner") -> DataFrame:
    """Join `df` to daily tables on the calendar day of its `date`, which may be a timestamp.

    In an inner join, dates missing from a table drop rows and duplicate dates cause fan-out.
    """
    lookups = (
        Lookup(table.withColumnRenamed("date", "_day"), "_day", how)
        for table in daily_dfs
    )
    return lookup_join(df.withColumn("_day", F.expr("date(date)")), *lookups).drop(
        "_day"
    )


def with_weather(df: DataFrame, staging: Staging) -> DataFrame:
    """Add `temperature_min`, `temperature_max` and `precipitation` from the staged climate feeds.

    Each row appears once per matching pair of climate rows, as in the operational tables.
    """
    temperature = staging.temperature.records("date", "min", "max")
    return join_on_day(
        df,
        temperature.withColumnsRenamed(
            {"min": "temperature_min", "max": "temperature_max"}
        ),
        staging.precipitation.records("date", "precipitation"),
    )


def climate_days(staging: Staging) -> DataFrame:
    """Compute `daily_weather` from the staged climate feeds."""
    temperature = staging.temperature.records("date", "max")
    return daily_weather(
        temperature, staging.precipitation.records("date", "precipitation")
    )


def daily_weather(temperature: DataFrame, precipitation: DataFrame) -> DataFrame:
    """Aggregate to one row per `date` in either climate table, so joins to it cannot fan out.

    Each row has both tables' row counts for that date and the maximum `temperature_max` and
    `precipitation`.
    """
    return (
        union_all(
            [temperature.withColumn("is_temperature", F.lit(True)), precipitation]
        )
        .filter("date IS NOT NULL")
        .groupBy("date")
        .agg(
            F.expr("count(is_temperature) AS temperature_rows"),
            F.expr("count_if(is_temperature IS NULL) AS precipitation_rows"),
            F.expr("max(max) AS temperature_max"),
            F.expr("max(precipitation) AS precipitation"),
        )
    )


def precipitation_days(staging: Staging) -> DataFrame:
    """Compute `daily_precipitation` from the staged feed."""
    return daily_precipitation(staging.precipitation.records("date", "precipitation"))


def daily_precipitation(precipitation: DataFrame) -> DataFrame:
    """Return the maximum `precipitation` per `date`, for jobs that do not need temperature."""
    valid_readings = precipitation.filter("date IS NOT NULL")
    return valid_readings.groupBy("date").agg(
        F.max("precipitation").alias("precipitation")
    )


def filter_days_with_weather(df: DataFrame, staging: Staging) -> DataFrame:
    """Keep rows whose date appears in both climate feeds, without fan-out."""
    date_dfs = (
        staging.temperature.records("date"),
        staging.precipitation.records("date"),
    )
    return join_on_day(df, *date_dfs, how="left_semi")
