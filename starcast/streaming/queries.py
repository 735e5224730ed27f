"""Entry points that run a streaming job over all available data and return its output table.

Each takes a Spark session and the staging directory. Calling it again with the same `store_dir`
resumes from the checkpoint and processes only new files. If `interval` is set (e.g. '1 minute'),
the job keeps running and polls for new files at that interval.
"""

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.staging import Staging
from starcast.sources.store import TableStore
from starcast.streaming import jobs


def stream_review_weather(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return streamed reviews enriched with daily weather."""
    store = TableStore(spark, store_dir)
    jobs.start_review_weather(
        Staging(spark, staging_dir), store, interval
    ).awaitTermination()
    return store.read(jobs.REVIEW_WEATHER).drop("batch")


def stream_unique_reviews(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return streamed reviews with duplicates removed. Edited versions are kept."""
    store = TableStore(spark, store_dir)
    jobs.start_unique_reviews(
        Staging(spark, staging_dir), store, interval
    ).awaitTermination()
    return store.read(jobs.UNIQUE_REVIEW).drop("batch")


def stream_daily_rating(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the current review count and average rating per day, joined with daily weather."""
    store = TableStore(spark, store_dir)
    jobs.start_daily_rating(
        Staging(spark, staging_dir), store, interval
    ).awaitTermination()
    return store.read(jobs.DAILY_RATING)


def stream_checkin_hourly(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the current check-in count per hour, joined with daily precipitation."""
    store = TableStore(spark, store_dir)
    jobs.start_hourly_checkins(
        Staging(spark, staging_dir), store, interval
    ).awaitTermination()
    return store.read(jobs.HOURLY_CHECKINS)
