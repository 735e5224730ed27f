"""Streaming jobs. Each takes a staging area and a table store, and returns its running query.

No job uses a watermark: reviews arrive up to a year late, a single check-in list spans years, and
late rows must never be dropped. The climate tables are reloaded for every micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.text import digest
from starcast.model import Table
from starcast.plans import climate
from starcast.plans.activity import checkin_times
from starcast.sources import feeds
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore
from starcast.streaming.runner import read_feed_stream, drop_repeats, start

NAMESPACE = "live"
# Gives readers of a live table two more micro-batches to finish before their generation expires.
_RETAINED_GENERATIONS = 3

REVIEW_WEATHER = Table(
    NAMESPACE,
    "review_weather",
    """review_id string, business_id string, user_id string, date timestamp_ntz, star bigint,
       temperature_min bigint, temperature_max bigint, precipitation bigint, batch bigint""",
    partition_by="batch",
)
REJECTED_LINE = Table(
    NAMESPACE,
    "rejected_line",
    "feed string, line string, batch bigint",
    partition_by="batch",
)
UNIQUE_REVIEW = Table(
    NAMESPACE,
    "unique_review",
    """review_id string, business_id string, date timestamp_ntz, star bigint, text string,
       batch bigint""",
    partition_by="batch",
)
DAILY_RATING = Table(
    NAMESPACE,
    "daily_rating",
    "date date, review_count bigint, avg_star double, temperature_max bigint, precipitation bigint",
    generations=_RETAINED_GENERATIONS,
)
HOURLY_CHECKINS = Table(
    NAMESPACE,
    "hourly_checkins",
    "hour_start timestamp_ntz, checkin_count bigint, precipitation bigint",
    generations=_RETAINED_GENERATIONS,
)


def start_review_weather(
    staging: Staging, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Append reviews enriched with daily weather, and write malformed lines to `REJECTED_LINE`."""
    lines_df = read_feed_stream(staging, feeds.REVIEW).typed_lines(
        "review_id", "business_id", "user_id", "date", "star"
    )
    parsed_df = lines_df.withColumn("line", F.expr("if(is_broken, line, NULL)"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Cache instead of materializing: scratch tables would accumulate while the stream runs.
        batch_df.persist()
        try:
            reviews_df = climate.with_weather(
                batch_df.drop("line", "is_broken"), staging.reopened()
            )
            store.replace_partition(REVIEW_WEATHER, batch_id, reviews_df)
            rejected_df = batch_df.filter("is_broken").select(
                F.lit(feeds.REVIEW.name).alias("feed"), "line"
            )
            store.replace_partition(REJECTED_LINE, batch_id, rejected_df)
        finally:
            batch_df.unpersist()

    return start(parsed_df, store, REVIEW_WEATHER, write_batch, interval)


def start_unique_reviews(
    staging: Staging, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the review stream, appending only the first occurrence of each review version.

    The state holds one digest per version instead of the full text. It grows with the table, so
    use the RocksDB state store, as `starcast.session` does.
    """
    columns = ("review_id", "business_id", "date", "star", "text")
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    deduplicated_df = (
        read_feed_stream(staging, feeds.REVIEW)
        .records(*columns)
        .filter("review_id IS NOT NULL AND date IS NOT NULL")
        .withColumn("version", digest(F.to_json(F.struct(*columns), json_options)))
        .transform(drop_repeats, "version")
        .drop("version")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.replace_partition(UNIQUE_REVIEW, batch_id, batch_df)

    return start(deduplicated_df, store, UNIQUE_REVIEW, write_batch, interval)


def start_daily_rating(
    staging: Staging, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per day with the review count, average rating and weather.

    State size is bounded by the number of days, so each micro-batch can afford to overwrite the
    whole table. This lets late reviews and late weather readings update past days.
    """
    daily_df = (
        read_feed_stream(staging, feeds.REVIEW)
        .records("date", "star")
        .filter("date IS NOT NULL")
        .groupBy(F.expr("date(date) AS date"))
        .agg(F.count("*").alias("review_count"), F.avg("star").alias("avg_star"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        weather_df = climate.climate_days(staging.reopened())
        readings_df = weather_df.select("date", "temperature_max", "precipitation")
        store.replace(
            DAILY_RATING, batch_df.join(readings_df, "date", "left"), batch=batch_id
        )

    return start(daily_df, store, DAILY_RATING, write_batch, interval, "complete")


def start_hourly_checkins(
    staging: Staging, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Maintain one row per clock hour with the check-in count and that day's precipitation."""
    hour_start = (
        "make_timestamp_ntz(year(date), month(date), day(date), hour(date), 0, 0)"
    )
    hourly_df = (
        checkin_times(read_feed_stream(staging, feeds.CHECKIN))
        .groupBy(F.expr(f"{hour_start} AS hour_start"))
        .agg(F.count("*").alias("checkin_count"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        precipitation_df = climate.precipitation_days(staging.reopened())
        enriched_df = batch_df.join(
            precipitation_df, F.expr("date(hour_start) = date"), "left"
        ).drop("date")
        store.replace(HOURLY_CHECKINS, enriched_df, batch=batch_id)

    return start(hourly_df, store, HOURLY_CHECKINS, write_batch, interval, "complete")
