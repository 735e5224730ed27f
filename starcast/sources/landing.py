"""Ingest downloaded files into the staging tables.

The download directory has one subdirectory per feed, named after the feed. JSON feeds arrive as
JSON Lines files and climate feeds as CSV files with a header row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import model
from starcast.functions.values import compact_day, number
from starcast.operators.concurrency import spark_jobs
from starcast.operators.reshape import union_all
from starcast.sources import feeds
from starcast.sources.feeds import Feed
from starcast.sources.staging import StagedFeed, Staging, broken_lines, table_path
from starcast.sources.store import TableStore

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the value.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_PRIMARY_MEASURE_COLUMNS = {
    feeds.PRECIPITATION: "precipitation",
    feeds.TEMPERATURE: "max",
}


def land_json_files(
    spark: SparkSession, download_dir: str, staging_dir: str
) -> DataFrame:
    """Overwrite the six JSON staging tables with the downloaded documents, keeping lines verbatim.

    Malformed lines go to the reject table in the staging directory. Returns the document count,
    malformed line count and total document characters written for each feed.
    """
    store = TableStore(spark, staging_dir)
    raw_feeds = [
        StagedFeed(feed, spark.read.text(f"{download_dir}/{feed.name}"))
        for feed in feeds.JSON_FEEDS
    ]
    with spark_jobs(spark, len(raw_feeds) + 1) as submit:
        submit(store.replace, model.REJECTED_LINE, broken_lines(*raw_feeds))
        for raw_feed in raw_feeds:
            valid_df = raw_feed.lines().filter("NOT is_broken").select("line")
            submit(
                _overwrite_staging_table,
                staging_dir,
                raw_feed.feed,
                valid_df.toDF(*raw_feed.feed.columns),
            )
    return _count_landed_lines(
        Staging(spark, staging_dir), store.read(model.REJECTED_LINE)
    )


def land_climate_files(
    spark: SparkSession, download_dir: str, staging_dir: str
) -> DataFrame:
    """Overwrite the two climate staging tables with the downloaded rows.

    The job fails if a CSV header does not match the declared columns. Returns the row count,
    distinct day count, parseable reading count and maximum reading for each feed and year.
    """
    with spark_jobs(spark, len(feeds.CLIMATE_FEEDS)) as submit:
        for feed in feeds.CLIMATE_FEEDS:
            reader = spark.read.schema(feed.schema).options(
                **CSV_DIALECT, enforceSchema="false"
            )
            submit(
                _overwrite_staging_table,
                staging_dir,
                feed,
                reader.csv(f"{download_dir}/{feed.name}"),
            )
    return _count_landed_readings(Staging(spark, staging_dir))


def _overwrite_staging_table(staging_dir: str, feed: Feed, rows: DataFrame) -> None:
    rows.write.parquet(table_path(staging_dir, feed), mode="overwrite")


def _count_landed_lines(staging: Staging, rejected_df: DataFrame) -> DataFrame:
    def count_feed_lines(feed: Feed) -> DataFrame:
        documents_df = staging[feed].rows.toDF("document")
        malformed_df = rejected_df.filter(F.col("feed") == feed.name).select("feed")
        return union_all([documents_df, malformed_df]).selectExpr(
            f"'{feed.name}' AS feed",
            "count(document) AS document_count",
            "count(feed) AS broken_count",
            "coalesce(sum(length(document)), 0) AS document_chars",
        )

    return union_all(map(count_feed_lines, feeds.JSON_FEEDS))


def _count_landed_readings(staging: Staging) -> DataFrame:
    readings_df = union_all(
        staging[feed]
        .documents("date", measure_column)
        .select(
            F.lit(feed.name).alias("feed"),
            compact_day(F.col("date")).alias("day"),
            number(F.col(measure_column)).alias("reading"),
        )
        for feed, measure_column in _PRIMARY_MEASURE_COLUMNS.items()
    )
    return readings_df.groupBy("feed", F.year("day").alias("year")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("day").alias("day_count"),
        F.count("reading").alias("reading_count"),
        F.max("reading").alias("reading_max"),
    )
