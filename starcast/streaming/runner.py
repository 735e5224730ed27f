"""Helpers to read staging tables as streams and write them with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starcast.model import Table
from starcast.sources.feeds import Feed
from starcast.sources.staging import StagedFeed, Staging, table_path
from starcast.sources.store import TableStore

BYTES_PER_TRIGGER_KEY = "spark.starcast.bytesPerTrigger"
_DEFAULT_BYTES_PER_TRIGGER = 8 * 2**30


def read_feed_stream(staging: Staging, feed: Feed) -> StagedFeed:
    """Read a staging table as a file stream with size-limited micro-batches."""
    parent_dir, _, basename = table_path(staging.staging_dir, feed).rpartition("/")
    batch_bytes = staging.spark.conf.get(
        BYTES_PER_TRIGGER_KEY, str(_DEFAULT_BYTES_PER_TRIGGER)
    )
    reader = staging.spark.readStream.schema(feed.schema).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source requires a directory or a glob; a glob also supports single-file tables.
    return StagedFeed(feed, reader.parquet(f"{parent_dir}/{{{basename}}}"))


def drop_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, keeping the first row no matter how late duplicates arrive.

    Streaming `dropDuplicates` shuffles all rows with the same key to one task. Deduplicating
    within each Arrow batch first reduces skew from heavily duplicated keys.
    """
    is_duplicate = F.pandas_udf(
        lambda keys: keys.duplicated(), "boolean"
    ).asNondeterministic()
    return rows.where(~is_duplicate(key)).dropDuplicates([key])


def start(
    rows: DataFrame,
    store: TableStore,
    table: Table,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query for a table, with its checkpoint under the store root.

    The query polls for new files every `interval` (e.g. '1 minute'). Without an interval, it
    processes all available data and stops. After a failure, the last micro-batch is replayed with
    the same batch ID, so `write_batch` must be idempotent and overwrite any earlier attempt.
    """
    writer = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{table.name}")
        .foreachBatch(write_batch)
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start()
