"""Size-based heuristics for broadcasting, materializing and repartitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.scratch import materialize

BROADCAST_LIMIT = "spark.starcast.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Spark's minimum file split size. This much compressed JSON takes about a second to parse.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**18


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, based on its source files.

    The estimate uses on-disk size before decompression and ignores filters and aggregations.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(dimension: DataFrame) -> bool:
    threshold = dimension.sparkSession.conf.get(
        BROADCAST_LIMIT, str(_DEFAULT_BROADCAST_BYTES)
    )
    return estimated_bytes(dimension) < int(threshold)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough. Use `lookup_join` if keys may be skewed."""
    return F.broadcast(df) if fits_broadcast(df) else df


def materialize_if_large(dimension: DataFrame) -> DataFrame:
    """Materialize a dimension much smaller than its source if it appears too large to broadcast.

    The broadcast decision then uses its actual file size, which can avoid shuffling the large side.
    """
    return (
        dimension if fits_broadcast(dimension) else materialize(dimension, "dimension")
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan only if its files are too small to use the available cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_splits = 1 + size_bytes // _MIN_SPLIT_BYTES
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return df.repartition(num_partitions) if num_partitions > 2 * num_splits else df
