"""A Bloom filter that drops most rows with no matching join key before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter has at most 2**20 rows of 64 bits, which bounds its broadcast size.
BITS_PER_KEY = 20


def bloom_prefilter(
    probe_df: DataFrame,
    build_df: DataFrame,
    key_hash: Column,
    index_bits: int = BITS_PER_KEY,
) -> DataFrame:
    """Keep the `probe_df` rows whose 64-bit `key_hash` is in `build_df`, plus some false positives.

    Each build-side key sets one bit. The false positive rate is about 1.5% per million keys, and a
    saturated filter passes every row. Probe rows are never duplicated or shuffled.
    """
    row_index = F.shiftrightunsigned(key_hash, 64 - index_bits)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = build_df.groupBy(row_index.alias("_row")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (row_index == F.col("_row")) & (F.col("_bits").bitwiseAND(bit_mask) != 0)
    return probe_df.join(F.broadcast(bitmap), is_set).drop("_row", "_bits")
