"""Skew-resistant joins between a large table and its dimensions.

Dimensions that pass the size check are broadcast to avoid shuffling the large table. Others use a
salted shuffle join: each hot key gets salt buckets in proportion to its frequency, and only the
dimension rows of hot keys are replicated. Hot keys are detected by sampling, which affects
partition balance but never the result.

Spark's built-in skew handling is not a substitute: it skips joins whose dimension was just
aggregated on the join key, as most of these dimensions are.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.reshape import literal_rows
from starcast.operators.scratch import materialize
from starcast.operators.sizing import fits_broadcast

# A salt bucket holds at most a quarter of a shuffle partition, or _SAMPLE_PER_SALT sampled rows.
_SALTS_PER_PARTITION = 4
_SAMPLE_PER_SALT = 100
# Caps the size of the hot key list, which is collected and broadcast.
_MAX_SALTS = 50_000


@dataclass(frozen=True)
class Lookup:
    """A lookup specification: the dimension, its join keys, and an inner or left join type."""

    dimension: DataFrame
    on: str | Sequence[str]
    how: str = "inner"

    def __post_init__(self):
        if self.how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a lookup cannot be a {self.how} join")

    @property
    def keys(self) -> list[str]:
        return [self.on] if isinstance(self.on, str) else list(self.on)


def lookup_join(rows: DataFrame, *lookups: Lookup, stored: bool = False) -> DataFrame:
    """Join `rows` to each dimension in order. All join keys must be columns of `rows`.

    Hot key sampling for a large dimension rescans `rows`, so in that case they are first
    materialized to a scratch table, unless `stored` indicates they are read directly from a table.
    """
    broadcast_flags = [fits_broadcast(lookup.dimension) for lookup in lookups]
    joined = rows
    if not all(broadcast_flags):
        rows = rows if stored else materialize(rows, "lookup")
        joined = _with_seed(rows)
    for lookup, can_broadcast in zip(lookups, broadcast_flags):
        if can_broadcast:
            joined = joined.join(F.broadcast(lookup.dimension), lookup.keys, lookup.how)
        else:
            salting = _Salting(rows, lookup.keys)
            joined = salting.join(salting.spread(joined), lookup.dimension, lookup.how)
    return joined.drop("_seed")


class RepeatedLookup(AbstractContextManager):
    """Inner-join materialized rows to successive versions of a dimension in iterative algorithms.

    Versions differ only in their values, so the first one's size determines the join strategy. If
    it is too large to broadcast, the rows are shuffled and sorted once, then cached until the
    `with` block exits. Each subsequent join shuffles only the dimension.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._rows = rows
        self._key = key
        self._is_decided = False
        self._salting: _Salting | None = None

    def join(self, dimension: DataFrame) -> DataFrame:
        if not self._is_decided and not fits_broadcast(dimension):
            self._arrange_rows()
        self._is_decided = True
        if self._salting is None:
            return self._rows.join(F.broadcast(dimension), self._key)
        return self._salting.join(self._rows, dimension.hint("merge"), "inner")

    def __exit__(self, *exc_info) -> None:
        if self._salting is not None:
            self._rows.unpersist()

    def _arrange_rows(self) -> None:
        self._salting = _Salting(self._rows, [self._key])
        salted = self._salting.spread(_with_seed(self._rows)).drop("_seed")
        partitioned = salted.repartition(
            _shuffle_partitions(salted), *self._salting.keys
        )
        self._rows = partitioned.sortWithinPartitions(self._salting.keys).persist()


class _Salting:
    """Detect and salt hot keys in materialized rows. If any exist, `keys` includes the salt."""

    def __init__(self, rows: DataFrame, keys: list[str]):
        # Cast keys on both sides to the types in `rows`: equal ints and bigints hash differently.
        schema = rows.schema.toNullable()
        self._hash = F.xxhash64(
            *(F.col(key).try_cast(schema[key].dataType) for key in keys)
        )
        self._hot = self._sample_hot_keys(rows)
        self.keys = keys if self._hot is None else [*keys, "_salt"]

    def spread(self, seeded: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return self._salted(seeded, "pmod(_seed, _salts)")

    def join(self, salted: DataFrame, dimension: DataFrame, how: str) -> DataFrame:
        """Join to the dimension, replicating each dimension row across its key's salt buckets."""
        replicated = self._salted(dimension, "explode(sequence(0, _salts - 1))")
        return salted.join(replicated, self.keys, how).drop("_salt")

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        if self._hot is None:
            return df
        return (
            df.withColumn("_hash", self._hash)
            .join(F.broadcast(self._hot), "_hash", "left")
            .fillna({"_salts": 1})
            .withColumn("_salt", F.expr(salt_sql))
            .drop("_hash", "_salts")
        )

    def _sample_hot_keys(self, rows: DataFrame) -> DataFrame | None:
        salt_count = min(_shuffle_partitions(rows) * _SALTS_PER_PARTITION, _MAX_SALTS)
        sample = rows.sample(
            min(1.0, salt_count * _SAMPLE_PER_SALT / max(rows.count(), 1)), seed=0
        )
        hot_key_counts = (
            sample.groupBy(self._hash).count().filter(F.col("count") > _SAMPLE_PER_SALT)
        )
        hot_keys = [
            {"_hash": key_hash, "_salts": math.ceil(sample_count / _SAMPLE_PER_SALT)}
            for key_hash, sample_count in hot_key_counts.collect()
        ]
        return (
            literal_rows(rows.sparkSession, hot_keys, "_hash bigint, _salts bigint")
            if hot_keys
            else None
        )


def _with_seed(stored: DataFrame) -> DataFrame:
    # A materialized row's position distinguishes duplicates and is stable across task retries.
    return stored.withColumn("_seed", F.xxhash64(F.monotonically_increasing_id()))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
