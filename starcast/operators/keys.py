"""Gap-free surrogate keys."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.literals import integer_array
from starcast.operators.scratch import persist_in_scope, materialize, scratch_scope

# Number of low bits `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def number_rows(
    rows: DataFrame, name: str = "id", start: int = 1, step: int = 1
) -> DataFrame:
    """Prepend a sequential ID column beginning at `start`, in no particular row order.

    No shuffle is needed. Rows are materialized once with their partition ID and local index, and
    offsets are derived from the partition sizes. Because both come from the materialized table,
    executor loss or different input splits cannot cause gaps or duplicate IDs.
    """
    indexed = materialize(
        rows.withColumn("_place", F.monotonically_increasing_id()), "numbering"
    )
    return indexed.select(
        (_global_row_index(indexed) * step + start).alias(name), *rows.columns
    )


def number_rows_in_order(
    rows: DataFrame, order_by: Sequence[str], name: str = "id"
) -> DataFrame:
    """Assign IDs from 1 in ascending order, nulls last, using a distributed range sort.

    A materialized tie-breaker lets the sort split heavily skewed keys across range partitions.
    """
    with scratch_scope() as materialize_result:
        with_tiebreaker = materialize(
            rows.withColumn("_tie", F.monotonically_increasing_id()), "sorting"
        )
        ordered = with_tiebreaker.orderBy(
            *map(F.asc_nulls_last, order_by), "_tie"
        ).drop("_tie")
        indexed = materialize_result(
            ordered.withColumn("_place", F.monotonically_increasing_id()), "numbering"
        )
    return indexed.select((_global_row_index(indexed) + 1).alias(name), *rows.columns)


def number_in_clusters(
    rows: DataFrame, name: str, cluster_by: Sequence[str]
) -> DataFrame:
    """Range-partition by `cluster_by` and assign IDs from 1 without writing a scratch table.

    The input's `tie` column splits equal keys across partitions and is then dropped. It must be
    deterministic across task retries. A row's partition then depends only on its values, so the
    partition sizes used for the offsets remain valid when a partition is recomputed.
    """
    partitioned = persist_in_scope(
        rows.repartitionByRange(*cluster_by, "tie").drop("tie")
    )
    indexed = partitioned.withColumn("_place", F.monotonically_increasing_id())
    return indexed.select(
        (_global_row_index(indexed) + 1).alias(name), *partitioned.columns
    )


def number_days(days: DataFrame, name: str = "id", start: int = 1) -> DataFrame:
    """Assign deterministic IDs in date order to a table with roughly one row per `date`.

    The date range bounds the table's size, so it is sorted in one partition and yields one file.
    """
    sort_columns = ["date", *(column for column in days.columns if column != "date")]
    ordered = days.repartition(1).sortWithinPartitions(
        *map(F.asc_nulls_last, sort_columns)
    )
    return ordered.select((F.monotonically_increasing_id() + start).alias(name), "*")


def _global_row_index(indexed: DataFrame) -> Column:
    """Derive a zero-based global row index from `_place`. Collects one count per partition."""
    partition_id = F.expr(f"int(shiftright(_place, {_ROW_BITS}))")
    partition_counts = dict(indexed.groupBy(partition_id).count().collect())
    sizes = (
        partition_counts.get(i, 0) for i in range(max(partition_counts, default=0) + 1)
    )
    offsets = integer_array(accumulate(sizes, initial=0))
    row_index = F.get(offsets, partition_id) + F.expr(f"_place % {2**_ROW_BITS}")
    partition_error = F.raise_error(
        "the rows changed their partitions between counting and numbering"
    )
    return F.when(row_index < F.get(offsets, partition_id + 1), row_index).otherwise(
        partition_error
    )
