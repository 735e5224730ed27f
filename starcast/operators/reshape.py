"""Reshaping operators: union, flatten, pivot and row replication."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from starcast.functions.text import pieces

# Number of array elements or row copies per chunk when distributing work across tasks.
_CHUNK = 4096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals without the Python worker `createDataFrame` needs."""
    row_type = StructType.fromDDL(schema)
    rows_array = F.from_json(F.lit(json.dumps(rows)), ArrayType(row_type))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def aggregate_to_rows(
    rows: DataFrame, label_column: str, aggregates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute global aggregates in one pass and return one row per label, even for empty input.

    `aggregates` maps each `label_column` value to its aggregate expressions, keyed by column name.
    """
    structs = (
        F.struct(
            F.lit(label).alias(label_column),
            *(agg.alias(name) for name, agg in aggs.items()),
        )
        for label, aggs in aggregates.items()
    )
    return rows.agg(F.array(*structs).alias("totals")).select(F.inline("totals"))


def flatten_object(
    rows: DataFrame, id_col: str, map_col: Column | str, *aliases: str
) -> DataFrame:
    """Explode a map into key and value columns named by `aliases`, keeping only `id_col` with them.

    Null or empty maps produce no rows.
    """
    return rows.select(id_col, F.explode(map_col).alias(*aliases))


def pivot_max(
    rows: DataFrame, by: str, key: str, value: str, keys: Iterable[str]
) -> DataFrame:
    """Pivot key-value rows into one column per entry in `keys`, taking the maximum value.

    This needs one shuffle, whereas `GroupedData.pivot` needs two.
    """
    columns = (
        F.expr(f"max({value}) FILTER (WHERE {key} = '{name}') AS {name}")
        for name in keys
    )
    return rows.groupBy(by).agg(*columns)


def split_to_rows(rows: DataFrame, column: str, separator: str = ",") -> DataFrame:
    """Explode a delimited string without trimming. Null yields no rows; an empty string, one."""
    return rows.withColumn(column, F.explode(pieces(F.col(column), separator)))


def split_to_rows_evenly(
    rows: DataFrame, column: str, separator: str = ","
) -> DataFrame:
    """Like `split_to_rows`, for skewed data where one list may hold a large share of all elements.

    Lists are sliced into chunks and rebalanced across tasks before being exploded.
    """
    chunks = (
        rows.withColumn(column, pieces(F.col(column), separator))
        .withColumn(
            "_first", F.expr(f"explode(sequence(1, array_size({column}), {_CHUNK}))")
        )
        .withColumn(column, F.expr(f"slice({column}, _first, {_CHUNK})"))
        .drop("_first")
    )
    return chunks.hint("rebalance").withColumn(column, F.explode(column))


def repeat_rows(
    rows: DataFrame, evenly: bool = False, copy_column: str | None = None
) -> DataFrame:
    """Replicate each row `copies` times and drop that column, without building a large array.

    With `evenly`, a row's copies are generated across several tasks, at the cost of a shuffle.
    If given, `copy_column` holds the 1-based index of each copy.
    """
    chunks = rows.filter("copies > 0").withColumn(
        "copies", F.expr(f"explode(sequence(copies, 1, -{_CHUNK}))")
    )
    if evenly:
        # Fix the partition count: sizing by bytes would put the few high-fanout rows in one task.
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(num_partitions, *chunks.columns)
    copy_index = F.expr(
        f"explode(sequence(copies, greatest(1, copies - {_CHUNK - 1}), -1))"
    )
    repeated = chunks.withColumn("copies", copy_index)
    if copy_column:
        return repeated.withColumnRenamed("copies", copy_column)
    return repeated.drop("copies")
