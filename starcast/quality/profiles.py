"""Data profiling for feeds and tables too large to inspect manually."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from starcast.functions.text import digest
from starcast.operators.documents import with_pushdown_barrier, parse_lines
from starcast.operators.reshape import (
    flatten_object,
    literal_rows,
    aggregate_to_rows,
    union_all,
)
from starcast.sources.staging import StagedFeed

_DIGEST_BYTES = 32

_JSON_TYPE = """CASE substring_index(coalesce(spark_type, 'VOID'), '<', 1)
                     WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
                     WHEN 'VOID' THEN 'null' ELSE 'number' END"""


def profile_key_types(*staged_feeds: StagedFeed) -> DataFrame:
    """Count documents by feed, top-level JSON key and JSON value type."""
    lines = union_all(
        src.rows.toDF("line").withColumn("feed", F.lit(src.feed.name))
        for src in staged_feeds
    )
    documents = parse_lines(lines, None).select(
        "feed", with_pushdown_barrier("document")
    )
    return (
        flatten_object(documents, "feed", "document", "json_key", "value")
        .withColumn("spark_type", F.schema_of_variant("value"))
        .groupBy("feed", "json_key", F.expr(f"{_JSON_TYPE} AS json_type"))
        .agg(F.count("*").alias("document_count"))
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus min and max for integers.

    All columns are unpivoted and counted in one pass. Long strings are compared by hash.
    """
    unpivoted = df.select(F.inline(F.array(*map(_to_profile_struct, df.schema.fields))))
    frequencies = unpivoted.groupBy("column_name", "integer", "other").count()
    zero_counts = literal_rows(
        df.sparkSession,
        [{"column_name": name, "count": 0} for name in df.columns],
        "column_name string, count bigint",
    )
    is_null = "integer IS NULL AND other IS NULL"
    return (
        union_all([frequencies, zero_counts])
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(if({is_null}, count, 0)) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.expr("min(integer) AS min_value"),
            F.expr("max(integer) AS max_value"),
        )
    )


def column_profile_with_all_ranges(df: DataFrame) -> DataFrame:
    """Return `column_profile` with the min and max of every column, cast to string."""
    range_aggs = {
        name: {
            "min_value": F.min(name).cast("string"),
            "max_value": F.max(name).cast("string"),
        }
        for name in df.columns
    }
    counts = column_profile(df).drop("min_value", "max_value")
    return counts.join(aggregate_to_rows(df, "column_name", range_aggs), "column_name")


def _to_profile_struct(field: StructField) -> Column:
    integer_value = binary_value = F.lit(None)
    if isinstance(field.dataType, IntegralType):
        integer_value = F.col(field.name)
    else:
        encoded = F.col(field.name).cast("string").cast("binary")
        binary_value = F.when(F.length(encoded) < _DIGEST_BYTES, encoded).otherwise(
            digest(encoded)
        )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        integer_value.cast("bigint").alias("integer"),
        binary_value.cast("binary").alias("other"),
    )
