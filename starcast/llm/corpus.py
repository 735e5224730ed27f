"""Helpers for reading corpus tables and joining findings back to their documents.

A document is identified by its `doc_id` and `text`. Rows with the same id, or a null id, are
distinct documents if their texts differ; rows that match on both columns are duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.bit_filter import bloom_prefilter
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize_with_totals
from starcast.operators.sizing import (
    broadcast_if_small,
    estimated_bytes,
    fits_broadcast,
)

# Spark's file splits are at least 4 MiB, but these operators spend a second on far less data.
_SMALLEST_SPLIT_BYTES = 2**22
_BYTES_WORTH_A_TASK = 2**18


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for one split per core. Others are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(df)
    partitions = min(cores, size // _BYTES_WORTH_A_TASK)
    return (
        df.repartition(partitions)
        if partitions > 1 and size < cores * _SMALLEST_SPLIT_BYTES
        else df
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> Column:
    """Return the document join key. It is never null and sorts by id, with null ids first."""
    return F.struct(F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `document` key and `text` (null as empty), so no other column can collide."""
    return spread(docs).select(
        document_key().alias("document"), text_or_empty().alias("text")
    )


def deduplicate_texts(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Deduplicate `keyed_texts` output, given materialized `keys` with each row's `document`.

    Duplicates are combined map-side, so a row that occurs millions of times is not a hot key.
    """
    counts = keys.groupBy("document").count().filter("count > 1")
    duplicate_keys, totals = materialize_with_totals(
        counts, "repeated", F.count("*").alias("documents")
    )
    if not totals["documents"]:
        return texts
    unique_texts, duplicate_texts = (
        lookup_join(texts, Lookup(duplicate_keys, "document", how), stored=True)
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.unionByName(duplicate_texts.distinct())


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace `document` in a materialized `df` with `text`, once per matching `keyed_texts` row.

    A small `df` is broadcast to avoid shuffling the texts. Otherwise a Bloom filter drops most
    unmatched texts before the shuffle, and Spark's skew handling splits up a document's duplicates.
    """
    if fits_broadcast(df):
        return texts.join(F.broadcast(df), "document").drop("document")
    candidates = bloom_prefilter(texts, df, F.xxhash64("document"))
    return candidates.join(df, "document").drop("document")


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left-join findings as a nullable struct column, and return the result and the column's name.

    `findings` must be materialized, with at most one row per `document` key. If small, it is
    broadcast to avoid shuffling the texts. Otherwise Spark's skew handling splits up a document's
    duplicates.
    """
    finding_col = unique_column_name(docs, "finding")
    structs = broadcast_if_small(findings).select(F.struct("*").alias(finding_col))
    return (
        docs.join(structs, document_key() == F.col(finding_col)["document"], "left"),
        finding_col,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
