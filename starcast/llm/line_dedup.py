"""Deduplicate runs of consecutive lines across a corpus using only Spark expressions.

Only window hashes and positions are shuffled to find duplicates. Hot keys, such as a window shared
by a third of all documents, are aggregated map-side and spread across tasks when joined back.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import keyed_texts, join_findings
from starcast.llm.expressions import let, index_range
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.scratch import materialize, scratch_scope

WINDOW_LINES = 3

_LINE_WHITESPACE = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Remove all but the first occurrence of each window of consecutive lines from `text`.

    Lines are split on line feeds and compared with surrounding whitespace trimmed. Blank lines
    neither count towards a window nor break it, but are dropped if inside a removed window. The
    first occurrence has the lowest `doc_id` and line number, so duplicates within a document are
    also removed. Null IDs sort first, and a text hash breaks ties between documents with the same
    ID. A line is removed if any later occurrence covers it.

    All rows, other columns and null texts are preserved. A text that loses all its lines becomes
    empty. Duplicate rows are treated as one document and get the same result.
    """
    joined, finding_col = join_findings(docs, find_repeated_lines(docs, window_size))
    duplicate_indices = F.col(finding_col)["lines"]

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(index_range(F.size(lines)), duplicate_indices)
        return F.array_join(F.transform(kept_indices, lambda i: lines[i]), "\n")

    text = F.when(duplicate_indices.isNull(), F.col("text")).otherwise(
        let(_split_lines(), rebuild_text)
    )
    return joined.withColumn("text", text).drop(finding_col)


def find_repeated_lines(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return each `document` that repeats earlier windows, with the zero-based `lines` they cover."""
    if window_size < 1:
        raise ValueError("a window has at least one line")
    with scratch_scope() as persist_result:
        exploded_windows = F.inline(
            let(
                _hash_non_blank_lines(),
                lambda lines: _sliding_windows(lines, window_size),
            )
        )
        windows = materialize(
            keyed_texts(docs).select("document", exploded_windows), "windows"
        )
        position = F.struct("document", "first_line")
        first_occurrences = (
            windows.groupBy("high", "low")
            .agg(F.min(position).alias("first"), F.count("*").alias("occurrences"))
            .filter("occurrences > 1")
            .drop("occurrences")
        )
        duplicate_lookup = Lookup(
            materialize(first_occurrences, "first-windows"), ["high", "low"]
        )
        duplicate_lines = (
            lookup_join(windows, duplicate_lookup, stored=True)
            .filter(position != F.col("first"))
            .select(
                "document",
                F.explode(F.sequence("first_line", "last_line")).alias("line"),
            )
            .groupBy("document")
            .agg(F.sort_array(F.collect_set("line")).alias("lines"))
        )
        return persist_result(duplicate_lines, "repeated-lines")


def _split_lines() -> Column:
    return F.split("text", "\n", -1)


def _hash_non_blank_lines() -> Column:
    """Return each non-blank line's `number` and 128-bit hash, split into `high` and `low` halves."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hash_halves = (
            F.xxhash64(F.lit(half), line).alias(half) for half in ("high", "low")
        )
        return F.when(line != "", F.struct(line_number.alias("number"), *hash_halves))

    def trim_line(line: Column) -> Column:
        # Trimming a set of characters scans the whole line, so only trim lines that need it.
        checks = [
            predicate(line, F.lit(c))
            for c in _LINE_WHITESPACE
            for predicate in (F.startswith, F.endswith)
        ]
        is_padded = F.array_contains(F.array(*checks), True)
        return F.when(is_padded, F.btrim(line, F.lit(_LINE_WHITESPACE))).otherwise(line)

    return F.array_compact(
        F.transform(F.transform(_split_lines(), trim_line), hash_line)
    )


def _sliding_windows(lines: Column, window_size: int) -> Column:
    def build_window(start: Column) -> Column:
        window_lines = [lines[start + offset] for offset in range(window_size)]
        return F.struct(
            F.xxhash64(*(line["high"] for line in window_lines)).alias("high"),
            F.xxhash64(*(line["low"] for line in window_lines)).alias("low"),
            window_lines[0]["number"].alias("first_line"),
            window_lines[-1]["number"].alias("last_line"),
        )

    return F.transform(index_range(F.size(lines) - (window_size - 1)), build_window)
