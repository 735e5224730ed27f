"""Read staging tables as raw rows, documents with string fields, or typed records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators.documents import (
    restore_number_literal,
    with_pushdown_barrier,
    may_be_reformatted,
    parse_lines,
    to_plain_notation,
)
from starcast.operators.reshape import split_to_rows, split_to_rows_evenly, union_all
from starcast.operators.scratch import materialize
from starcast.operators.sizing import repartition_small_scan
from starcast.sources import feeds
from starcast.sources.feeds import Feed, Field

_OVERSIZED_LIST_BYTES = 2**20


def table_path(staging_dir: str, feed: Feed) -> str:
    """Return the path of a feed's staging table, which may be a Parquet file or directory."""
    return f"{staging_dir}/stg_{feed.name}.parquet"


class StagedFeed:
    """A feed's batch or streaming DataFrame. Only the requested fields are parsed.

    For JSON feeds, the first column holds the raw line. Any columns after it, or after a climate
    feed's declared columns, are passed through.
    """

    def __init__(self, feed: Feed, rows: DataFrame):
        self.feed = feed
        self.rows = rows
        self._carried = rows.columns[1 if feed.is_json else len(feed.columns) :]

    def lines(self, *field_names: str) -> DataFrame:
        """Return every row's raw `line`, `is_broken` flag and the requested fields as strings.

        Climate rows have a null `line` and are never flagged as malformed.
        """
        return self._parse(field_names).select(
            "line", with_pushdown_barrier("is_broken", *field_names), *self._carried
        )

    def typed_lines(self, *field_names: str) -> DataFrame:
        """Return the same rows as `lines` with typed fields. Unparseable values become null."""
        value_columns = (
            self.feed.field(name).value.alias(name) for name in field_names
        )
        projection = with_pushdown_barrier("is_broken", *value_columns)
        return self._parse(field_names).select("line", projection, *self._carried)

    def documents(self, *field_names: str) -> DataFrame:
        """Return the requested fields as strings, one row per well-formed document."""
        return (
            self.lines(*field_names).filter("NOT is_broken").drop("line", "is_broken")
        )

    def records(self, *field_names: str) -> DataFrame:
        """Return the requested fields as typed values, one row per well-formed document."""
        return (
            self.typed_lines(*field_names)
            .filter("NOT is_broken")
            .drop("line", "is_broken")
        )

    def pieces(self, key: str, list_field: str) -> DataFrame:
        """Explode the comma-separated `list_field` into rows of `key` and one untrimmed element.

        Regular lists are exploded without a shuffle. Only the few oversized lists, which would
        cause straggler tasks, are redistributed across the cluster first.
        """
        regular_df, oversized_df = (
            subset.records(key, list_field) for subset in self.by_size(list_field)
        )
        return split_to_rows(regular_df, list_field).union(
            split_to_rows_evenly(oversized_df, list_field)
        )

    def parsed_once(self) -> "StagedFeed":
        """Return the feed with all fields parsed and materialized, for jobs that reuse it.

        The raw line is retained only for malformed rows.
        """
        field_names = self.feed.field_names
        parsed_df = self._parse(field_names).withColumn(
            "line", F.expr("if(is_broken, line, NULL)")
        )
        return _ParsedFeed(self.feed, self.rows, materialize(parsed_df, self.feed.name))

    def _parse(self, field_names: Sequence[str]) -> DataFrame:
        fields = [self.feed.field(name) for name in field_names]
        if not self.feed.is_json:
            field_exprs = (
                f"{self._column_text(field.source_key)} AS {field.name}"
                for field in fields
            )
            line_defaults = ("string(NULL) AS line", "false AS is_broken")
            return self.rows.selectExpr(*line_defaults, *field_exprs, *self._carried)
        raw_types = {field.source_key: field.raw_type for field in fields}
        parsed_df = parse_lines(self.rows.toDF("line", *self._carried), raw_types)
        scalar_fields = [field for field in fields if not field.is_object]
        field_exprs = {
            field.name: (
                _raw_map_entries_sql(field)
                if field.is_object
                else f"coalesce(respelt[{scalar_fields.index(field)}], {_parsed(field)})"
            )
            for field in fields
        }
        if scalar_fields:
            parsed_df = parsed_df.withColumn(
                "respelt", F.expr(_raw_scalars_sql(scalar_fields))
            )
        aliased_exprs = (f"{expr} AS {name}" for name, expr in field_exprs.items())
        return parsed_df.selectExpr(
            "line", "document IS NULL AS is_broken", *aliased_exprs, *self._carried
        )

    def _column_text(self, column: str) -> str:
        is_double = (column, "double") in self.rows.dtypes
        return (
            to_plain_notation(f"string({column})") if is_double else f"string({column})"
        )

    def by_size(self, list_field: str) -> list["StagedFeed"]:
        """Split the feed into regular and oversized rows by the size of `list_field`."""
        # Use the line size as a proxy for the list size to avoid parsing any line twice.
        subsets = _split_oversized_rows(self.rows, self.rows.columns[0])
        return [StagedFeed(self.feed, subset_df) for subset_df in subsets]


class _ParsedFeed(StagedFeed):
    def __init__(self, feed: Feed, rows: DataFrame, parsed_df: DataFrame):
        super().__init__(feed, rows)
        self._parsed = parsed_df

    def _parse(self, field_names: Sequence[str]) -> DataFrame:
        return self._parsed.selectExpr("line", "is_broken", *field_names)

    def by_size(self, list_field: str) -> list[StagedFeed]:
        subsets = _split_oversized_rows(self._parsed, list_field)
        return [_ParsedFeed(self.feed, self.rows, subset_df) for subset_df in subsets]


def broken_lines(*staged: StagedFeed) -> DataFrame:
    """Return the `feed` name and raw `line` of every malformed row in the given feeds."""
    return union_all(
        staged_feed.lines()
        .filter("is_broken")
        .selectExpr(f"'{staged_feed.feed.name}' AS feed", "line")
        for staged_feed in staged
    )


def _parsed(field: Field) -> str:
    return f"document.`{field.source_key}`"


def _raw_scalars_sql(fields: Sequence[Field]) -> str:
    """Build SQL for an array of the fields' source text, or null if parsing cannot have changed any.

    Using a single expression for all fields keeps the query plan small.
    """
    needs_restore = may_be_reformatted(
        (_parsed(field) for field in fields if not field.is_number),
        (_parsed(field) for field in fields if field.is_number),
    )
    keys = ", ".join(f"'{field.source_key}'" for field in fields)
    values = ", ".join(map(_parsed, fields))
    restore_expr = restore_number_literal("k", "v", _is_numeric_key_sql("k", fields))
    return f"if({needs_restore}, zip_with(array({keys}), array({values}), (k, v) -> {restore_expr}), NULL)"


def _raw_map_entries_sql(field: Field) -> str:
    restore_expr = restore_number_literal(
        "key", "value", _is_numeric_key_sql("key", feeds.SCALAR_ATTRIBUTES)
    )
    return f"transform_values({_parsed(field)}, (key, value) -> {restore_expr})"


def _is_numeric_key_sql(key: str, fields: Sequence[Field]) -> str:
    numeric_keys = ", ".join(
        f"'{field.source_key}'" for field in fields if field.is_number
    )
    return f"{key} IN ({numeric_keys})" if numeric_keys else "false"


def _split_oversized_rows(rows: DataFrame, column: str) -> list[DataFrame]:
    is_oversized = f"octet_length({column}) > {_OVERSIZED_LIST_BYTES}"
    return [rows.filter(f"({is_oversized}) IS NOT TRUE"), rows.filter(is_oversized)]


class Staging:
    """Reads the staging tables in a directory. `overrides` maps feeds to DataFrames to use instead."""

    def __init__(
        self,
        spark: SparkSession,
        staging_dir: str,
        overrides: Mapping[Feed, DataFrame] | None = None,
    ):
        self.spark = spark
        self.staging_dir = staging_dir
        self._replaced = dict(overrides or {})
        self._rows = dict(self._replaced)

    def __getitem__(self, feed: Feed) -> StagedFeed:
        if feed not in self._rows:
            self._rows[feed] = repartition_small_scan(self._scan(feed))
        return StagedFeed(feed, self._rows[feed])

    def positioned(self, feed: Feed) -> DataFrame:
        """Read a feed's table and add `<feed>_position`, a hash of the file name and row index."""
        position_expr = f"xxhash64(_metadata.file_name, _metadata.row_index) AS {feed.name}_position"
        return self._scan(feed).selectExpr("*", position_expr)

    def _scan(self, feed: Feed) -> DataFrame:
        return self.spark.read.schema(feed.schema).parquet(
            table_path(self.staging_dir, feed)
        )

    def reopened(self) -> "Staging":
        """Return a new instance that sees the current files. Listings are cached on first use."""
        return Staging(self.spark, self.staging_dir, self._replaced)

    business = property(lambda self: self[feeds.BUSINESS])
    checkin = property(lambda self: self[feeds.CHECKIN])
    covid = property(lambda self: self[feeds.COVID])
    review = property(lambda self: self[feeds.REVIEW])
    tip = property(lambda self: self[feeds.TIP])
    user = property(lambda self: self[feeds.USER])
    temperature = property(lambda self: self[feeds.TEMPERATURE])
    precipitation = property(lambda self: self[feeds.PRECIPITATION])
