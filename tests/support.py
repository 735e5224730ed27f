"""Shared test helpers for writing small staging directories and comparing results."""

import io
import json
import os
import uuid
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starcast.operators.reshape import literal_rows
from starcast.operators.sizing import BROADCAST_LIMIT
from starcast.sources import feeds
from starcast.sources.staging import table_path

STAGING_KINDS = ("sample_dir", "awkward_dir", "empty_dir")
STAGED_TABLES = (*feeds.ALL_FEEDS, feeds.REVIEW_REPAIR, feeds.BUSINESS_VERSION)
NO_BROADCAST_CONF = {BROADCAST_LIMIT: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from the given tuples."""
    column_names = [column.split()[0] for column in schema.split(",")]
    return literal_rows(spark, [dict(zip(column_names, row)) for row in rows], schema)


def make_climate_feeds(*days: int) -> dict[str, list[tuple]]:
    """Build the temperature and precipitation feeds with one row per yyyymmdd date."""
    return {
        "temperature": [(day, 10.0, 20.0, 11.0, 21.0) for day in days],
        "precipitation": [(str(day), "3", "2") for day in days],
    }


def write_staging(staging_dir, **rows_by_feed) -> str:
    """Write a staging directory and return its path. Omitted feeds are written as empty tables."""
    for feed in STAGED_TABLES:
        add_staging_file(staging_dir, feed, rows_by_feed.pop(feed.name, []))
    assert not rows_by_feed, f"no such feeds: {list(rows_by_feed)}"
    return str(staging_dir)


def add_staging_file(staging_dir, feed, rows) -> None:
    """Append a file to a staging table. JSON feeds take dicts or raw lines; others take tuples."""
    if feed in feeds.JSON_FEEDS:
        rows = [(json.dumps(row) if isinstance(row, dict) else row,) for row in rows]
    columns = [column.split() for column in feed.schema.split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[type_]) for name, type_ in columns])
    table_dir = Path(table_path(str(staging_dir), feed))
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".draft")
    (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def run_duckdb_sql(
    sql: str, staging_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the staging tables in DuckDB and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for feed in STAGED_TABLES:
            path = table_path(staging_dir, feed)
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.read_parquet(source).create_view(f"stg_{feed.name}")
        result = connection.sql(sql)
        types = [_SPARK_TYPES[str(type_)] for type_ in result.types]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(actual_df, sql: str, staging_dir: str) -> None:
    """Assert that column names, order, types and rows match the SQL result, ignoring row order."""
    expected_dtypes, expected_rows = run_duckdb_sql(sql, staging_dir)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual) == len(expected)


def assert_sequential_ids(df, column: str) -> None:
    """Assert that the column contains each ID from 1 to n exactly once."""
    ids = sorted(row[0] for row in df.select(column).collect())
    assert ids == list(range(1, len(ids) + 1))


def collect_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def get_physical_plan(df) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def settings(spark, values: dict):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
