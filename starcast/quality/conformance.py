"""Validate stored Parquet schemas against the declared table schemas."""

import json
import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import zip_longest

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starcast.model import Table
from starcast.operators.reshape import literal_rows, union_all
from starcast.sources.store import SchemaMismatchError, TableStore

_SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"
_REPORT_SCHEMA = """table_name string, position int, declared_name string, declared_type string,
                    stored_name string, stored_type string, conforms boolean"""


def compare_schemas(store: TableStore, tables: Sequence[Table]) -> DataFrame:
    """Compare declared and stored schemas, returning one row per table and column position.

    A column missing from one side is null on that side. An incomplete table has no stored columns.
    If a table's files have different schemas, each distinct column at a position gets its own row.
    """
    return literal_rows(store.spark, _compare(store, tables), _REPORT_SCHEMA)


def require_declared_schemas(store: TableStore, tables: Sequence[Table]) -> DataFrame:
    """Like `compare_schemas`, but raise `SchemaMismatchError` if any table differs."""
    comparisons = _compare(store, tables)
    mismatches = [
        "{table_name} column {position}: declared {declared_name} {declared_type}, "
        "stored {stored_name} {stored_type}".format(**comparison)
        for comparison in comparisons
        if not comparison["conforms"]
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return literal_rows(store.spark, comparisons, _REPORT_SCHEMA)


def _compare(store: TableStore, tables: Sequence[Table]) -> list[dict]:
    schemas_by_table = _stored_schemas(
        store, [table for table in tables if store.is_finished(table)]
    )
    return [
        {
            "table_name": table.name,
            "position": position,
            "declared_name": declared[0],
            "declared_type": declared[1],
            "stored_name": stored[0],
            "stored_type": stored[1],
            "conforms": declared == stored,
        }
        for table in tables
        for position, (declared, stored) in dict.fromkeys(
            column
            for schema in schemas_by_table.get(str(table), [()])
            for column in enumerate(
                zip_longest(table.types.items(), schema, fillvalue=(None, None)), 1
            )
        )
    ]


def _stored_schemas(
    store: TableStore, tables: Sequence[Table]
) -> dict[str, list[list[tuple]]]:
    """Return each table's distinct file schemas, reading every Parquet footer on the executors."""

    def read_footers(batches):
        for batch in batches:
            schemas = []
            for uri in batch["uri"].to_pylist():
                file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                arrow_schema = pq.read_schema(path, filesystem=file_system)
                spark_schema = from_arrow_schema(
                    arrow_schema, prefer_timestamp_ntz=True
                )
                if schema_json := (arrow_schema.metadata or {}).get(_SPARK_SCHEMA):
                    spark_schema = StructType.fromJson(json.loads(schema_json))
                schemas.append(
                    json.dumps(
                        [(f.name, f.dataType.simpleString()) for f in spark_schema]
                    )
                )
            yield batch.set_column(1, "schema", pa.array(schemas, pa.string()))

    if not tables:
        return {}
    reader = store.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = union_all(
        reader.load(store.path(table)).selectExpr(
            f"'{table}' AS name", "_metadata.file_path AS uri"
        )
        for table in tables
    )
    coalesced_df = files_df.coalesce(store.spark.sparkContext.defaultParallelism)
    schemas_df = coalesced_df.mapInArrow(read_footers, "name string, schema string")
    schemas_by_table = defaultdict(list)
    for name, schema in sorted(schemas_df.distinct().collect()):
        schemas_by_table[name].append(list(map(tuple, json.loads(schema))))
    # An empty partitioned table has no files to mismatch, so fall back to its declared schema.
    return {
        str(table): schemas_by_table[str(table)] or [list(table.types.items())]
        for table in tables
    }
