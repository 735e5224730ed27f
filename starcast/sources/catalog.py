"""Register stored tables in the Spark catalog as `<namespace>.<table>`."""

import logging
import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starcast.model import Table
from starcast.sources import files
from starcast.sources.store import TableStore, schema_with_partition_columns

_log = logging.getLogger(__name__)

_OWNERSHIP_PROPERTY = "starcast.registered"
# All threads in a session share one catalog but may query different stores.
_CATALOG_LOCK = threading.Lock()


def run_sql(store: TableStore, tables: Iterable[Table], statement: str) -> DataFrame:
    """Register the tables and resolve the SQL statement against them."""
    with _CATALOG_LOCK:
        register_tables(store, tables)
        return store.spark.sql(statement)


def register_tables(store: TableStore, tables: Iterable[Table]) -> None:
    """Register each given table in the session catalog if up to date; otherwise unregister it.

    Tables are registered as external, so replacing an entry leaves its files untouched. A name
    conflict with an entry registered elsewhere raises an error. A table with derived partition
    columns (`folders`) is exposed as a view of its declared columns; `<table>_by_folder` also
    includes the partition columns, for partition pruning.
    """
    spark, tables = store.spark, list(tables)
    properties_clause = f"TBLPROPERTIES ('{_OWNERSHIP_PROPERTY}' = 'true')"
    for namespace in {table.namespace for table in tables}:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for table in tables:
        qualified_name = f"`{table.namespace}`.`{table.name}`"
        base_table = (
            f"`{table.namespace}`.`{table.name}_by_folder`"
            if table.folders
            else qualified_name
        )
        if table.folders:
            _drop_catalog_entry(spark, "VIEW", qualified_name)
        _drop_catalog_entry(spark, "TABLE", base_table)
        if not store.is_current(table):
            _log.warning(
                "%s is not offered to SQL: it is missing, unfinished or stale", table
            )
            continue
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.folders)})" if table.folders else ""
        )
        spark.sql(
            f"CREATE TABLE {base_table} ({schema_with_partition_columns(table)}) USING parquet {partition_clause} {properties_clause}"
            " LOCATION {location}",
            location=files.qualify_path(spark, store.path(table)),
        )
        if table.folders:
            spark.catalog.recoverPartitions(base_table)
            columns = ", ".join(table.columns)
            spark.sql(
                f"CREATE VIEW {qualified_name} {properties_clause} AS SELECT {columns} FROM {base_table}"
            )


def _drop_catalog_entry(spark: SparkSession, object_type: str, name: str) -> None:
    if spark.catalog.tableExists(name):
        if _OWNERSHIP_PROPERTY not in dict(
            spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        ):
            raise ValueError(
                f"the catalog already has a {name} that is not a stored table"
            )
        spark.sql(f"DROP {object_type} {name}")
