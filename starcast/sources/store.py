"""Table storage backed by Parquet directories at `<root>/<namespace>/<table>`."""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starcast.model import Table
from starcast.operators.scratch import scratch_dir
from starcast.sources import files

_COMMIT_MARKER = "_FINISHED"


class SchemaMismatchError(ValueError):
    """A DataFrame or file does not match the table's declared schema."""


class IncompleteTableError(RuntimeError):
    """A table was never written, or its last write was not committed."""


class StaleTableError(RuntimeError):
    """A table's upstream tables were overwritten after it was built, so its ids may be invalid."""


class TableStore:
    """Reads and writes declared tables under a root directory (a scratch directory by default).

    Each namespace is a subdirectory, created with its first table. A table without `partition_by`
    is always overwritten in full and gets a commit marker (`stamp`) once the write completes. The
    marker is stored with the data files, so an overwrite deletes it as soon as it starts. It records
    the upstream table versions, and the table is readable only while those versions are current.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_dir(spark, "store")

    def path(self, table: Table) -> str:
        """Return the data directory of the table's latest generation."""
        return self._generations(table)[-1]

    def stamp(self, table: Table) -> dict | None:
        """Return the commit metadata of the table's last write, or None if it did not commit."""
        return self._stamp_in(self.path(table)) or None

    def version(self, table: Table) -> str | None:
        """Return the table's version token, which changes with every committed write."""
        return (self.stamp(table) or {}).get("version")

    def input_versions(self, table: Table, inputs: Iterable[Table]) -> dict[str, list]:
        """Return the current upstream versions for `replace` to record as the table's `inputs`.

        For an input referenced only by foreign key, only its `numbering` token must stay the same.
        """
        versions = {}
        for source in inputs:
            token_key = (
                "numbering" if source in table.foreign_keys.values() else "version"
            )
            token = (self.stamp(source) or {}).get(token_key)
            versions[str(source)] = [source.generations, token_key, token]
        return versions

    def is_finished(self, table: Table) -> bool:
        return self.stamp(table) is not None

    def is_current(self, table: Table) -> bool:
        """Return whether the table is committed and its upstream tables are unchanged."""
        stamp = self.stamp(table)
        return stamp is not None and not self._changed_inputs(stamp)

    def read(self, table: Table, with_folders: bool = False) -> DataFrame:
        """Read the table. A table with `partition_by` is empty until a partition is written."""
        path = self.path(table)
        if table.partition_by:
            if not files.exists(self.spark, path):
                return self._no_rows(table)
        elif not (stamp := self._stamp_in(path)):
            raise IncompleteTableError(
                f"{table} has not been written completely under {self.root}"
            )
        elif changed_inputs := self._changed_inputs(stamp):
            raise StaleTableError(
                f"{table} must be rebuilt, because {' and '.join(changed_inputs)} changed"
            )
        rows = self.spark.read.schema(schema_with_partition_columns(table)).parquet(
            path
        )
        return rows.drop(*table.folders) if table.folders and not with_folders else rows

    def read_partitions(
        self, table: Table, partition_values: Iterable[int]
    ) -> DataFrame:
        """Read only the given partitions, without listing the files in any others."""
        table_dir = self.path(table)
        requested_partitions = {
            f"{table.partition_by}={value}" for value in partition_values
        }
        existing_partitions = requested_partitions.intersection(
            files.list_names(self.spark, table_dir)
        )
        paths = [f"{table_dir}/{name}" for name in sorted(existing_partitions)]
        if not paths:
            return self._no_rows(table)
        return (
            self.spark.read.schema(table.schema)
            .option("basePath", table_dir)
            .parquet(*paths)
        )

    def read_all(self, tables: Iterable[Table]) -> dict[Table, DataFrame]:
        return {table: self.read(table) for table in tables}

    def replace(self, table: Table, rows: DataFrame, **stamp) -> None:
        """Overwrite the table, then write a commit marker with a new `version` and `stamp` entries."""
        oldest_dir, *_ = generation_dirs = self._generations(table)
        next_generation = self._generation_in(generation_dirs[-1]) + 1
        conform_to_schema(table, rows).write.parquet(
            oldest_dir, "overwrite", list(table.folders) or None
        )
        version = uuid.uuid4().hex
        stamp = {
            "version": version,
            "numbering": version,
            "generation": next_generation,
            **stamp,
        }
        files.write_marker(self.spark, f"{oldest_dir}/{_COMMIT_MARKER}", stamp)

    def replace_partition(
        self, table: Table, partition_value: int, rows: DataFrame
    ) -> int:
        """Overwrite one partition with `rows`, even if empty, and return the row count written."""
        partition_column = table.partition_by
        partition_df = rows.withColumn(
            partition_column, F.lit(partition_value).cast(table.types[partition_column])
        )
        write_metrics = Observation()
        observed_df = (
            conform_to_schema(table, partition_df)
            .drop(partition_column)
            .observe(write_metrics, F.count("*").alias("rows"))
        )
        observed_df.write.parquet(
            f"{self.path(table)}/{partition_column}={partition_value}", mode="overwrite"
        )
        return write_metrics.get["rows"]

    def _generations(self, table: Table) -> list[str]:
        """Return the rotating generation directories: uncommitted first, then oldest to newest."""
        table_dir = f"{self.root}/{table.namespace}/{table.name}"
        if table.generations == 1:
            return [table_dir]
        slot_dirs = (f"{table_dir}/slot-{slot}" for slot in range(table.generations))
        return sorted(slot_dirs, key=self._generation_in)

    def _stamp_in(self, directory: str) -> dict:
        stamp = files.read_marker(self.spark, f"{directory}/{_COMMIT_MARKER}") or {}
        # Ignore legacy commit markers, which lack the metadata needed to validate the table's ids.
        return stamp if "numbering" in stamp else {}

    def _generation_in(self, directory: str) -> int:
        return self._stamp_in(directory).get("generation", 0)

    def _changed_inputs(self, stamp: dict) -> list[str]:
        def has_changed(
            name: str, generations: int, token_key: str, recorded_token: str
        ) -> bool:
            current_stamp = self.stamp(
                Table(*name.split("."), schema="", generations=generations)
            )
            return current_stamp is None or current_stamp[token_key] != recorded_token

        return [
            name
            for name, version_info in stamp.get("inputs", {}).items()
            if has_changed(name, *version_info)
        ]

    def _no_rows(self, table: Table) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {type_}) AS {name}" for name, type_ in table.types.items()
        )
        return self.spark.range(0).selectExpr(*null_exprs).filter("false")


def conform_to_schema(table: Table, rows: DataFrame) -> DataFrame:
    """Validate column names and types, then apply the table's column order and partition sort."""
    expected_types = table.types | dict.fromkeys(table.folders, "int")
    if sorted(rows.dtypes) != sorted(expected_types.items()):
        raise SchemaMismatchError(
            f"{table} is declared as {expected_types}, got {dict(rows.dtypes)}"
        )
    projected_df = rows.selectExpr(*expected_types)
    sort_columns = (*table.folders, *table.sort_by)
    return (
        projected_df.sortWithinPartitions(*sort_columns)
        if sort_columns
        else projected_df
    )


def schema_with_partition_columns(table: Table) -> str:
    return ", ".join([table.schema, *(f"{name} int" for name in table.folders)])
