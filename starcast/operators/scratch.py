"""Scratch tables for intermediate results, stored in the shared checkpoint directory.

Reused results are written there instead of being cached, so they survive executor loss, their
lineage is truncated, and the optimizer has accurate size statistics. Each table is deleted when
its enclosing `scratch_scope` exits or, outside any scope, when the application ends.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starcast.sources import files

_APPLICATION_TOKEN = uuid.uuid4().hex
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is deleted when the application ends."""
    application_dir = f"{_checkpoint_dir(spark)}/starcast-{_APPLICATION_TOKEN}"
    files.make_temporary_dir(spark, application_dir)
    return f"{application_dir}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly write `rows` to a scratch table and return a DataFrame that reads from it."""
    return _write_scratch(rows, label, _SCOPE.get())


def materialize_with_totals(
    rows: DataFrame, label: str, *aggs: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return named aggregates observed in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, *aggs), label)
    return materialized, observation.get


def persist_in_scope(rows: DataFrame) -> DataFrame:
    """Persist `rows` to executor disk until the enclosing `scratch_scope` exits.

    Lineage and partitioning are preserved, so partitions on a lost executor are recomputed.
    """
    if (scope := _SCOPE.get()) is not None:
        scope.callback(rows.unpersist)
    return rows.persist(StorageLevel.DISK_ONLY)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a scope that deletes the tables `materialize` writes within it on exit.

    Yields a function taking `(rows, label)` that materializes a result in the parent scope.
    """
    parent_scope = _SCOPE.get()
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield lambda rows, label: _write_scratch(rows, label, parent_scope)


def _write_scratch(rows: DataFrame, label: str, scope: ExitStack | None) -> DataFrame:
    path = scratch_dir(rows.sparkSession, label)
    if scope is not None:
        scope.callback(files.remove_own, rows.sparkSession, path)
    # Disabling dictionary encoding speeds up the write and keeps file size close to in-memory size.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starcast-"))
    return sc.getCheckpointDir()
