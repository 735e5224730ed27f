"""Commit log that controls which partitions of a table are visible to readers."""

import math

from pyspark.sql import DataFrame

from starcast.incremental import NAMESPACE
from starcast.model import Table
from starcast.sources import files
from starcast.sources.store import TableStore


class Ledger:
    """Commit log with one JSON marker file per committed step, listed when the ledger is opened.

    A step writes its own partition in each of its tables, then commits. Until then those
    partitions are invisible to readers, and rerunning the step overwrites them.
    """

    def __init__(self, store: TableStore, name: str):
        self._store = store
        self._folder = f"{store.root}/{NAMESPACE}/{name}"
        filenames = files.list_names(store.spark, self._folder)
        self.steps = {int(filename.removesuffix(".json")) for filename in filenames}

    @property
    def last_step(self) -> int:
        """The highest committed step, or 0 if there is none."""
        return max(self.steps, default=0)

    def details(self, step: int) -> dict:
        """Return a step's metadata, or `{}` if uncommitted. Only this method reads marker files."""
        return files.read_marker(self._store.spark, self._path(step)) or {}

    def record(self, step: int, **metadata) -> None:
        files.write_marker(self._store.spark, self._path(step), metadata)
        self.steps.add(step)

    def read(
        self, table: Table, *extra_steps: int, since: float = -math.inf
    ) -> DataFrame:
        """Read the partitions for committed steps from `since` (inclusive), plus `extra_steps`."""
        committed_steps = (step for step in self.steps if step >= since)
        return self._store.read_partitions(table, {*committed_steps, *extra_steps})

    def _path(self, step: int) -> str:
        return f"{self._folder}/{step}.json"
