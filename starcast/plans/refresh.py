"""Orchestrate table loads, running them concurrently where possible and resuming interrupted runs."""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from concurrent.futures import Future

from pyspark.sql import SparkSession

from starcast.model import Table
from starcast.operators.concurrency import spark_jobs
from starcast.operators.scratch import scratch_scope
from starcast.plans.loads import (
    OPERATIONAL_LOADS,
    REJECT_LOAD,
    STAR_LOADS,
    STAR_TABLES,
    Load,
    resolve_loads,
)
from starcast.sources.feeds import Feed
from starcast.sources.staging import StagedFeed, Staging
from starcast.sources.store import TableStore

_log = logging.getLogger(__name__)

# With at least this many loads, materializing a parsed feed is cheaper than parsing it per load.
_MIN_LOADS_FOR_SHARED_PARSE = 3


def refresh_operational(
    staging: Staging, store: TableStore, run_id: str | None = None
) -> list[Table]:
    """Rebuild the operational tables and the reject table from staging."""
    return run_loads((*OPERATIONAL_LOADS, REJECT_LOAD), store, staging, run_id)


def refresh_star(
    staging: Staging, store: TableStore, run_id: str | None = None
) -> list[Table]:
    """Rebuild the star schema, first loading any missing or stale operational inputs."""
    return run_loads(_with_missing_inputs(STAR_TABLES, store), store, staging, run_id)


def refresh_all(
    staging: Staging, store: TableStore, run_id: str | None = None
) -> list[Table]:
    """Rebuild both layers. The star schema build starts once its four input tables are written."""
    return run_loads(
        (*OPERATIONAL_LOADS, REJECT_LOAD, *STAR_LOADS), store, staging, run_id
    )


def refresh_changed(
    staging: Staging, store: TableStore, changed_feeds: Collection[Feed]
) -> list[Table]:
    """Rebuild the tables that depend on the changed feeds, and any that are missing or stale.

    All other tables and their ids are unchanged. If interrupted, rerun with the same feeds.
    """

    def needs_rebuild(load: Load) -> bool:
        return any(
            feed in changed_feeds for feed in load.feeds
        ) or not store.is_current(load.table)

    pending = _with_dependants(
        (*OPERATIONAL_LOADS, REJECT_LOAD, *STAR_LOADS), needs_rebuild
    )
    return run_loads(pending, store, staging)


def build_tables(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None,
    tables: Collection[Table],
) -> TableStore:
    """Rebuild the given tables, and return the store that holds them.

    Upstream tables and their ids are preserved unless they are missing or stale.
    """
    store = TableStore(spark, store_dir)
    run_loads(_with_missing_inputs(tables, store), store, Staging(spark, staging_dir))
    return store


def get_or_build_store(
    spark: SparkSession,
    staging_dir: str,
    store_dir: str | None,
    tables: Collection[Table],
) -> TableStore:
    """Return the store at `store_dir` as is, or build the tables in a scratch store if unset."""
    return (
        TableStore(spark, store_dir)
        if store_dir
        else build_tables(spark, staging_dir, None, tables)
    )


def run_loads(
    loads: Sequence[Load],
    store: TableStore,
    staging: Staging | None = None,
    run_id: str | None = None,
) -> list[Table]:
    """Run the loads, overwriting their target tables, and return the tables written.

    Loads must be in topological order; an input without a load is read from the store.
    Rerunning with the same `run_id` skips completed tables whose inputs have not changed,
    preserving their ids. If a load fails, those that do not depend on it still finish before
    the error is raised.
    """
    pending = list(loads) if run_id is None else _pending_loads(loads, store, run_id)
    loads_per_feed = Counter(feed for load in pending for feed in load.feeds)
    futures: dict[Feed | Table, Future] = {}

    def open_feed(feed: Feed) -> StagedFeed:
        use_shared_parse = (
            feed.is_json and loads_per_feed[feed] >= _MIN_LOADS_FOR_SHARED_PARSE
        )
        return staging[feed].parsed_once() if use_shared_parse else staging[feed]

    def await_source(source: Feed | Table):
        result = futures[source].result() if source in futures else None
        return result if isinstance(source, Feed) else store.read(source)

    def run_load(load: Load) -> None:
        sources = list(map(await_source, load.sources))
        input_versions = store.input_versions(load.table, load.inputs)
        with scratch_scope():
            df = load.rows(*sources)
            store.replace(
                load.table, df, run_id=run_id, inputs=input_versions, **load.stamp
            )
        _log.info("finished %s", load.table)

    with scratch_scope(), spark_jobs(
        store.spark, len(loads_per_feed) + len(pending)
    ) as submit:
        for feed in loads_per_feed:
            futures[feed] = submit(open_feed, feed)
        for load in pending:
            futures[load.table] = submit(run_load, load)
    return [load.table for load in pending]


def _pending_loads(loads: Sequence[Load], store: TableStore, run_id: str) -> list[Load]:
    def needs_rebuild(load: Load) -> bool:
        return (
            not store.is_current(load.table)
            or store.stamp(load.table).get("run_id") != run_id
        )

    return _with_dependants(loads, needs_rebuild)


def _with_missing_inputs(tables: Collection[Table], store: TableStore) -> list[Load]:
    def needs_rebuild(load: Load) -> bool:
        return load.table in tables or not store.is_current(load.table)

    return _with_dependants(resolve_loads(tables), needs_rebuild)


def _with_dependants(
    loads: Iterable[Load], needs_rebuild: Callable[[Load], bool]
) -> list[Load]:
    pending: dict[Table, Load] = {}
    for load in loads:
        if any(table in pending for table in load.inputs) or needs_rebuild(load):
            pending[load.table] = load
    return list(pending.values())
