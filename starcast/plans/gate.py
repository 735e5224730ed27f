"""Data quality gate that rejects feeds with too many bad rows before overwriting any table."""

import logging
from collections.abc import Collection
from dataclasses import replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast import model
from starcast.functions.text import pieces
from starcast.functions.values import timestamp
from starcast.model import Table
from starcast.operators.keys import number_days
from starcast.operators.reshape import split_to_rows_evenly, union_all
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from starcast.plans.loads import OPERATIONAL_LOADS, Load
from starcast.plans.refresh import run_loads
from starcast.sources import feeds
from starcast.sources.staging import StagedFeed, Staging
from starcast.sources.store import TableStore

_log = logging.getLogger(__name__)

DEFAULT_MAX_BAD_RATIO = 0.01

FEED_VERDICT = Table(
    model.QUALITY_NAMESPACE,
    "feed_verdict",
    "feed string, row_count bigint, broken_count bigint, unreadable_count bigint, accepted boolean",
)


def validate_feeds(
    staging: Staging, max_bad_share: float = DEFAULT_MAX_BAD_RATIO
) -> DataFrame:
    """Count each feed's malformed lines and rows with unparseable values, and set `accepted`."""
    if not 0 <= max_bad_share <= 1:
        raise ValueError(f"max_bad_share must lie between 0 and 1, got {max_bad_share}")
    counts = union_all(_count_bad_rows(staging[feed]) for feed in feeds.ALL_FEEDS)
    # Use decimal arithmetic so that a feed exactly at the threshold is accepted.
    threshold = F.col("row_count") * F.lit(str(max_bad_share)).cast("decimal(16,15)")
    return counts.withColumn(
        "accepted", F.expr("broken_count + unreadable_count") <= threshold
    )


def load_accepted_feeds(
    staging: Staging, store: TableStore, max_bad_share: float = DEFAULT_MAX_BAD_RATIO
) -> DataFrame:
    """Write and return validation results, and rebuild the operational tables of accepted feeds.

    Tables of rejected feeds are left unchanged. If a climate feed is rejected, reviews and
    check-ins are joined to its existing table, or skipped if there is none.
    """
    with scratch_scope():
        store.replace(FEED_VERDICT, validate_feeds(staging, max_bad_share))
        results = store.read(FEED_VERDICT)
        accepted_feeds = {
            result.feed for result in results.collect() if result.accepted
        }
        run_loads(_select_accepted_loads(store, accepted_feeds), store, staging)
    return results


def _count_bad_rows(staged: StagedFeed) -> DataFrame:
    feed = staged.feed
    if feed is feeds.CHECKIN:
        validated = _validate_checkins(staged)
    else:
        # Non-numeric amounts such as T (trace) are expected in the precipitation feed.
        typed_fields = [field.name for field in feed.fields if field.reader]
        field_names = ["date"] if feed is feeds.PRECIPITATION else typed_fields
        has_parse_error = reduce(
            or_, (feed.field(name).is_unreadable for name in field_names)
        )
        validated = staged.lines(*field_names).withColumn(
            "is_unreadable", has_parse_error
        )
    return validated.select(
        F.lit(feed.name).alias("feed"),
        F.count("*").alias("row_count"),
        F.count_if("is_broken").alias("broken_count"),
        F.count_if("is_unreadable").alias("unreadable_count"),
    )


def _validate_checkins(checkin: StagedFeed) -> DataFrame:
    """Return `is_broken` and `is_unreadable` per line, splitting very large lines across tasks."""
    regular, large = (
        part.lines("dates").drop("line") for part in checkin.by_size("dates")
    )
    has_parse_error = F.exists(
        pieces(F.col("dates")), lambda value: timestamp(value).isNull()
    )
    indexed = materialize(
        large.withColumn("number", F.monotonically_increasing_id()), "huge-lists"
    )
    invalid = (
        split_to_rows_evenly(indexed, "dates")
        .filter(timestamp(F.col("dates")).isNull())
        .selectExpr("number", "true AS is_unreadable")
        .distinct()
    )
    large_results = indexed.join(invalid, "number", "left").select(
        "is_broken", "is_unreadable"
    )
    return large_results.union(regular.select("is_broken", has_parse_error))


def _select_accepted_loads(
    store: TableStore, accepted_feeds: Collection[str]
) -> list[Load]:
    selected: dict[Table, Load] = {}
    for load in OPERATIONAL_LOADS:
        has_inputs = all(
            table in selected or store.is_current(table) for table in load.inputs
        )
        if has_inputs and all(feed.name in accepted_feeds for feed in load.feeds):
            selected[load.table] = load
    skipped_tables = [
        load.table for load in OPERATIONAL_LOADS if load.table not in selected
    ]
    if skipped_tables:
        _log.warning(
            "not loaded, because a feed that they need was refused: %s", skipped_tables
        )
    retained_tables = list(filter(store.is_current, skipped_tables))
    return [
        _with_stable_ids(load, retained_tables, store) for load in selected.values()
    ]


def _with_stable_ids(
    load: Load, retained_tables: Collection[Table], store: TableStore
) -> Load:
    """Return `load`, adapted to keep its surrogate keys stable if retained tables refer to them."""
    table, key = load.table, load.table.surrogate_key
    references = [
        store.read(child).select(F.col(column).alias(key))
        for child in retained_tables
        for column, parent in child.foreign_keys.items()
        if parent is table and key
    ]
    if not references:
        return load
    metadata = store.stamp(table)
    existing, stats = materialize_with_totals(
        store.read(table), "climate", F.max(key).alias("id")
    )
    last_id = max(stats["id"] or 0, metadata.get("last_id", 0))
    return replace(
        load,
        number=partial(
            _reuse_surrogate_keys, existing, union_all(references).distinct(), last_id
        ),
        stamp={"numbering": metadata["numbering"], "last_id": last_id},
    )


def _reuse_surrogate_keys(
    earlier: DataFrame, named: DataFrame, last_id: int, days: DataFrame, key: str
) -> DataFrame:
    """Assign climate surrogate keys so foreign keys in retained tables resolve to the same dates.

    The nth row for a date reuses the id of that date's nth row in `earlier`; other rows get unused
    ids. Existing rows missing from the feed are retained while their id is referenced in `named`.
    """
    rank = F.struct(
        "date", F.row_number().over(Window.partitionBy("date").orderBy(*days.columns))
    )
    earlier = earlier.withColumn("slot", rank)
    days = days.withColumn("slot", rank)
    joined = days.join(earlier.select(key, "slot"), "slot", "left").drop("slot")
    new_rows = number_days(joined.filter(F.isnull(key)).drop(key), key, last_id + 1)
    retained = (
        earlier.join(days, "slot", "left_anti")
        .join(named, key, "left_semi")
        .drop("slot")
    )
    return union_all([joined.dropna(subset=key), new_rows, retained])
