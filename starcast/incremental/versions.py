"""A table of each review's current version, maintained by upserting incoming deliveries.

The current version is the record with the latest date, with ties broken by the greatest raw line.
Because this is a maximum, merges are idempotent and independent of delivery order.

Updates are scattered across all stored files, so copy-on-write would rewrite the whole table. The
table is therefore merge-on-read: a merge appends the new versions and writes tombstones for the
rows they retire, which readers filter out. Once the tombstones are too large to broadcast, the
table is compacted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import digest
from starcast.incremental import NAMESPACE
from starcast.incremental.ledger import Ledger
from starcast.model import Table
from starcast.operators.concurrency import spark_jobs
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import union_all
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from starcast.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    materialize_if_large,
)
from starcast.sources.staging import StagedFeed
from starcast.sources.store import TableStore

# The raw line is stored as a tie-breaker for later merges; readers never scan it.
REVIEW_VERSION = Table(
    NAMESPACE,
    "review_version",
    """review_id string, business_id string, user_id string, date timestamp_ntz, star bigint,
       useful bigint, text string, line string, line_digest binary, step int""",
    partition_by="step",
)
RETIRED_VERSION = Table(
    NAMESPACE,
    "retired_version",
    "review_id string, step int, retired_in int",
    partition_by="retired_in",
)
_REVIEW_FIELDS = (
    "review_id",
    "business_id",
    "user_id",
    "date",
    "star",
    "useful",
    "text",
)
_LEDGER_NAME = "version_steps"


def merge_delivery(review_feed: StagedFeed, store: TableStore) -> bool:
    """Upsert a delivery: insert new reviews and update the stored ones it supersedes.

    Conflicts are resolved using ids, dates and digests, and only changed rows are written. The
    merge commits atomically. Returns False without writing if nothing would change.
    """
    ledger = Ledger(store, _LEDGER_NAME)
    step = ledger.last_step + 1
    lines = _with_digest(review_feed.rows.toDF("line"))
    with scratch_scope():
        version_keys = StagedFeed(review_feed.feed, lines).records("review_id", "date")
        incoming, incoming_totals = materialize_with_totals(
            version_keys.dropna(subset="review_id"),
            "offers",
            F.expr("count(*) AS offers"),
        )
        current = _read_current_versions(ledger)
        conflicts, conflict_totals = _find_key_conflicts(incoming, current)
        resolved, totals = materialize_with_totals(
            _resolve_conflicts(conflicts, incoming, lines, current),
            "winners",
            F.expr("count_if(step IS NULL) AS inserted_count"),
            F.expr("count(step) AS updated_count"),
        )
        totals["inserted_count"] += (
            incoming_totals["offers"] - conflict_totals["offers"]
        )
        if not any(totals.values()):
            return False
        upserts = _filter_non_conflicting(lines, incoming, conflicts).union(
            resolved.select("line")
        )
        parsed = StagedFeed(review_feed.feed, _with_digest(upserts)).typed_lines(
            *_REVIEW_FIELDS
        )
        parsed = parsed.dropna(subset="review_id").drop("is_broken")
        retired = resolved.select("review_id", "step").dropna()
        with spark_jobs(store.spark, 2) as submit:
            submit(store.replace_partition, REVIEW_VERSION, step, parsed)
            submit(store.replace_partition, RETIRED_VERSION, step, retired)
    ledger.record(step, base=_base_step(ledger), **totals)
    if totals["updated_count"] and not fits_broadcast(_read_retired_versions(ledger)):
        compact(store)
    return True


def compact(store: TableStore) -> None:
    """Rewrite the current versions as a single step, so readers can skip all earlier steps."""
    ledger = Ledger(store, _LEDGER_NAME)
    step = ledger.last_step + 1
    store.replace_partition(
        REVIEW_VERSION, step, _read_current_versions(ledger).drop("step")
    )
    ledger.record(step, base=step)


def read_current_reviews(store: TableStore) -> DataFrame:
    """Return the current version of each review, one row per review id."""
    return _read_current_versions(Ledger(store, _LEDGER_NAME)).select(*_REVIEW_FIELDS)


def _base_step(ledger: Ledger) -> int:
    return ledger.details(ledger.last_step).get("base", 1)


def _read_retired_versions(ledger: Ledger) -> DataFrame:
    return ledger.read(RETIRED_VERSION, since=_base_step(ledger) + 1)


def _read_current_versions(ledger: Ledger) -> DataFrame:
    versions = ledger.read(REVIEW_VERSION, since=_base_step(ledger))
    return versions.join(
        broadcast_if_small(_read_retired_versions(ledger)),
        ["review_id", "step"],
        "left_anti",
    )


def _find_key_conflicts(
    incoming: DataFrame, current: DataFrame
) -> tuple[DataFrame, dict]:
    """Find each incoming `review_id` that is already stored or duplicated, with its `latest` date.

    Also returns totals, where `offers` is the number of incoming rows with these ids.
    """
    existing = current.join(
        broadcast_if_small(incoming.select("review_id")), "review_id", "left_semi"
    )
    conflicts = (
        union_all([incoming, existing.select(*incoming.columns, "step")])
        .groupBy("review_id")
        .agg(
            F.expr("count_if(step IS NULL) AS offered"),
            F.expr("max(date) AS latest"),
            F.expr(
                "max((step, date, line_digest)) FILTER (WHERE step IS NOT NULL) AS stored"
            ),
        )
        .filter("offered > 1 OR stored IS NOT NULL")
    )
    incoming_count = F.expr("ifnull(sum(offered), 0) AS offers")
    return materialize_with_totals(conflicts, "contests", incoming_count)


def _resolve_conflicts(
    conflicts: DataFrame, incoming: DataFrame, lines: DataFrame, current: DataFrame
) -> DataFrame:
    """Return the `line` to upsert for each conflict, if any, and the `step` of the row it retires.

    Candidates are narrowed by date and digest first, so only their lines are shuffled. A stored
    line is read only when a candidate has the same date.
    """
    candidates = lookup_join(
        incoming, Lookup(conflicts, "review_id"), stored=True
    ).filter("date <=> latest AND NOT line_digest <=> stored.line_digest")
    is_tied = "stored IS NOT NULL AND stored.date <=> latest AS is_tied"
    candidates = candidates.selectExpr(
        "review_id", "line_digest", "stored.step", is_tied
    )
    candidates, totals = materialize_with_totals(
        candidates.distinct(), "challengers", F.expr("count_if(is_tied) AS ties")
    )
    latest_incoming = (
        lookup_join(lines, Lookup(candidates, "line_digest"), stored=True)
        .groupBy("review_id")
        .agg(F.max("line").alias("line"), F.max("step").alias("step"))
    )
    if not totals["ties"]:
        return latest_incoming
    tied_ids = broadcast_if_small(
        materialize_if_large(candidates.filter("is_tied").select("review_id"))
    )
    stored_lines = current.join(tied_ids, "review_id", "left_semi").selectExpr(
        "review_id", "line AS held"
    )
    joined = latest_incoming.join(stored_lines, "review_id", "left")
    return joined.filter("held IS NULL OR line > held").drop("held")


def _filter_non_conflicting(
    lines: DataFrame, incoming: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Return each `line` without a key conflict. Lines are not shuffled if most reviews are new."""
    conflicting = lookup_join(
        incoming, Lookup(conflicts, "review_id", "left_semi"), stored=True
    )
    anti_lookup = Lookup(
        materialize_if_large(conflicting.select("line_digest")),
        "line_digest",
        "left_anti",
    )
    return lookup_join(lines, anti_lookup, stored=True).select("line")


def _with_digest(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_digest", digest(F.col("line")))
