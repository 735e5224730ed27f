"""Quarantine rejected review lines and replay them once repaired.

Each replay is a step in the fact table's ledger, with a negative number to avoid colliding with
delivery numbers. Its facts and the remaining quarantined rows are committed atomically.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.text import digest
from starcast.incremental import NAMESPACE, facts
from starcast.incremental.ledger import Ledger
from starcast.model import Table
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import union_all
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from starcast.quality.quarantine import rejected_lines, with_rejection_reason
from starcast.sources.feeds import REVIEW, REVIEW_REPAIR, VOTES
from starcast.sources.staging import StagedFeed, Staging
from starcast.sources.store import TableStore

QUARANTINE = Table(
    NAMESPACE,
    "quarantine",
    "line string, reason string, old_line string, old_reason string, step int",
    partition_by="step",
)
REPLAYED_LINE = Table(
    NAMESPACE,
    "replayed_line",
    "fact_id bigint, line string, old_reason string, step int",
    partition_by="step",
)


def load_or_quarantine(staging: Staging, store: TableStore, delivery: int) -> bool:
    """Quarantine rejected lines with their rejection reason, then run `facts.load_delivery`."""
    if delivery < 0:
        raise ValueError("negative numbers are those of replays, not of deliveries")
    if delivery not in facts.open_fact_ledger(store).steps:
        with scratch_scope():
            rejected_df = rejected_lines(staging)
            quarantined_df = rejected_df.selectExpr(
                "*", "line AS old_line", "reason AS old_reason"
            )
            store.replace_partition(QUARANTINE, delivery, quarantined_df)
    return facts.load_delivery(staging, store, delivery)


def replay(staging: Staging, store: TableStore) -> bool:
    """Apply available repairs, revalidate all quarantined lines and load the valid ones.

    Returns False without writing if no line or rejection reason would change.
    """
    ledger = facts.open_fact_ledger(store)
    step = min(ledger.steps | {0}) - 1
    source_steps = _active_quarantine_steps(ledger)
    quarantined_df = store.read_partitions(QUARANTINE, source_steps)
    repair_lookup = Lookup(
        _latest_repairs(staging[REVIEW_REPAIR]), "line_digest", "left"
    )
    with scratch_scope():
        keyed_df = quarantined_df.withColumn("line_digest", digest(F.col("old_line")))
        candidates_df = lookup_join(keyed_df, repair_lookup, stored=True).selectExpr(
            "coalesce(repaired_line, line) AS line",
            "old_line",
            "old_reason",
            "if(repaired_line != line, NULL, reason) AS standing_reason",
        )
        review_feed = StagedFeed(REVIEW, materialize(candidates_df, "offered"))
        validated_df, totals = materialize_with_totals(
            with_rejection_reason(review_feed, staging, "star", *VOTES),
            "judged",
            F.expr("count_if((reason = standing_reason) IS NOT TRUE) AS changed"),
        )
        if not totals["changed"]:
            return False
        loaded_df, counts = facts.write_facts(
            validated_df.filter("reason IS NULL"), store, step
        )
        store.replace_partition(
            REPLAYED_LINE, step, loaded_df.select(*REPLAYED_LINE.columns[:-1])
        )
        rejected_df = validated_df.filter("reason IS NOT NULL").select(
            *QUARANTINE.columns[:-1]
        )
        store.replace_partition(QUARANTINE, step, rejected_df)
    ledger.record(step, absorbed=source_steps, **counts)
    return True


def read_replay_outcomes(store: TableStore) -> DataFrame:
    """Read every row ever quarantined, with its loaded fact or its current rejection reason."""
    ledger = facts.open_fact_ledger(store)
    quarantined_df = store.read_partitions(QUARANTINE, _active_quarantine_steps(ledger))
    replayed_facts_df = facts.read_committed_facts(store).filter("delivery < 0")
    loaded_df = ledger.read(REPLAYED_LINE).join(replayed_facts_df, "fact_id")
    fact_columns = (
        "fact_id",
        "review_id",
        "business_id",
        "date",
        "cool",
        "funny",
        "star",
        "useful",
    )
    return union_all([quarantined_df, loaded_df]).select(
        "line", "old_reason", "reason", *fact_columns
    )


def _active_quarantine_steps(ledger: Ledger) -> list[int]:
    """Return the steps whose quarantine partitions have not been superseded by a later replay."""
    replay_commits = (ledger.details(step) for step in ledger.steps if step < 0)
    return sorted(
        ledger.steps.difference(*(commit["absorbed"] for commit in replay_commits))
    )


def _latest_repairs(repair_feed: StagedFeed) -> DataFrame:
    """Return the latest `repaired_line` per `line_digest`, breaking ties by the greatest line."""
    repairs_df = repair_feed.records(*repair_feed.feed.field_names).dropna(
        subset="repaired_line"
    )
    return repairs_df.groupBy(digest(F.col("original_line")).alias("line_digest")).agg(
        F.expr("max((repaired_at, repaired_line)).repaired_line AS repaired_line")
    )
