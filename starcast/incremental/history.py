"""SCD Type 2 history of business names and addresses, with point-in-time rating facts.

A late-arriving document can split or merge validity periods, so the history alone is not enough to
apply it: the latest document per business and day is also stored. Documents are deduplicated to
that grain before any window, so even a skewed business has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast import model
from starcast.incremental import NAMESPACE
from starcast.incremental.ledger import Ledger
from starcast.model import Table
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.reshape import union_all
from starcast.operators.scratch import (
    materialize,
    materialize_with_totals,
    scratch_scope,
)
from starcast.operators.sizing import broadcast_if_small, materialize_if_large
from starcast.plans.facts import facts_without_fanout
from starcast.sources.staging import StagedFeed, Staging
from starcast.sources.store import TableStore

_TRACKED_COLUMNS = ("business_name", "street", "city", "state", "postal_code")
_TRACKED_COLUMNS_DDL = ", ".join(f"{name} string" for name in _TRACKED_COLUMNS)

BUSINESS_DAY = Table(
    NAMESPACE,
    "business_day",
    f"""business_id string, date date, valid_from timestamp_ntz, line string, {_TRACKED_COLUMNS_DDL},
        step int""",
    partition_by="step",
)
BUSINESS_HISTORY = Table(
    model.WAREHOUSE_NAMESPACE,
    "dim_business_history",
    f"business_id string, version int, {_TRACKED_COLUMNS_DDL}, valid_from date, valid_to date",
    sort_by=("business_id", "version"),
    generations=2,
)
FACT_RATING_AS_OF = Table(
    model.WAREHOUSE_NAMESPACE,
    "fact_rating_as_of",
    "review_id string, business_id string, date date, star bigint, version int",
)
_BUSINESS_DAY_KEY = ["business_id", "date"]
_LEDGER_NAME = "history_steps"


def merge_delivery(documents: StagedFeed, store: TableStore) -> bool:
    """Merge dated business documents into the history. Returns False if nothing changes.

    Keeps the latest document per business and day, breaking ties by the greatest `line`. Versions
    are recomputed only for businesses with a new or updated daily document.
    """
    ledger = Ledger(store, _LEDGER_NAME)
    typed_df = documents.typed_lines("business_id", "valid_from", *_TRACKED_COLUMNS)
    valid_df = typed_df.withColumn("date", F.expr("date(valid_from)")).dropna(
        subset=_BUSINESS_DAY_KEY
    )
    with scratch_scope():
        incoming_df = materialize(_latest_daily_documents(valid_df), "offered")
        existing_df = ledger.read(BUSINESS_DAY).join(
            _distinct_business_ids(incoming_df), "business_id", "left_semi"
        )
        is_stale = F.expr(
            """stored.business_id = new.business_id AND stored.date = new.date
               AND (stored.valid_from, stored.line) >= (new.valid_from, new.line)"""
        )
        updates_df = incoming_df.alias("new").join(
            existing_df.alias("stored"), is_stale, "left_anti"
        )
        updates_df, totals = materialize_with_totals(
            updates_df, "winners", F.count("*").alias("count")
        )
        if totals["count"]:
            store.replace_partition(BUSINESS_DAY, ledger.last_step + 1, updates_df)
            ledger.record(ledger.last_step + 1)
        return _refresh_history(store, ledger)


def write_facts_as_of(staging: Staging, store: TableStore) -> None:
    """Overwrite the as-of facts, assigning each the business `version` valid on its review date.

    Avoids a range join by unioning review dates with version start dates and forward-filling the
    version in date order. Facts that predate the first version get a null version.
    """
    version_starts_df = store.read(BUSINESS_HISTORY).selectExpr(
        "business_id", "valid_from AS date", "version"
    )
    input_versions = store.input_versions(FACT_RATING_AS_OF, [BUSINESS_HISTORY])
    with scratch_scope():
        ratings_df = facts_without_fanout(staging).select(
            "review_id", *_BUSINESS_DAY_KEY, "star"
        )
        ratings_df = materialize(ratings_df, "ratings")
        review_dates_df = (
            ratings_df.select(*_BUSINESS_DAY_KEY)
            .distinct()
            .withColumn("is_reviewed", F.lit(True))
        )
        as_of_version = F.max("version").over(
            Window.partitionBy("business_id").orderBy("date")
        )
        lookup_df = (
            union_all([review_dates_df, version_starts_df])
            .withColumn("version", as_of_version)
            .filter("is_reviewed")
        )
        versioned_df = lookup_join(
            ratings_df,
            Lookup(lookup_df.drop("is_reviewed"), _BUSINESS_DAY_KEY),
            stored=True,
        )
        store.replace(FACT_RATING_AS_OF, versioned_df, inputs=input_versions)


def read_facts_as_of(store: TableStore) -> DataFrame:
    """Read the as-of facts, enriched with the name and location of their business version."""
    join_keys = ["business_id", "version"]
    versions_df = store.read(BUSINESS_HISTORY).select(
        *join_keys, "business_name", "city", "state"
    )
    enriched_df = lookup_join(
        store.read(FACT_RATING_AS_OF),
        Lookup(versions_df, join_keys, "left"),
        stored=True,
    )
    return enriched_df.select(
        *FACT_RATING_AS_OF.columns, "business_name", "city", "state"
    )


def _refresh_history(store: TableStore, ledger: Ledger) -> bool:
    """Refresh the history to the last committed step. Also recovers from an interrupted merge."""
    merged_step = (store.stamp(BUSINESS_HISTORY) or {}).get("step")
    if merged_step == ledger.last_step:
        return False
    daily_df = ledger.read(BUSINESS_DAY)
    if merged_step is None:
        history_df = _build_scd2_versions(daily_df)
    else:
        changed_ids_df = _distinct_business_ids(
            daily_df.filter(F.col("step") > merged_step)
        )
        unchanged_df = store.read(BUSINESS_HISTORY).join(
            changed_ids_df, "business_id", "left_anti"
        )
        history_df = unchanged_df.unionByName(
            _build_scd2_versions(
                daily_df.join(changed_ids_df, "business_id", "left_semi")
            )
        )
    store.replace(BUSINESS_HISTORY, history_df, step=ledger.last_step)
    return True


def _distinct_business_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize_if_large(df.select("business_id").distinct()))


def _latest_daily_documents(documents_df: DataFrame) -> DataFrame:
    latest_document = F.max(F.struct("valid_from", "line", *_TRACKED_COLUMNS)).alias(
        "document"
    )
    return (
        documents_df.groupBy(*_BUSINESS_DAY_KEY)
        .agg(latest_document)
        .select(*_BUSINESS_DAY_KEY, "document.*")
    )


def _build_scd2_versions(daily_df: DataFrame) -> DataFrame:
    # A step writes a daily row only if it supersedes earlier ones, so the highest step is current.
    latest_df = daily_df.groupBy(*_BUSINESS_DAY_KEY).agg(
        F.max_by(F.struct(*_TRACKED_COLUMNS), "step").alias("values")
    )
    date_window = Window.partitionBy("business_id").orderBy("date")
    lagged_df = latest_df.withColumn("before", F.lag("values").over(date_window))
    return lagged_df.filter("NOT values <=> before").select(
        "business_id",
        F.row_number().over(date_window).alias("version"),
        "values.*",
        F.col("date").alias("valid_from"),
        F.date_sub(F.lead("date").over(date_window), 1).alias("valid_to"),
    )
