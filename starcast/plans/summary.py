"""Aggregate fact table for queries that do not need business or review ids.

Facts with the same date, weather, star rating and votes are grouped into one weighted row. The
table scales with the cardinality of those columns, not the review count, and gives identical results.
"""

from pyspark.sql import DataFrame

from starcast import model
from starcast.functions import weighted
from starcast.model import Table
from starcast.plans.facts import staged_facts, stored_facts
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore

RATING_SUMMARY = Table(
    model.WAREHOUSE_NAMESPACE,
    "rating_summary",
    """date date, temperature_min bigint, temperature_max bigint, temperature_normal_min bigint,
       temperature_normal_max bigint, precipitation bigint, precipitation_normal bigint,
       star bigint, cool bigint, funny bigint, useful bigint, copies bigint""",
    sort_by=("date",),
)


def write_summary(store: TableStore) -> None:
    """Overwrite the summary, recording the fact table version it was built from."""
    input_versions = store.input_versions(RATING_SUMMARY, [model.FACT_RATING])
    grain = [column for column in RATING_SUMMARY.columns if column != "copies"]
    summary_df = (
        stored_facts(store).groupBy(grain).agg(weighted.count().alias("copies"))
    )
    store.replace(RATING_SUMMARY, summary_df, inputs=input_versions)


def read_summary_or_facts(store: TableStore) -> DataFrame:
    """Read the summary if it is up to date, otherwise fall back to the stored facts."""
    is_current = store.is_current(RATING_SUMMARY) and store.is_current(
        model.FACT_RATING
    )
    return store.read(RATING_SUMMARY) if is_current else stored_facts(store)


def facts_without_ids(
    staging: Staging, store_dir: str | None, *vote_columns: str
) -> DataFrame:
    """Like `rating_facts`, for analyses that use neither business nor review ids."""
    if store_dir:
        return read_summary_or_facts(TableStore(staging.spark, store_dir))
    return staged_facts(staging, *vote_columns)
