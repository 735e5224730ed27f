"""Append-only fact table, loaded from review deliveries with stable surrogate keys."""

from pyspark.sql import DataFrame

from starcast.incremental import NAMESPACE
from starcast.incremental.ledger import Ledger
from starcast.model import Table
from starcast.operators.joins import Lookup, lookup_join
from starcast.operators.keys import number_days, number_rows
from starcast.operators.scratch import scratch_scope
from starcast.plans.facts import facts_without_fanout
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore

DATES = Table(
    NAMESPACE, "dim_date", "id bigint, date date, delivery int", partition_by="delivery"
)
FACTS = Table(
    NAMESPACE,
    "fact_rating",
    """fact_id bigint, review_id string, business_id string, date_id bigint,
       cool bigint, funny bigint, star bigint, useful bigint, delivery int""",
    sort_by=("business_id",),
    partition_by="delivery",
)
_LEDGER_NAME = "fact_deliveries"


def load_delivery(staging: Staging, store: TableStore, delivery: int) -> bool:
    """Append facts for the staged reviews, unless the delivery is already loaded.

    New facts and dates get the next available ids. Cost depends only on the delivery size, since
    existing facts are neither read nor rewritten. Returns whether the delivery was loaded.
    """
    ledger = open_fact_ledger(store)
    if delivery in ledger.steps:
        return False
    with scratch_scope():
        _, counts = write_facts(facts_without_fanout(staging), store, delivery)
    ledger.record(delivery, **counts)
    return True


def open_fact_ledger(store: TableStore) -> Ledger:
    return Ledger(store, _LEDGER_NAME)


def write_facts(
    ratings_df: DataFrame, store: TableStore, delivery: int
) -> tuple[DataFrame, dict]:
    """Write a delivery's facts and new date dimension rows without committing them.

    Returns the ratings with their `fact_id`, and the row counts to record in the ledger.
    """
    ledger = open_fact_ledger(store)
    prior_commits = list(map(ledger.details, ledger.steps))

    def next_id(count_key: str) -> int:
        return 1 + sum(commit[count_key] for commit in prior_commits)

    facts_df = number_rows(ratings_df, "fact_id", next_id("fact_count"))
    new_dates_df = (
        facts_df.select("date").distinct().join(ledger.read(DATES), "date", "left_anti")
    )
    day_count = store.replace_partition(
        DATES, delivery, number_days(new_dates_df, "id", next_id("day_count"))
    )
    keyed_df = lookup_join(
        facts_df, Lookup(_read_date_dimension(ledger, delivery), "date"), stored=True
    )
    fact_count = store.replace_partition(
        FACTS, delivery, keyed_df.select(*FACTS.columns[:-1])
    )
    return facts_df, {"fact_count": fact_count, "day_count": day_count}


def read_committed_facts(store: TableStore) -> DataFrame:
    """Read the facts from all committed deliveries, joined to the date dimension on `date_id`."""
    ledger = open_fact_ledger(store)
    facts_df = lookup_join(
        ledger.read(FACTS), Lookup(_read_date_dimension(ledger), "date_id"), stored=True
    )
    key_columns = ("fact_id", "delivery", "review_id", "business_id", "date_id", "date")
    return facts_df.selectExpr(*key_columns, "cool", "funny", "star", "useful")


def _read_date_dimension(ledger: Ledger, *extra_steps: int) -> DataFrame:
    return ledger.read(DATES, *extra_steps).selectExpr("id AS date_id", "date")
