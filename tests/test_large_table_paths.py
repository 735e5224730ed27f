"""Test large-table code paths on small data by preventing dimension broadcasts."""

import re
import uuid
from pathlib import Path

import pytest

from starcast import model
from starcast.olap import queries as olap
from starcast.operators.sizing import BROADCAST_LIMIT
from starcast.plans import queries as loads
from starcast.quality.quarantine import rejected_lines
from starcast.sources.staging import Staging
from tests import awkward_data
from tests.support import (
    NO_BROADCAST_CONF,
    assert_sequential_ids,
    collect_multiset,
    get_physical_plan,
    settings,
    make_climate_feeds,
    write_staging,
)

LOW_BROADCAST_LIMIT_CONF = NO_BROADCAST_CONF | {BROADCAST_LIMIT: "50000"}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Stage the edge-case feeds, duplicating each JSON feed's first record to create hot keys."""
    feeds = {
        name: rows + rows[:1] * 500 if isinstance(rows[0], dict) else rows
        for name, rows in awkward_data.FEEDS.items()
    }
    return write_staging(tmp_path_factory.mktemp("skewed"), **feeds)


@pytest.fixture(scope="module")
def many_businesses_dir(tmp_path_factory) -> str:
    """Stage three months of reviews and enough businesses to exceed `LOW_BROADCAST_LIMIT_CONF`."""
    ids = [uuid.uuid4().hex for _ in range(6000)]
    return write_staging(
        tmp_path_factory.mktemp("businesses"),
        business=[
            {"business_id": business_id}
            for business_id in ids[10:] + [olap.FEATURED_BUSINESS]
        ],
        review=[
            {
                "review_id": business_id,
                "business_id": business_id,
                "date": f"2020-0{5 + i % 3}-01",
            }
            for i, business_id in enumerate([*ids, olap.FEATURED_BUSINESS])
        ],
        **make_climate_feeds(20200501, 20200601, 20200701),
    )


def test_validation_against_large_dimension_does_not_shuffle_raw_lines(
    spark, many_businesses_dir
):
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        rejected_df = rejected_lines(Staging(spark, many_businesses_dir))
        plan = get_physical_plan(rejected_df)
        assert collect_multiset(rejected_df, "reason") == {("unknown_business",): 10}
    assert any("stg_review" in file for file in rejected_df.inputFiles())
    assert not any("stg_business" in file for file in rejected_df.inputFiles())
    assert not re.search(r"\) Exchange\nInput .*(line|reviewjson)", plan)


def test_stored_facts_support_partition_pruning_and_shuffle_free_reports(
    spark, many_businesses_dir, store
):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(scratch_dir.rglob("*.parquet"))
    with settings(spark, LOW_BROADCAST_LIMIT_CONF):
        loads.warehouse_full_build(spark, many_businesses_dir, store.root)
        assert (
            set(scratch_dir.rglob("*.parquet")) <= files_before
        ), "finished scratch tables are freed"
        report_df = olap.report_business(spark, "no staging", store.root)
        assert report_df.count() == 1 and ") Exchange" not in get_physical_plan(
            report_df
        )
    assert_sequential_ids(store.read(model.FACT_RATING), "fact_id")

    for file in Path(store.path(model.FACT_RATING), "year=2020", "month=5").glob(
        "*.parquet"
    ):
        file.write_bytes(b"corrupted on purpose: the dice must not open this month")
    dice_df = olap.olap_dice(
        spark, "no staging", store.root, min_temperature=0, max_precipitation=9
    )
    assert collect_multiset(dice_df, "month") == {(6,): 1, (7,): 1}


def test_cube_pre_aggregates_before_expand(spark, awkward_store):
    plan = get_physical_plan(olap.olap_cube(spark, "no staging", awkward_store.root))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert "HashAggregate" in operators[: operators.index("Expand")]
