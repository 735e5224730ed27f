import shutil

import pytest

from starcast.plans.refresh import refresh_all
from starcast.session import build_session
from starcast.sources.staging import Staging
from starcast.sources.store import TableStore
from tests import awkward_data
from tests.support import STAGING_KINDS, sample_data_dir, write_staging


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a time zone with daylight saving time; results must not depend on it.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_staging(tmp_path_factory.mktemp("awkward"), **awkward_data.FEEDS)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_staging(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(params=STAGING_KINDS)
def staging_dir(request) -> str:
    """Parametrize a test over each kind of staging directory."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward_store(spark, awkward_dir, tmp_path_factory) -> TableStore:
    """Build all tables once from the edge-case feeds. Tests must treat this store as read-only."""
    shared_store = TableStore(spark, str(tmp_path_factory.mktemp("awkward-store")))
    refresh_all(Staging(spark, awkward_dir), shared_store)
    return shared_store


@pytest.fixture
def copy(awkward_store, store) -> TableStore:
    """Return a copy of `awkward_store` that a test can safely modify."""
    shutil.copytree(awkward_store.root, store.root)
    return store
