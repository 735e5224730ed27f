import pytest

from tests.support import NO_BROADCAST_CONF, settings


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"])
def either_join(request, spark):
    """Run a test with broadcast joins enabled, then disabled to simulate large tables."""
    with settings(spark, request.param):
        yield
