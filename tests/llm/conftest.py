import pytest
from hypothesis import settings

from tests import support

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture
def tiny_batches(spark):
    """Limit Arrow batches to three rows so that tests exercise batch boundaries."""
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield
