"""Spark config fixtures for the corpus tests."""

import pytest

from tests.helpers import settings


@pytest.fixture
def unsplit_plans(spark):
    """Disable AQE and automatic broadcast joins to isolate the library's own skew handling."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield
