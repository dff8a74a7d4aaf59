"""Shared fixtures for the SparkSession and the test data directories."""

import os

import hypothesis
import pytest
from tests.helpers import LARGE_INPUT_CONF, settings
from wardlight.session import build_session

hypothesis.settings.register_profile("repeatable", derandomize=True, deadline=None)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_tables():
    """Return the path to the sample dataset with about 400 patients."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def larger_tables():
    """Return the path to the sample dataset with about 4,000 patients, enough to train models."""
    return data_folder("sf0.1")


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths intended for a cluster."""
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run a test twice: with the default config and with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
