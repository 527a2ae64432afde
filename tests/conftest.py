"""Fixtures shared by all tests."""

import pytest
from pyspark.sql import SparkSession

from cohortmill.session import build_session
from tests.support import LARGE_DATA_SETTINGS, settings
from tests.unruly import write_dataset

# The suite runs thousands of jobs too short to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def unruly_dataset(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("unruly"), seed=1)


@pytest.fixture(scope="session")
def empty_dataset(spark, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), seed=None)


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "at_scale"])
def any_scale(request):
    """Run a test once with the default settings and once with :func:`at_scale`."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")
