"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from routecast import session_builder
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

# Tests run each plan once on small inputs, so the optimising JIT compiler is not worth its cost.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session whose time zone has a DST transition within the sample data.

    Results must not depend on the session time zone.
    """
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples):
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def small_sample(samples):
    return os.path.join(samples, "sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), routes=[], route_vertices=[])


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")
