"""Shared Spark session and data directory fixtures for testing the built-in jobs."""

import os

import pytest

from lakesluice.session import get_local_session
from tests.odd_tables import write_edge_case_tables
from tests.support import FakeStreamSource, require_generated_dir

# "handmade" is built by the tests; other names are directories under TEST_DATA_DIR.
_DATA_SETS = os.environ.get("TEST_DATA_SETS", "handmade,sf0.001").split(",")


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone whose half-hour offset and DST must not affect results."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.memory": "3g",
        # The tests run many tiny jobs, too short to benefit from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseSerialGC"
        ),
    }
    session = get_local_session(4, settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def handmade_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("handmade"))


@pytest.fixture(scope="session", params=_DATA_SETS)
def data_dir(request, handmade_dir) -> str:
    if request.param == "handmade":
        return handmade_dir
    return require_generated_dir(request.param)


@pytest.fixture
def inbox(spark, tmp_path) -> FakeStreamSource:
    return FakeStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
