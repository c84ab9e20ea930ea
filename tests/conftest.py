import os
from pathlib import Path

import pytest

from tests import odd_tables
from tests.brute_force import ExpectedResults
from tests.helpers import write_tables
from vaxlake.session import build_session
from vaxlake.sources.lake import Lake

# Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[8]",
            "spark.default.parallelism": "4",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session", params=["medium", "odd"])
def data_dir(request):
    """Parametrize tests over the sample tables and the hand-built edge-case tables."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake_dir(tmp_path):
    # The space in the name checks that paths are not mistaken for percent-encoded URIs.
    return tmp_path / "the lake"


@pytest.fixture
def lake(spark, lake_dir):
    return Lake(spark, str(lake_dir))


@pytest.fixture(scope="session")
def expected(data_dir):
    return ExpectedResults(data_dir)
