import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gazelake.session import build_session
from tests.odd_study import write_edge_case_study


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_scale(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins disabled, so queries are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def stored_study() -> str:
    """Return the path to a realistic study dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small study dataset of edge cases and invalid data."""
    return write_edge_case_study(tmp_path_factory.mktemp("odd-study"))


@pytest.fixture(scope="session")
def empty_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a study dataset whose tables are empty."""
    return write_edge_case_study(tmp_path_factory.mktemp("empty-study"), empty=True)


@pytest.fixture(scope="session", params=["odd_study", "stored_study"])
def study(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
