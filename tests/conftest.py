import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from gaugeflow.runtime import session_builder, session_settings
from tests.awkward_data import write_edge_case_tables
from tests.building import SMALL_LIMITS_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session in a non-UTC time zone with DST, since results must not depend on either."""
    session = (
        session_builder("gaugeflow-tests")
        .master("local[4]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def recorded() -> str:
    """Return the directory of the smallest recorded dataset."""
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def recorded_fleet() -> str:
    """Return the directory of a recorded dataset with enough sensors to evaluate a model."""
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with hot keys, ties, nulls and unusual text."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def tight_limits(spark) -> Iterator[None]:
    with session_settings(spark, SMALL_LIMITS_CONF):
        yield


@pytest.fixture(params=["recorded", "awkward"])
def folder(request) -> str:
    """Parametrize over recorded data with default limits and edge-case data with small limits."""
    if request.param == "awkward":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)


def _test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
