import os
from pathlib import Path

import pytest

from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.session import build_session
from tests.awkward import write_edge_case_recording
from tests.support import STATE_ON_HEAP

SHORT_RUN_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small local SparkSession in a non-UTC time zone, since results must not depend on the time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": " ".join(SHORT_RUN_JVM_OPTIONS),
    }
    session = build_session(local_cores=3, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a realistic sample recording."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of recordings")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write a synthetic edge-case recording and return its path."""
    return write_edge_case_recording(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark):
    return FleetWarehouse.fresh(spark, STATE_ON_HEAP)
