import os
from pathlib import Path

import pytest

from fitloom.operators.joins import BROADCAST_LIMIT_CONF_KEY
from fitloom.session import build_session
from tests.odd_rows import write_edge_case_tables
from tests.support import settings

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    # The suite runs thousands of tiny queries, for which the JVM's optimizing JIT compiler costs more than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_root, tmp_path_factory):
    """Provide the smallest dataset with edge-case rows added."""
    return write_edge_case_tables(
        data_root / "sf0.001", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root):
    """Provide a dataset large enough for meaningful held-out accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture
def out(tmp_path):
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def many_tasks(spark):
    """Disable AQE coalescing so that small data stays in eight partitions and groups span tasks, as on a cluster."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def nothing_is_small(spark, many_tasks):
    """Disable broadcast joins to exercise the code paths for large tables."""
    with settings(
        spark,
        {BROADCAST_LIMIT_CONF_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield
