import os
from pathlib import Path

import pytest

from tallyloom import settings
from tallyloom.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import write_tables

# Force every operator to use its execution strategy for very large inputs.
LARGE_DATA_SETTINGS = {
    settings.MAX_PATTERN_INDEX_BYTES.key: 0,
    settings.MAX_BROADCAST_BYTES.key: 0,
    settings.MAX_BROADCAST_KEYS.key: 0,
    settings.MAX_WINDOW_ROWS.key: 0,
    settings.MAX_TASK_LINKS.key: 0,
    settings.MAX_WHOLE_FILE_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": 8, "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings.overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(params=["small", "large"])
def either_strategy(request):
    """Run a test with both the small-input and the large-input execution strategies."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
