import os
from pathlib import Path

import pytest

from chatsieve.plans.lookups import BROADCAST_LIMIT_SETTING
from chatsieve.session import build_session
from tests import parallel
from tests.awkward import generate_edge_case_tables
from tests.support import settings, write_tables


def pytest_addoption(parser):
    cores = os.cpu_count() or 1
    parser.addoption(
        "--processes", type=int, default=min(cores // 2, 4), help="to share the tests"
    )


def pytest_configure(config):
    config.pluginmanager.register(parallel.create_plugin(config))


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "chatsieve tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Tune for thousands of tiny jobs: use small memory pages and cache generated code.
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Hide this package from Python workers to simulate a cluster where it is not installed.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            # A large, fractional UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Set the broadcast thresholds so that no policy table is broadcast."""
    limits = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, limits):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("without_broadcasts")
