import os
import threading
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from boxreel.session import get_session
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, STAGE_ATTEMPTS, configured, write_tables

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that retries failed tasks once and mounts the test directories on ViewFS, which only Spark can access."""
    spark_conf = {
        "spark.stage.maxConsecutiveAttempts": str(STAGE_ATTEMPTS),
        "spark.hadoop.fs.viewfs.mounttable.remote.link./tests": tmp_path_factory.getbasetemp().as_uri(),
    }
    session = get_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def remote(tmp_path) -> str:
    """Return a ViewFS URI for ``tmp_path`` that only Spark can access."""
    return f"viewfs://remote/tests/{tmp_path.name}"


@pytest.fixture(params=["local", "remote"])
def address(request, tmp_path, remote) -> str:
    return remote if request.param == "remote" else str(tmp_path)


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def losing_shuffle_files(spark):
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_outputs() -> None:
        for _ in range(STAGE_ATTEMPTS // 2):
            if stop_event.wait(0.3):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return a directory of generated tables with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the generated tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small, handcrafted edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        **{name: [] for name in make_edge_case_tables()},
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables(request) -> str:
    """Parametrize over the three dataset directories. The edge-case dataset exercises the large-table code paths."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)
