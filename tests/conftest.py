import os
import uuid
from pathlib import Path

import pytest

from strataweave.session import build_session
from strataweave.sinks.layers import Warehouse
from strataweave.sinks.scratch import Scratch
from tests.hostile import write_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, settings, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # On tiny tables, the JVM's optimising compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Some tests simulate shuffle file loss far more often than the default limit allows.
            "spark.stage.maxConsecutiveAttempts": "100",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("hostile"), seed=2)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "hostile_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / f"lake_{uuid.uuid4().hex[:8]}")


@pytest.fixture
def warehouse(spark, output_dir) -> Warehouse:
    return Warehouse(spark, output_dir)


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_tables:
        yield scratch_tables


@pytest.fixture
def as_if_large(spark):
    """Simulate large tables by disabling broadcast joins and shuffle partition coalescing."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield
