from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from feedloom.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A session whose time zone has DST and a half-hour offset, which must not affect results."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("feedloom-tests", "local[*,2]", settings)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The folder containing small, edge-case versions of the standard tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request: pytest.FixtureRequest, data_root: Path, awkward_dir: str) -> str:
    """Run a test against both the recorded traffic and the edge-case tables."""
    return str(data_root / "sf0.01") if request.param == "recorded" else awkward_dir


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE coalescing so small inputs span many shuffle partitions, as large tables do."""
    settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield
