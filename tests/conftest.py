from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from datetime import date

import pytest
from pyspark.sql import SparkSession

from ledgerflow.session import build_session
from ledgerflow.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.helpers import LARGE_SCALE_CONF, settings, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session in a daylight saving time zone to catch time-zone-dependent results."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def as_at_scale(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["plain", "as_at_scale"])
def either_way(request: pytest.FixtureRequest) -> None:
    """Run the test once with the default config and once with the large-scale config."""
    if request.param != "plain":
        request.getfixturevalue(request.param)


@pytest.fixture
def warehouse_of(spark: SparkSession, tmp_path) -> Callable[..., Warehouse]:
    """Return a factory that writes the given source tables and builds a warehouse over them."""

    def build_warehouse(**tables) -> Warehouse:
        data_dir = write_sources(tmp_path / "sources", tables)
        return Warehouse(
            spark, data_dir, str(tmp_path / "warehouse"), "tester", date(2026, 1, 5)
        )

    return build_warehouse
