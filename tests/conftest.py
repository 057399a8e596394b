"""Shared test fixtures. TEST_DATA_DIR must point to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import odd_fleet
from volute.operators import lookups, neighbours, series
from volute.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a Spark session in a time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_fleet() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory) -> str:
    return odd_fleet.write_tables(
        tmp_path_factory.mktemp("awkward"), **odd_fleet.build_all_tables()
    )


@pytest.fixture
def tiny_limits(monkeypatch) -> None:
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    monkeypatch.setattr(series, "MIN_SLICE_ROWS", 2)
    monkeypatch.setattr(lookups, "LOCAL_BYTES", 64)
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 64)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(neighbours, "N_PROBES", 2)
    monkeypatch.setattr(neighbours, "TASK_POINTS", 64)
    monkeypatch.setattr(neighbours, "SAMPLES_PER_CELL", 4)
