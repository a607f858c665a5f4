"""Shared pytest fixtures for the Spark session and data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from waypulse.session import build_session

# Tests run thousands of plans on small inputs, so the JVM's optimizing compiler would cost more than it saves.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g -XX:ReservedCodeCacheSize=512m"
    " -XX:+IgnoreUnrecognizedVMOptions -Djdk.lang.Process.launchMechanism=vfork"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {TEST_JVM_OPTIONS}",
            "spark.buffer.pageSize": "2m",
            # Disable checksum files, since Hadoop spawns a process for each local file it creates.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC, with a half-hour offset and DST, to expose session time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def inputs(tmp_path: Path) -> str:
    """Return a temporary path for a test's input data."""
    return str(tmp_path / "inputs")


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "output")


@pytest.fixture
def long_history(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every stored table as much larger than its incoming batches."""
    monkeypatch.setattr("waypulse.operators.history.LONG_HISTORY_BYTES", 0)
    monkeypatch.setattr("waypulse.operators.history.LONG_HISTORY_RATIO", 0)
