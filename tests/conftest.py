"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from scorewright import workspace
from tests.odd_tables import write_empty_tables, write_edge_case_tables

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Deliberately use a non-UTC time zone: results must not depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Tests run many short queries, which are fastest with only the C1 JIT compiler.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_files(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], set[Path]]:
    """Return a function that lists only this session's files in the shared directory."""
    workspace.shared_folder(spark)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(checkpoint_dir))
    return lambda: {path for path in checkpoint_dir.rglob("*") if path.is_file()}


def standard_tables_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return standard_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return standard_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))
