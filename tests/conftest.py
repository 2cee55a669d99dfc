"""Spark session and input data fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from smeltery.session import build_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.tied_tables import write_tied_tables

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        # Disable the C2 JIT compiler, which only slows down the many tiny jobs the tests run.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("tests", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session with auto-broadcast disabled, so that skewed keys are detected and split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(
        f"{data_root}/sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def tied_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tied_tables(f"{data_root}/sf0.001", tmp_path_factory.mktemp("tied"))


@pytest.fixture(scope="session")
def empty_dir(data_root: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_empty_tables(f"{data_root}/sf0.001", tmp_path_factory.mktemp("empty"))
