"""Shared pytest fixtures for the Spark session and test tables."""

from __future__ import annotations

import os

import pytest

from feedgauge import ParquetWarehouse
from feedgauge.session import session_builder
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("feedgauge-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        # The tests run many tiny jobs, for which the optimizing JIT costs more than it saves.
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        # The logs span a DST transition in this time zone, which must not affect any result.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(spark, tmp_path_factory):
    """Return a factory that builds a warehouse from rows keyed by table name."""
    return lambda **tables: ParquetWarehouse(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **tables)
    )
