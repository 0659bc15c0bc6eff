"""Shared fixtures: a session-scoped SparkSession and an empty schema for each test."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from martwright import Relation, Schema
from martwright.operators.joins import BROADCAST_LIMIT_SETTING
from martwright.session import report_frame, session_settings
from martwright.warehouse.sources import RAW_EVENTS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with task retries and a non-UTC time zone, which must not affect results."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.codegen.cache.maxEntries", "3000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a DDL schema."""
    return partial(report_frame, spark)


@pytest.fixture(scope="session")
def deliveries(frame: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Return a factory that builds raw events from dicts, with defaults for omitted columns."""

    def build(*rows: dict) -> DataFrame:
        records = [{"arrived_at": datetime(2024, 1, 1), **row} for row in rows]
        values = [[row.get(name) for name in RAW_EVENTS.columns] for row in records]
        return frame(values, RAW_EVENTS.schema.toDDL())

    return build


@pytest.fixture
def eight_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE so shuffle partitions are not coalesced and row distribution can be checked."""
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


@pytest.fixture
def schema(spark: SparkSession, tmp_path: Path) -> Iterator[Schema]:
    work_schema = Schema(spark, "work", str(tmp_path)).create()
    yield work_schema
    for suffix in ("", "_sources", "_builds", "_marts"):
        work_schema.beside(suffix).drop()


@pytest.fixture
def table(schema: Schema) -> Relation:
    return schema.relation("things")


@pytest.fixture(params=["broadcast", "salted"])
def either_join(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    """Run a test with broadcast joins, then with broadcasting disabled to force salted joins."""
    no_broadcast_settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(
        spark, no_broadcast_settings if request.param == "salted" else {}
    ):
        yield
