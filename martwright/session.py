"""Spark session helpers for configuration, checkpointing and observed metrics."""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from martwright.errors import MartwrightError


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise MartwrightError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute the named aggregates in the same pass."""
    observed_df, observation = observe(df, aggregates)
    return checkpoint(observed_df), observation.get


def observe(
    df: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach named aggregates to be computed during the DataFrame's next action."""
    observation = Observation()
    aliased_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return df.observe(observation, *aliased_exprs), observation


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def report_frame(
    spark: SparkSession, lines: Iterable[Sequence[Any]], columns: str
) -> DataFrame:
    """Create a DataFrame from report or catalog rows, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(columns)
    lines = list(lines)
    column_values = {
        name: [row[index] for row in lines] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)
