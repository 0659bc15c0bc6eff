"""Shared job helpers for creating scratch tables and splitting sources into load batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.catalog.relations import Relation
from martwright.catalog.scratch import scratch_schema
from martwright.functions.times import timestamp_literal
from martwright.plans.tables import replace_table
from martwright.warehouse.project import EVENT_WAREHOUSE
from martwright.warehouse.sources import STORED_EVENTS

# Cutoffs for loads that ran while data was still arriving. A final load sees the full source.
START_OF_APRIL = datetime(2024, 4, 1)
MID_APRIL = datetime(2024, 4, 16)
LOAD_TIMES = (START_OF_APRIL, MID_APRIL)

Runs = Iterator[tuple[int, DataFrame]]


def new_relation(spark: SparkSession, name: str) -> Relation:
    """Return a reference to a relation in a new, empty scratch schema."""
    return scratch_schema(spark, name).create().relation(name)


def copy_stored_events(
    spark: SparkSession, data_dir: str, name: str = "events"
) -> Relation:
    """Copy the stored events into a new table, since the source is read-only."""
    table = new_relation(spark, name)
    replace_table(table, STORED_EVENTS.read(spark, data_dir))
    return table


def build_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build a warehouse model and its upstream dependencies, and return the model's rows."""
    schema = scratch_schema(spark, name)
    EVENT_WAREHOUSE.run(schema, data_dir, [name])
    return schema.relation(name).read()


def iter_cumulative_batches(events: DataFrame, cutoffs: Sequence[datetime]) -> Runs:
    """Yield 1-based run numbers with the rows that arrived before each cutoff, then all rows."""
    for run_number, cutoff in enumerate(cutoffs, start=1):
        yield run_number, events.filter(col("arrived_at") < timestamp_literal(cutoff))
    yield len(cutoffs) + 1, events


def iter_incremental_batches(events: DataFrame, cutoffs: Sequence[datetime]) -> Runs:
    """Yield 1-based run numbers with the rows that arrived since the previous run."""
    for run_number, batch in iter_cumulative_batches(events, cutoffs):
        if run_number > 1:
            batch = batch.filter(
                col("arrived_at") >= timestamp_literal(cutoffs[run_number - 2])
            )
        yield run_number, batch
