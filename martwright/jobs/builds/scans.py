"""Scans of each model input type: a source, a table in another schema, a model, and the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog.scratch import scratch_schema
from martwright.jobs.support import build_model, copy_stored_events
from martwright.plans.incremental import DELETE_INSERT, Incremental
from martwright.plans.model import Model
from martwright.plans.project import Project
from martwright.sources.statements import (
    DOUBLE_QUOTED_IDENTIFIER_SETTINGS,
    run_statement,
)
from martwright.warehouse.project import EVENT_WAREHOUSE
from martwright.warehouse.sources import EVENT_BATCHES, STORED_EVENTS


def source_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event source by its logical name, with exactly its declared columns."""
    return EVENT_WAREHOUSE.sources["raw_events"].read(spark, data_dir)


def qualified_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load, querying a table in a read-only schema by its fully qualified name."""
    archive_table = STORED_EVENTS.register(scratch_schema(spark, "archive"), data_dir)
    return run_statement(
        spark,
        f"SELECT loaded_at, count(*) AS row_count FROM {archive_table} GROUP BY loaded_at",
    )


def ref_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user totals from the summary model, which in turn reads the staging view."""
    return build_model(spark, data_dir, "user_totals")


def target_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows past the high-water mark using a SQL model that queries its own target table.

    For an empty table the high-water mark defaults to a very early sentinel timestamp, so the
    filter remains a simple comparison that can be pushed down to the scan.
    """
    table = copy_stored_events(spark, data_dir)
    model = Model(
        table.name,
        "SELECT * FROM {event_batches}",
        reads=["event_batches"],
        materialized=Incremental("event_id", DELETE_INSERT),
        incremental_query="""
            SELECT * FROM {event_batches}
            WHERE "loaded_at" > (
                SELECT coalesce(max("loaded_at"), TIMESTAMP_NTZ '-9999-01-01') FROM {this}
            )
        """,
        settings=DOUBLE_QUOTED_IDENTIFIER_SETTINGS,
    )
    Project([EVENT_BATCHES], [model]).run(table.schema, data_dir)
    return table.read()
