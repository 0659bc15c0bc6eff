"""Jobs that incrementally update derived tables from new events and extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from martwright.jobs.support import (
    LOAD_TIMES,
    MID_APRIL,
    iter_incremental_batches,
    build_model,
    new_relation,
)
from martwright.operators.rollup import Rollup
from martwright.plans.summaries import merge_into_summary
from martwright.warehouse.activity import build_daily_counts, refresh_daily_counts
from martwright.warehouse.events import SUMMARY, partial_summaries
from martwright.warehouse.sessions import update_sessions
from martwright.warehouse.sources import RAW_EVENTS

_LATE_APRIL = datetime(2024, 4, 25)


def event_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-user summary using only each run's new events.

    The result matches a full rebuild from the source. ``last_run`` records the run that last
    updated each group.
    """
    table = new_relation(spark, "event_summary")
    rollup = Rollup(SUMMARY.keys, {**SUMMARY.measures, "last_run": F.max})
    for run, batch in iter_incremental_batches(
        RAW_EVENTS.read(spark, data_dir), LOAD_TIMES
    ):
        partial_aggregates = partial_summaries(batch).withColumn("last_run", lit(run))
        merge_into_summary(table, partial_aggregates, rollup, run)
    return table.read()


def daily_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh daily counts, overwriting only the dates affected by new or late-arriving events.

    Distinct user counts are not additive, so those dates are recomputed from the full source.
    """
    table = new_relation(spark, "daily_counts")
    events = RAW_EVENTS.read(spark, data_dir)
    (_, first_batch), (_, second_batch) = iter_incremental_batches(
        events, [_LATE_APRIL]
    )
    build_daily_counts(table, first_batch, run=1)
    refresh_daily_counts(table, events, arrivals=second_batch, run=2)
    return table.read().select(
        "event_date", "platform", "events", "users", "built_in_run"
    )


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events incrementally, extending or merging existing sessions for late events.

    A session ends after more than 30 minutes of inactivity.
    """
    table = new_relation(spark, "sessions")
    for run, batch in iter_incremental_batches(
        RAW_EVENTS.read(spark, data_dir), [MID_APRIL]
    ):
        update_sessions(table, batch, run)
    return table.read().drop("session_month")


def snapshot_by_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 user history, adding a version whenever the update timestamp advances.

    This relies on the source application: changes that do not advance the timestamp are missed.
    """
    return build_model(spark, data_dir, "user_updates")


def snapshot_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 user history by comparing extracts, closing out deleted users' versions.

    No update timestamp is required, but each change is dated to the first extract that contains it.
    """
    return build_model(spark, data_dir, "user_history")
