"""Jobs that load the event table over successive runs, replaying the source in arrival order."""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, to_date

from martwright.catalog.relations import Layout, Relation
from martwright.catalog.scratch import scratch_schema
from martwright.errors import AmbiguousMergeError
from martwright.functions.times import week_start
from martwright.jobs.support import (
    LOAD_TIMES,
    START_OF_APRIL,
    build_model,
    copy_stored_events,
    new_relation,
    iter_cumulative_batches,
)
from martwright.operators.batches import iter_sorted_batches
from martwright.operators.reconcile import reconcile
from martwright.plans.compaction import compact, get_partition_stats
from martwright.plans.incremental import APPEND, DELETE_INSERT
from martwright.plans.tables import append_rows, replace_view
from martwright.session import checkpoint
from martwright.warehouse.events import (
    BY_EVENT_DATE,
    DELIVERY_ORDER,
    MERGE_NEWER_EVENTS,
    store_deduplicated,
    with_load_time,
)
from martwright.warehouse.project import EVENT_WAREHOUSE
from martwright.warehouse.sources import EVENT_COLUMNS, RAW_EVENTS, STORED_EVENTS

logger = logging.getLogger(__name__)


class _SimulatedInterrupt(KeyboardInterrupt):
    """Simulates a manual interrupt (Ctrl+C) that aborts a load without cleanup."""


def events_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge events that are newer than the event table's high-water mark.

    Replays three runs; ``load_run`` records the run that last wrote each row. Incremental runs skip
    events whose timestamp is null or at or before the high-water mark. A run with an ambiguous
    merge is logged and leaves the table unchanged.
    """
    table = new_relation(spark, "events")
    for run, source_df in iter_cumulative_batches(
        RAW_EVENTS.read(spark, data_dir), LOAD_TIMES
    ):
        try:
            MERGE_NEWER_EVENTS.load(
                table, with_load_time(source_df, lit(run).alias("load_run"))
            )
        except AmbiguousMergeError as exc:
            logger.warning("Run %s is refused. %s", run, exc)
    return table.read().select(*EVENT_COLUMNS, "load_run")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the incremental table against a full refresh to detect drift by event date."""
    full_refresh_df = RAW_EVENTS.read(spark, data_dir).select(*EVENT_COLUMNS)
    event_date = to_date("event_time").alias("event_date")
    return reconcile(full_refresh_df, events_incremental(spark, data_dir), event_date)


def events_lookback_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with a three-day lookback to capture late-arriving events, deduplicating by event id.

    For each event, the latest record within the lookback window replaces the existing row.
    """
    table = new_relation(spark, "events")
    config = replace(
        MERGE_NEWER_EVENTS, lookback=timedelta(hours=72), latest_by=DELIVERY_ORDER
    )
    events_with_id = (
        RAW_EVENTS.read(spark, data_dir).filter(isnotnull("event_id")).drop("platform")
    )
    for run, source_df in iter_cumulative_batches(events_with_id, LOAD_TIMES):
        config.load(table, _with_load_run(source_df, run))
    return table.read().select(*EVENT_COLUMNS, "load_run")


def events_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the incremental event table from the full source, discarding its existing rows."""
    table = copy_stored_events(spark, data_dir, "events_incremental")
    EVENT_WAREHOUSE.run(table.schema, data_dir, [table.name], full_refresh=True)
    return table.read().select(*EVENT_COLUMNS)


def events_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an event table that passes the key checks by keeping the latest record per event id.

    ``deliveries`` counts how many times each event was received. Rows with a null id are
    quarantined.
    """
    table = new_relation(spark, "events")
    store_deduplicated(table, RAW_EVENTS.read(spark, data_dir))
    return table.read()


def load_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event table and return counts showing whether all rows share one load timestamp."""
    return build_model(spark, data_dir, "events_incremental").agg(
        count("*").alias("row_count"),
        count("loaded_at").alias("stamped_rows"),
        count_distinct("loaded_at").alias("load_times"),
    )


def incremental_over_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert a model from a view to an incremental table, then append newer events to it."""
    target = new_relation(spark, "events")
    stored_events = STORED_EVENTS.register(scratch_schema(spark, "sources"), data_dir)
    replace_view(target, f"SELECT * FROM {stored_events}")
    config = replace(MERGE_NEWER_EVENTS, strategy=APPEND)
    for run, source_df in iter_cumulative_batches(
        RAW_EVENTS.read(spark, data_dir), [START_OF_APRIL]
    ):
        config.load(target, _with_load_run(source_df.select(*EVENT_COLUMNS), run))
    return target.read()


def incremental_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted load and report daily stats after each of four runs.

    The second run is interrupted after staging its batch. The third cleans up the leftover staging
    table and resumes from the target's high-water mark. The fourth is a no-op.
    """
    table = new_relation(spark, "events")
    config = replace(MERGE_NEWER_EVENTS, strategy=DELETE_INSERT)
    (_, initial_events), (_, all_events) = iter_cumulative_batches(
        RAW_EVENTS.read(spark, data_dir), [START_OF_APRIL]
    )
    runs = [
        (initial_events, None),
        (all_events, _raise_interrupt),
        (all_events, None),
        (all_events, None),
    ]

    run_stats = []
    for run, (source_df, audit) in enumerate(runs, start=1):
        with suppress(_SimulatedInterrupt):
            config.load(table, source_df.select(*EVENT_COLUMNS), audit=audit)
        run_stats.append(_snapshot_daily_stats(table, run))
    return reduce(DataFrame.unionByName, run_stats)


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files that weekly loads create in a table partitioned by event date.

    Late-arriving events add a file to many older partitions on every load. Returns per-date row
    and distinct id counts read after compaction, along with file counts before and after.
    """
    table = new_relation(spark, "events")
    events = RAW_EVENTS.read(spark, data_dir)
    table.create(Layout.of(events, BY_EVENT_DATE))
    for _, batch in iter_sorted_batches(
        events.withColumn("week", week_start("arrived_at")), "week"
    ):
        append_rows(table, batch)
    files_before = checkpoint(
        get_partition_stats(table).select("event_date", col("files").alias("before"))
    )
    compact(table)

    by_date = table.read(with_derived=True).groupBy("event_date")
    id_counts = by_date.agg(count_distinct("event_id").alias("ids"))
    stats_dfs = [get_partition_stats(table), id_counts, files_before]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), stats_dfs)
        .groupBy("event_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("ids").alias("distinct_ids"),
            F.sum("before").alias("files_before"),
            F.sum("files").alias("files_after"),
        )
    )


def _with_load_run(df: DataFrame, run: int) -> DataFrame:
    return df.withColumn("load_run", lit(run))


def _raise_interrupt(_: DataFrame) -> None:
    raise _SimulatedInterrupt


def _snapshot_daily_stats(table: Relation, run: int) -> DataFrame:
    """Checkpoint the table's daily stats before a later run replaces its files."""
    return checkpoint(
        table.read()
        .groupBy(lit(run).alias("after_run"), to_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_ids"),
        )
    )
