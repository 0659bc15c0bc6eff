"""Jobs that replay the event source as a stream.

Rows are written unchanged to a landing directory in arrival order. The stream stops after
processing each batch of files and restarts from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog.relations import Relation
from martwright.jobs.support import MID_APRIL, iter_incremental_batches, new_relation
from martwright.streaming import sinks
from martwright.streaming.files import read_parquet_stream
from martwright.warehouse import events
from martwright.warehouse.sources import EVENT_COLUMNS, RAW_EVENTS


def stream_events_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every raw event to a table exactly once, across a stream restart."""
    return _replay_stream(
        spark, data_dir, [*EVENT_COLUMNS, "platform"], sinks.append_to
    )


def stream_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest record for each event, quarantining records with a null event ID."""

    def build_sink(stream: DataFrame, table: Relation) -> sinks.TableStream:
        quarantine = table.sibling(events.QUARANTINE_SUFFIX)
        return sinks.upsert_latest(
            stream,
            table,
            quarantine,
            ["event_id"],
            events.DELIVERY_ORDER,
            events.BY_EVENT_DATE,
        )

    return _replay_stream(spark, data_dir, EVENT_COLUMNS, build_sink)


def stream_high_water_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the events in each micro-batch that are newer than the table's high-water mark.

    This is the streaming version of the warehouse's event model. A stream cannot revisit a rejected
    batch, so when several source rows match an existing ID, the latest arrival is used. The table
    also stores the arrival time for this purpose. ``loaded_at`` is dropped from the result.
    """
    settings = replace(events.MERGE_NEWER_EVENTS, resolve_by=events.DELIVERY_ORDER)

    def build_sink(stream: DataFrame, table: Relation) -> sinks.TableStream:
        return sinks.load_into(
            events.with_load_time(stream, "arrived_at"), table, settings
        )

    return _replay_stream(spark, data_dir, EVENT_COLUMNS, build_sink).drop("loaded_at")


def stream_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the per-user event summary."""

    def build_sink(stream: DataFrame, table: Relation) -> sinks.TableStream:
        return sinks.summarize_into(
            events.partial_summaries(stream), table, events.SUMMARY
        )

    return _replay_stream(
        spark, data_dir, ["user_id", "event_type", "event_time"], build_sink
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts per platform, updating past hours as late events arrive."""

    def build_sink(stream: DataFrame, table: Relation) -> sinks.TableStream:
        partial_counts = events.partial_hourly_counts(stream)
        return sinks.summarize_into(partial_counts, table, events.HOURLY_COUNTS)

    return _replay_stream(
        spark, data_dir, ["event_id", "event_time", "platform"], build_sink
    )


def stream_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of duplicate and null event IDs, however far apart duplicates arrive.

    Every ID seen is kept in streaming state, so a micro-batch needs one lookup per ID and no scan
    of historical data.
    """

    def build_sink(stream: DataFrame, table: Relation) -> sinks.TableStream:
        return sinks.upsert_totals(
            events.find_key_violations(stream), table, ["event_id"]
        )

    return _replay_stream(spark, data_dir, ["event_id"], build_sink)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    build_sink: Callable[[DataFrame, Relation], sinks.TableStream],
) -> DataFrame:
    """Stream ``columns`` and ``arrived_at`` through a sink into a new table, and read it back."""
    table = new_relation(spark, "streamed")
    stream_dir = f"{table.schema.location}/stream-files"
    source = RAW_EVENTS.read(spark, data_dir).select(*columns, "arrived_at")
    for _, batch in iter_incremental_batches(source, [MID_APRIL]):
        batch.write.parquet(f"{stream_dir}/landing", mode="append")
        stream = read_parquet_stream(spark, f"{stream_dir}/landing", source.schema)
        build_sink(stream, table).catch_up(f"{stream_dir}/progress")
    return table.read()
