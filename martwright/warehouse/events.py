"""Load, deduplicate and aggregate the event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, when

from martwright.catalog.partitioning import bucket_of, date_of
from martwright.catalog.relations import Relation
from martwright.functions.times import hour_start, load_time, shift_time
from martwright.operators.checks import NotNull, Unique
from martwright.operators.latest import deduplicate_mostly_unique
from martwright.operators.rollup import Rollup
from martwright.plans.incremental import Incremental
from martwright.plans.publish import write_audit_publish
from martwright.plans.tables import replace_table
from martwright.warehouse.sources import EVENT_COLUMNS

QUARANTINE_SUFFIX = "_quarantine"
KEY_CHECKS = (Unique("event_id"), NotNull("event_id"))

# Deduplication keeps the latest row per event by arrival time; the other columns only break ties.
TIE_BREAKERS = ("event_time", "user_id", "event_type", "event_properties")
DELIVERY_ORDER = ("arrived_at", *TIE_BREAKERS)

BY_EVENT_DATE = date_of("event_time", "event_date")
# Together with ``with_load_time``, this defines the incremental event model shared by projects,
# jobs and streams.
MERGE_NEWER_EVENTS = Incremental(
    "event_id", high_water="event_time", partition_by=BY_EVENT_DATE
)

SUMMARY = Rollup(
    ("user_id", "event_type"),
    {"event_count": F.sum, "first_event_time": F.min, "last_event_time": F.max},
    partition_by=bucket_of(["user_id"]),
)
HOURLY_COUNTS = Rollup(
    ("hour_start", "platform"),
    {"events": F.sum, "late_events": F.sum},
    partition_by=date_of("hour_start", "event_date"),
)


def with_load_time(events: DataFrame, *extra: Column | str) -> DataFrame:
    """Select the event columns and any ``extra`` columns, and add a ``loaded_at`` timestamp.

    If the source has an ``event_date`` column, it is kept so the load can prune older partitions.
    """
    partition_columns = [name for name in events.columns if name == BY_EVENT_DATE.name]
    return events.select(
        *EVENT_COLUMNS, load_time().alias("loaded_at"), *extra, *partition_columns
    )


def for_later_load(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Prepare an incremental load, excluding null event times unless the target is empty.

    A target with only null event times has no high-water mark and would reload them on every run.
    """
    return with_load_time(
        events if stored.isEmpty() else events.filter(isnotnull("event_time"))
    )


def partial_summaries(events: DataFrame) -> DataFrame:
    """Map each event to a partial aggregate, so merging into a summary table takes one shuffle."""
    return events.select(
        *SUMMARY.keys,
        lit(1).alias("event_count"),
        col("event_time").alias("first_event_time"),
        col("event_time").alias("last_event_time"),
    )


def summarize(events: DataFrame) -> DataFrame:
    """Return the row count and the first and last event time per user and event type."""
    return SUMMARY.total(partial_summaries(events))


def partial_hourly_counts(events: DataFrame) -> DataFrame:
    """Map timestamped events to partial hourly total and late counts. Null IDs count as zero."""
    has_id = isnotnull("event_id")
    is_late = col("arrived_at") > shift_time("event_time", 1, "hour")
    return events.filter(isnotnull("event_time")).select(
        hour_start("event_time").alias("hour_start"),
        "platform",
        has_id.cast("int").alias("events"),
        (has_id & is_late).cast("int").alias("late_events"),
    )


def find_key_violations(events: DataFrame) -> DataFrame:
    """Return one row per duplicate event ID, plus one row summarizing any null IDs."""
    key_stats_df = events.groupBy("event_id").agg(
        count("*").alias("row_count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    check_name = when(isnull("event_id"), NotNull.name).otherwise(Unique.name)
    violations_df = key_stats_df.filter(isnull("event_id") | (col("row_count") > 1))
    return violations_df.select(check_name.alias("check_name"), "*")


def store_deduplicated(target: Relation, events: DataFrame) -> None:
    """Write the latest delivery of each event, publishing the table only if the key checks pass.

    Rows with a null event ID are written to a sibling quarantine table.
    """
    replace_table(target.sibling(QUARANTINE_SUFFIX), events.filter(isnull("event_id")))
    valid_df = events.filter(isnotnull("event_id")).select(*EVENT_COLUMNS, "arrived_at")
    deduped_df = deduplicate_mostly_unique(
        valid_df, ["event_id"], DELIVERY_ORDER, count_as="deliveries"
    )
    write_audit_publish(target, deduped_df, KEY_CHECKS).require_passed()
