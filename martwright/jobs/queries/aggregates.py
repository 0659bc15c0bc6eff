"""Aggregate queries over events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lower, upper, when

from martwright.catalog.scratch import scratch_schema
from martwright.functions.text import recode
from martwright.functions.times import seconds_between
from martwright.operators.high_water import HighWaterMark
from martwright.sources.statements import run_statement
from martwright.warehouse.events import summarize
from martwright.warehouse.sources import RAW_EVENTS, STORED_EVENTS

_RECENT_EVENTS_OF_TWO_TYPES = """
    SELECT user_id, event_type, count(*) AS events, max(event_time) AS last_event_time
    FROM IDENTIFIER(:source)
    WHERE event_type IN (:one_type, :other_type) AND event_time >= :since
    GROUP BY user_id, event_type
"""

_PLATFORM_GROUPS = {"mobile": ["ios", "android"], "computer": ["web", "desktop"]}


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's recent purchases and editor's picks with a parameterized query."""
    source = RAW_EVENTS.register(scratch_schema(spark, "sources"), data_dir)
    parameters = {
        "source": str(source),
        "one_type": "purchase",
        "other_type": "editor's_pick",
        "since": datetime(2024, 3, 16),
    }
    return run_statement(spark, _RECENT_EVENTS_OF_TWO_TYPES, parameters)


def recode_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by platform group and uppercased event type."""
    platform_group = recode("platform", _PLATFORM_GROUPS, fallback=lower("platform"))
    # Pre-aggregate so case is normalized once per distinct pair rather than once per event.
    return (
        RAW_EVENTS.read(spark, data_dir)
        .groupBy("platform", "event_type")
        .count()
        .groupBy(
            platform_group.alias("platform_group"),
            upper("event_type").alias("type_upper"),
        )
        .agg(F.sum("count").alias("row_count"))
    )


def case_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the event types that clients send with inconsistent casing."""
    return (
        RAW_EVENTS.read(spark, data_dir)
        .groupBy("event_type")
        .count()
        .groupBy(upper("event_type").alias("type_upper"))
        .agg(
            F.min(lower("event_type")).alias("type_lower"),
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
        )
        .filter(col("spellings") > 1)
    )


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events by platform and arrival delay bucket."""
    delay = seconds_between("event_time", "arrived_at")
    delay_bucket = (
        when(delay < 0, "clock_ahead")
        .when(delay <= 3600, "within_an_hour")
        .when(delay <= 86400, "within_a_day")
        .when(delay.isNotNull(), "later")
        .otherwise("untimed")
    )
    return (
        RAW_EVENTS.read(spark, data_dir)
        .groupBy("platform", delay_bucket.alias("punctuality"))
        .agg(count("*").alias("row_count"))
    )


def grouped_count_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored event table by user and event type, without writing the result."""
    return summarize(STORED_EVENTS.read(spark, data_dir))


def grouped_count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null event IDs, user IDs and event times by platform and event type."""
    return (
        RAW_EVENTS.read(spark, data_dir)
        .groupBy("platform", "event_type")
        .agg(
            count("event_id").alias("with_id"),
            count("user_id").alias("with_user"),
            count("event_time").alias("with_time"),
        )
    )


def global_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored event table's high-water mark and last load time (both null if empty)."""
    return STORED_EVENTS.read(spark, data_dir).agg(
        F.max("event_time").alias("high_water"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def global_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw events newer than the stored event table's high-water mark."""
    high_water_mark = HighWaterMark.of(
        STORED_EVENTS.read(spark, data_dir), "event_time"
    )
    pending_events = high_water_mark.rows_past(RAW_EVENTS.read(spark, data_dir))
    return pending_events.agg(count("*").alias("waiting_rows"))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by raw event count, breaking ties by ascending user ID."""
    return (
        RAW_EVENTS.read(spark, data_dir)
        .filter(isnotnull("user_id"))
        .groupBy("user_id")
        .agg(count("*").alias("row_count"))
        .orderBy(desc("row_count"), "user_id")
        .limit(100)
    )
