"""Row-level event queries: projections, filters, derived columns and sorting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, to_date

from martwright.catalog.scratch import scratch_schema
from martwright.functions.text import concat_literal, equals_ignoring_case
from martwright.functions.times import seconds_between, shift_time
from martwright.operators.high_water import HighWaterMark
from martwright.operators.ordering import with_row_numbers
from martwright.sources.statements import run_statement
from martwright.warehouse.sources import RAW_EVENTS, STORED_EVENTS

_EXPORT_ORDER = ("event_time", "event_id", "user_id", "event_type")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw event with its event date and arrival delay in seconds."""
    return RAW_EVENTS.read(spark, data_dir).select(
        "event_id",
        "platform",
        to_date("event_time").alias("event_date"),
        seconds_between("event_time", "arrived_at").alias("delay_seconds"),
    )


def filter_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select purchases on mobile platforms and application errors on any platform."""
    is_mobile = equals_ignoring_case("platform", "ios", "android")
    is_purchase = col("event_type") == "purchase"
    is_error = equals_ignoring_case("event_type", "app_error")
    return RAW_EVENTS.read(spark, data_dir).filter((is_mobile & is_purchase) | is_error)


def high_water_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw events past the high-water mark, which the next load would pick up."""
    high_water_mark = HighWaterMark.of(
        STORED_EVENTS.read(spark, data_dir), "event_time"
    )
    return high_water_mark.rows_past(RAW_EVENTS.read(spark, data_dir))


def timestamp_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift event times by minute, hour, day and month intervals."""
    return RAW_EVENTS.read(spark, data_dir).select(
        "event_id",
        "event_time",
        shift_time("event_time").alias("plus_hour"),
        shift_time("event_time", -90, "minute").alias("minus_90_minutes"),
        shift_time("event_time", 7, "day").alias("plus_7_days"),
        shift_time("event_time", 1, "month").alias("plus_month"),
        shift_time("event_time", -1, "month").alias("minus_month"),
    )


def string_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version event types with a suffix, and namespace them with a prefix."""
    return RAW_EVENTS.read(spark, data_dir).select(
        "event_id",
        "event_type",
        concat_literal("event_type", "_v2").alias("appended"),
        concat_literal("event_type", "app's:", "prepend").alias("prepended"),
    )


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers by event time, for an ordered export.

    Ties are broken by event ID, user ID and event type. Nulls sort last.
    """
    events = RAW_EVENTS.read(spark, data_dir).select(*_EXPORT_ORDER)
    return with_row_numbers(events, [asc_nulls_last(name) for name in _EXPORT_ORDER])


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview up to 100 arbitrary rows of a query result, as a SQL console does."""
    table = STORED_EVENTS.register(scratch_schema(spark, "sources"), data_dir)
    return run_statement(spark, f"SELECT * FROM {table}", limit=100)
