"""Data quality checks that return their violations, and column profiling to help choose checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.checks import (
    find_null_rows,
    find_orphan_values,
    find_duplicate_values,
)
from martwright.operators.profile import profile_columns
from martwright.warehouse.monitoring import find_unaccepted_types
from martwright.warehouse.properties import count_missing_properties
from martwright.warehouse.sources import (
    RAW_EVENTS,
    STORED_EVENTS,
    TRACKING_PLAN,
    USER_EXTRACTS,
)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event ids that were delivered more than once."""
    return find_duplicate_values(RAW_EVENTS.read(spark, data_dir), "event_id")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored events with a null event id."""
    return find_null_rows(STORED_EVENTS.read(spark, data_dir), "event_id")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the event types in the raw events that the tracking plan does not accept."""
    return find_unaccepted_types(
        RAW_EVENTS.read(spark, data_dir), TRACKING_PLAN.read(spark, data_dir)
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orphan user ids that appear in events but not in any user extract."""
    events = RAW_EVENTS.read(spark, data_dir)
    users = USER_EXTRACTS.read(spark, data_dir)
    return find_orphan_values(
        events, "user_id", users, F.min("arrived_at").alias("first_arrived_at")
    )


def check_required_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events missing a JSON property that the tracking plan requires for their type."""
    events = RAW_EVENTS.read(spark, data_dir)
    tracking_plan = TRACKING_PLAN.read(spark, data_dir)
    return count_missing_properties(events, tracking_plan)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the event source to help choose keys and checks for a model."""
    return profile_columns(RAW_EVENTS.read(spark, data_dir))
