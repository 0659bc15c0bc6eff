"""Event-level tables, with one row per ingested event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.support import build_model


def events_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide table with event category and the user's plan and country as of event time."""
    return build_model(spark, data_dir, "events_enriched")


def event_properties_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table that flattens the JSON event properties into typed columns."""
    return build_model(spark, data_dir, "event_properties")


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deterministic 10% sample of the source, keeping each sampled user's full history."""
    return build_model(spark, data_dir, "user_sample")
