"""Freshness, latency and volume monitors for the event source."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from martwright.operators.sketches import find_heavy_hitters
from martwright.warehouse import monitoring
from martwright.warehouse.sources import RAW_EVENTS, UPLOAD_LOG

_END_OF_APRIL = datetime(2024, 5, 1)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for stale feeds as of the end of April.

    A feed is a (platform, event type) pair. Thresholds are 12 hours to warn and 24 hours to error.
    """
    return monitoring.check_freshness(
        RAW_EVENTS.read(spark, data_dir), as_of=_END_OF_APRIL
    )


def high_water_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many events a daily load with a strict high-water mark would silently skip."""
    return monitoring.skipped_by_daily_load(RAW_EVENTS.read(spark, data_dir))


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay per platform, to size the lookback window for incremental loads."""
    return monitoring.estimate_arrival_delays(RAW_EVENTS.read(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (user, event type) keys that account for more than 0.1% of source rows.

    These heavy hitters are usually shared or runaway accounts. They are detected with a sketch,
    but the reported counts are exact.
    """
    heavy_hitters = find_heavy_hitters(
        RAW_EVENTS.read(spark, data_dir), ["user_id", "event_type"], share=0.001
    )
    return heavy_hitters.withColumnRenamed("row_count", "estimated_rows")


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours whose row count is far above or below the platform's hourly baseline."""
    return monitoring.detect_volume_anomalies(RAW_EVENTS.read(spark, data_dir))


def upload_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outages, dips and spikes in the collector's upload log, before any event is loaded.

    Uploads are deduplicated by ID and counted in the hour they were first received.
    """
    receipt = struct("arrived_at", "platform", "event_rows")
    by_upload = UPLOAD_LOG.read(spark, data_dir).groupBy("upload_id")
    uploads = by_upload.agg(F.min(receipt).alias("first")).select("first.*")
    return monitoring.detect_volume_anomalies(uploads, rows_column="event_rows")
