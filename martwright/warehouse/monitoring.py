"""Event source monitors for freshness, latency, volume and tracking plan compliance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    hour,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lead,
    lit,
    median,
    sequence,
    sqrt,
    timestamp_add,
    to_date,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from martwright.functions.times import (
    interval_literal,
    hour_start,
    timestamp_literal,
    seconds_between,
    shift_time,
)
from martwright.operators.checks import value_counts
from martwright.operators.sketches import group_for_partial_sketches
from martwright.session import checkpoint

# A KLL sketch of this size uses about 200 KB and has a worst-case rank error of about 1 in 3,000.
_SKETCH_SIZE = 8192

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826


def check_freshness(
    events: DataFrame,
    as_of: datetime,
    warn_after: timedelta = timedelta(hours=12),
    error_after: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return a freshness status per platform and event type, based on the last arrival time."""

    def is_stale(max_age: timedelta) -> Column:
        return col("last_arrived_at") < timestamp_literal(as_of - max_age)

    status = (
        when(is_stale(error_after), "error")
        .when(is_stale(warn_after), "warn")
        .otherwise("pass")
    )
    return (
        events.groupBy("platform", "event_type")
        .agg(
            F.count("*").alias("row_count"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .withColumn("status", status)
    )


def find_unaccepted_types(events: DataFrame, tracking_plan: DataFrame) -> DataFrame:
    """Return the observed event types that are ``retired`` or ``unplanned``."""
    observed_df = value_counts(
        events,
        "event_type",
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    reason = when(isnull("is_active"), "unplanned").when(~col("is_active"), "retired")
    return (
        observed_df.join(
            tracking_plan.select("event_type", "is_active"), "event_type", "left"
        )
        .select("event_type", reason.alias("reason"), *observed_df.columns[1:])
        .filter(isnotnull("reason"))
    )


def skipped_by_daily_load(events: DataFrame) -> DataFrame:
    """Count the rows per arrival date that a strict high-water mark would load or skip."""
    arrivals_df = events.select(
        to_date("arrived_at").alias("arrival_date"), "event_time"
    )

    # The unpartitioned window and the broadcast both hold only one row per calendar day.
    prior_days = Window.orderBy("arrival_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_df = (
        arrivals_df.groupBy("arrival_date")
        .agg(F.max("event_time").alias("newest"))
        .select("arrival_date", F.max("newest").over(prior_days).alias("high_water"))
    )
    event_time = col("event_time")
    high_water = col("high_water")
    return (
        arrivals_df.join(broadcast(high_water_df), "arrival_date")
        .groupBy("arrival_date", "high_water")
        .agg(
            F.count("*").alias("arrived_rows"),
            count_if(high_water.isNull() | (event_time > high_water)).alias(
                "loaded_rows"
            ),
            count_if(event_time == high_water).alias("tied_rows"),
            count_if(event_time < high_water).alias("late_rows"),
            count_if(high_water.isNotNull() & event_time.isNull()).alias(
                "untimed_rows"
            ),
        )
    )


def estimate_arrival_delays(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of event-to-arrival delay per platform, in seconds."""
    delay = seconds_between("event_time", "arrived_at")
    timestamped_df = events.filter(isnotnull("event_time"))
    partial_sketch = kll_sketch_agg_double(delay, _SKETCH_SIZE).alias("kll")
    merged_sketch = kll_merge_agg_double("kll", _SKETCH_SIZE).alias("kll")
    sketches_df = (
        group_for_partial_sketches(timestamped_df, ["platform"])
        .agg(F.count("*").alias("events"), partial_sketch)
        .groupBy("platform")
        .agg(F.sum("events").alias("events"), merged_sketch)
    )
    quantiles = {
        f"p{p}": kll_sketch_get_quantile_double("kll", lit(p / 100))
        for p in percentiles
    }
    return sketches_df.withColumns(quantiles).drop("kll")


def detect_volume_anomalies(
    events: DataFrame,
    threshold: float = 4.0,
    retired_after: timedelta = timedelta(days=7),
    rows_column: str | None = None,
) -> DataFrame:
    """Score hourly volume from each platform's first arrival to the source's last arrival.

    The baseline is the same platform and hour of day, with weekdays and weekends kept separate.
    It uses the median and median absolute deviation (MAD), which are robust to outliers. A
    square-root transform stabilizes the variance across volumes, and ``score`` is the resulting
    robust z-score. Hours beyond ``threshold`` are ``low`` or ``high``; the rest are ``normal``.
    A platform with no further arrivals is marked ``retired`` once ``retired_after`` has elapsed,
    and that trailing period of inactivity is excluded from its baseline.

    ``rows_column`` holds the row count per arrival for pre-aggregated input, such as an upload log.
    """
    hourly_df = _count_hourly_arrivals(
        events, zeroifnull(rows_column) if rows_column else lit(1)
    )
    baseline_window = Window.partitionBy("platform", "hour_of_day", "is_weekend")
    retires_at = col("last_active") + interval_literal(retired_after)
    is_inactive = (col("hour_start") > col("last_active")) & (
        retires_at < col("last_hour")
    )

    def baseline_median(value: Column) -> Column:
        return zeroifnull(median(when(~is_inactive, value)).over(baseline_window))

    def anscombe(count: Column) -> Column:
        """Apply the Anscombe transform, giving Poisson arrival counts roughly unit variance."""
        return 2 * sqrt(count / col("rows_per_arrival") + 3 / 8)

    robust_stddev = greatest(
        baseline_median(F.abs("excess")) * _MAD_TO_STDDEV, lit(1.0)
    )
    status = (
        when(col("hour_start") > retires_at, "retired")
        .when(col("score") < -threshold, "low")
        .when(col("score") > threshold, "high")
        .otherwise("normal")
    )
    return (
        hourly_df.withColumn("hour_of_day", hour("hour_start"))
        .withColumn("is_weekend", weekday(to_date("hour_start")) >= 5)
        .withColumn("expected_rows", baseline_median(col("arrived_rows")))
        .withColumn(
            "excess", anscombe(col("arrived_rows")) - anscombe(col("expected_rows"))
        )
        .withColumn("score", col("excess") / robust_stddev)
        .withColumn("status", status)
        .select(
            "platform", "hour_start", "arrived_rows", "expected_rows", "score", "status"
        )
    )


def _count_hourly_arrivals(events: DataFrame, row_count: Column) -> DataFrame:
    """Sum arrived rows per platform and hour, zero-filling subsequent hours with no arrivals."""
    counts_df = checkpoint(
        events.groupBy("platform", hour_start("arrived_at").alias("hour")).agg(
            F.sum(row_count).alias("rows"),
            F.sum(row_count.cast("double") * row_count).alias("squares"),
        )
    )
    window = Window.partitionBy("platform")
    gap_end = coalesce(
        shift_time(lead("hour").over(window.orderBy("hour")), -1), "last_hour"
    )
    # The row-weighted mean arrival size sets the scale of random variation in row counts.
    rows_per_arrival = try_divide(
        F.sum("squares").over(window), F.sum("rows").over(window)
    )
    gap_hours = (seconds_between("hour", "until") / 3600).cast("int")
    return (
        counts_df.withColumn("last_hour", counts_df.agg(F.max("hour")).scalar())
        .withColumn("until", gap_end)
        .withColumn("last_active", F.max("hour").over(window))
        .withColumn("rows_per_arrival", greatest(rows_per_arrival, lit(1.0)))
        .withColumn("later", explode(sequence(lit(0), gap_hours)))
        .withColumn("hour_start", timestamp_add("HOUR", "later", "hour"))
        .withColumn("arrived_rows", when(col("later") == 0, col("rows")).otherwise(0))
    )
