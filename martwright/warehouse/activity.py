"""Active user metrics by day, rolling window and cohort.

Every job first reduces events to one row per user per day or week. This limits skew, since even
the most active user then has at most one row per period.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from martwright.catalog.partitioning import date_of
from martwright.catalog.relations import Layout, Relation
from martwright.functions.times import is_on_dates, week_start
from martwright.operators.rollup import Rollup
from martwright.operators.sketches import group_for_partial_sketches
from martwright.plans.tables import overwrite_partitions, replace_table

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_PRECISION = 14

WEEKLY_USERS = Rollup(
    ("week_start", "platform"),
    {"events": F.sum, "sketch": hll_union_agg},
    partition_by=date_of("week_start", "week"),
)


def daily_counts(events: DataFrame) -> DataFrame:
    """Count rows and distinct users per date and platform."""
    return (
        events.filter(isnotnull("event_time"))
        .groupBy(to_date("event_time").alias("event_date"), "platform")
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
    )


def build_daily_counts(target: Relation, events: DataFrame, run: int) -> None:
    """Rebuild the daily counts table from all events, partitioned by date."""
    counts_df = daily_counts(events).withColumn("built_in_run", lit(run))
    replace_table(target, counts_df, Layout.of(counts_df, "event_date"))


def refresh_daily_counts(
    target: Relation, events: DataFrame, arrivals: DataFrame, run: int
) -> None:
    """Overwrite the date partitions affected by ``arrivals``, recomputing them from ``events``.

    If ``events`` has an ``event_date`` partition column, other dates are pruned. Otherwise this
    requires a full scan, because Spark cannot skip files on a ``TIMESTAMP_NTZ`` predicate.
    """
    # Collects at most one value per calendar day to the driver.
    dates_df = arrivals.select(to_date("event_time").alias("day")).dropna().distinct()
    date_column = "event_date" if "event_date" in events.columns else "event_time"
    affected_df = events.filter(
        is_on_dates(date_column, [row.day for row in dates_df.collect()])
    )
    counts_df = daily_counts(affected_df).withColumn("built_in_run", lit(run))
    overwrite_partitions(target, counts_df)


def rolling_users(events: DataFrame, windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Compute exact distinct user counts over trailing N-day windows for each date with events.

    A user is counted once per window, on their latest active day. That day remains the latest
    until the user is next active, so user counts per date and gap length are sufficient.
    """
    max_window = max(windows)
    user_days_df = (
        _filter_valid_events(events)
        .select("user_id", to_date("event_time").alias("day"))
        .distinct()
    )
    next_active_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    gaps_df = (
        user_days_df.withColumn(
            "gap", least(datediff(next_active_day, "day"), lit(max_window))
        )
        .groupBy("day", "gap")
        .agg(count("*").alias("users"))
    )
    window_counts = [
        F.sum(when(col("age") < days, col("users"))).alias(f"users_{days}d")
        for days in windows
    ]
    return (
        gaps_df.withColumn("age", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy(date_add("day", col("age")).alias("event_date"))
        .agg((F.min("age") == 0).alias("has_events"), *window_counts)
        .filter("has_events")
        .drop("has_events")
    )


def retention(*event_tables: DataFrame) -> DataFrame:
    """Compute weekly retention, grouping users into cohorts by their first active week."""
    user_week_dfs = [
        _filter_valid_events(events).select(
            "user_id", week_start("event_time").alias("week")
        )
        for events in event_tables
    ]
    cohort_week = F.min("week").over(Window.partitionBy("user_id"))
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    active_users_df = (
        reduce(DataFrame.unionByName, user_week_dfs)
        .distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"))
    )
    # Every user is active in their cohort's first week, so the maximum is the cohort size.
    return active_users_df.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_week"))
    ).withColumn("retention", col("active_users") / col("cohort_users"))


def weekly_user_sketches(events: DataFrame) -> DataFrame:
    """Build partial row counts and HLL user sketches per week and platform for ``WEEKLY_USERS``."""
    weekly_df = _filter_valid_events(events).withColumn(
        "week_start", week_start("event_time")
    )
    return group_for_partial_sketches(weekly_df, WEEKLY_USERS.keys).agg(
        count("*").alias("events"),
        hll_sketch_agg("user_id", _SKETCH_PRECISION).alias("sketch"),
    )


def estimate_users(sketches_df: DataFrame) -> DataFrame:
    """Replace each HLL sketch with its estimated distinct user count."""
    return sketches_df.withColumn("users", hll_sketch_estimate("sketch")).drop("sketch")


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.filter(isnotnull("user_id") & isnotnull("event_time"))
