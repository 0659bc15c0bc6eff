"""Sessionization: group each user's events into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnotnull, to_date, trunc

from martwright.catalog.commits import recover_interrupted_write
from martwright.catalog.relations import Layout, Relation
from martwright.functions.times import interval_literal, timestamp_literal
from martwright.operators.joins import LargeJoinSide, total_bytes
from martwright.plans.tables import replace_table, rewrite_rows, staged

DEFAULT_GAP = timedelta(minutes=30)


def sessions(events: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Return one row per session. Inactivity longer than ``gap`` starts a new session."""
    return _merge_spans(_aggregate_spans(events, gap), gap)


def update_sessions(
    target: Relation, new_events: DataFrame, run: int, gap: timedelta = DEFAULT_GAP
) -> None:
    """Incrementally merge one run's events into a session table. Idempotent per run.

    A late-arriving event may extend an existing session or merge two of them. Earlier events are
    not reread: each existing session is treated as one span. The table is partitioned by month,
    and only affected partitions are rewritten.
    """
    recover_interrupted_write(target)
    if not target.exists():
        initial_sessions = _with_session_month(sessions(new_events, gap))
        replace_table(
            target,
            initial_sessions,
            Layout.of(initial_sessions, "session_month").after_run(run),
        )
        return
    if target.layout().has_run(run):
        return

    spans = _aggregate_spans(new_events, gap)
    with staged(target, spans, {"size": total_bytes(spans.schema[:2])}) as (
        spans,
        metrics,
    ):
        lookback_start = F.min("session_start") - interval_literal(gap)
        user_lookbacks = spans.groupBy("user_id").agg(lookback_start.alias("reach"))

        def join_lookbacks(existing: DataFrame, how: str) -> DataFrame:
            in_lookback = col("session_end") >= col("reach")
            return LargeJoinSide(existing, ["user_id"]).join(
                user_lookbacks, how, size=metrics["size"], where=in_lookback
            )

        def get_affected_spans(existing: DataFrame) -> DataFrame:
            return join_lookbacks(existing, "left_semi").unionByName(
                _with_session_month(spans)
            )

        def merge_sessions(existing: DataFrame) -> DataFrame:
            merged = _with_session_month(
                _merge_spans(get_affected_spans(existing), gap)
            )
            return join_lookbacks(existing, "left_anti").unionByName(merged)

        rewrite_rows(target, merge_sessions, affected=get_affected_spans, run=run)


def _aggregate_spans(events: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each user's events into fixed time buckets of length ``gap``.

    Events in a bucket always share a session. Partial aggregation runs before the shuffle, so even
    for hot users the downstream window holds one row per bucket: 48 a day for the default gap.
    """
    bucket_seconds = gap // timedelta(seconds=1)
    if bucket_seconds < 1:
        raise ValueError("The gap between sessions must be at least a second")
    seconds = (col("event_time") - timestamp_literal(datetime.min)).cast("bigint")
    return (
        events.filter(isnotnull("user_id") & isnotnull("event_time"))
        .groupBy("user_id", floor(seconds / bucket_seconds).alias("stretch"))
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            count("*").alias("events"),
            count_if(col("event_type") == "purchase").alias("purchases"),
        )
        .drop("stretch")
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's spans that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("session_start") > max_previous_end + interval_literal(gap)
    return (
        spans.withColumn("follows_pause", is_new_session)
        .withColumn("session_no", count_if("follows_pause").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("purchases").alias("purchases"),
        )
        .drop("session_no")
    )


def _with_session_month(spans: DataFrame) -> DataFrame:
    return spans.withColumn("session_month", trunc(to_date("session_start"), "month"))
