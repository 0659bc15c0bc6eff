"""Funnel analysis: each user's progress through an ordered sequence of steps."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, isnotnull, lit, when

from martwright.operators.joins import LargeJoinSide, total_bytes
from martwright.session import checkpoint_with_metrics

# Maps each step's event type to its output timestamp column, in funnel order.
PURCHASE_STEPS = {
    "view_item": "viewed_at",
    "add_to_cart": "carted_at",
    "begin_checkout": "checkout_at",
    "purchase": "purchased_at",
}


def funnel(events: DataFrame, steps: Mapping[str, str] = PURCHASE_STEPS) -> DataFrame:
    """Return when each user who entered the funnel first reached each step, in strict order.

    Each step joins to the previous step and takes the earliest later timestamp. This avoids
    collecting a user's events in a single task, and the source is scanned only once.
    """
    step_index = array_position(lit(list(steps)), col("event_type")) - 1
    step_events_df = events.filter(
        col("event_type").isin(*steps) & isnotnull("user_id") & isnotnull("event_time")
    ).select("user_id", step_index.alias("step"), "event_time")
    step_events_df, metrics = checkpoint_with_metrics(
        step_events_df, size=total_bytes(step_events_df.schema)
    )

    step_dfs = []
    for step in range(len(steps)):
        candidates_df = step_events_df.filter(col("step") == step)
        if step_dfs:
            candidates_df = LargeJoinSide(candidates_df, ["user_id"]).join(
                step_dfs[-1],
                size=metrics["size"],
                where=col("event_time") > col("reached_at"),
            )
        step_dfs.append(
            candidates_df.groupBy("user_id").agg(
                F.min("event_time").alias("reached_at")
            )
        )

    indexed_dfs = [df.withColumn("step", lit(step)) for step, df in enumerate(step_dfs)]
    step_timestamps = [
        F.min(when(col("step") == step, col("reached_at"))).alias(name)
        for step, name in enumerate(steps.values())
    ]
    return (
        reduce(DataFrame.unionByName, indexed_dfs)
        .groupBy("user_id")
        .agg(*step_timestamps, count("*").cast("int").alias("steps_reached"))
    )
