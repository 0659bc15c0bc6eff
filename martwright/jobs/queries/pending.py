"""Queries that compare pending batches with the stored event table before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martwright.operators.joins import LargeJoinSide
from martwright.operators.previews import detect_changed_columns, preview_merge_actions
from martwright.warehouse.sources import EVENT_BATCHES, STORED_EVENTS

_CHANGE_FLAGS = {
    "type_changed": "event_type",
    "user_changed": "user_id",
    "time_changed": "event_time",
    "properties_changed": "event_properties",
}


def key_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target rows that the pending batches would replace."""
    target, batches = _read_target_and_batches(spark, data_dir)
    return LargeJoinSide(target, ["event_id"]).found_in(batches)


def key_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target-only and batch-only rows, using user ID and event ID as the join key."""
    target, batches = _read_target_and_batches(spark, data_dir)
    output_columns = ["event_id", "event_type", "user_id", "event_time", "loaded_at"]
    target_only, batch_only = [
        LargeJoinSide(df, ["user_id", "event_id"])
        .missing_from(other_df)
        .select(lit(side).alias("side"), *output_columns)
        for side, df, other_df in [
            ("stored", target, batches),
            ("batch", batches, target),
        ]
    ]
    return target_only.unionByName(batch_only)


def key_match_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge by classifying each batch row as an insert, update or conflict."""
    target, batches = _read_target_and_batches(spark, data_dir)
    batches = batches.select("batch_no", "event_id", "user_id")
    return preview_merge_actions(target, batches, ["event_id"], "batch_no")


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose values the pending batches change, flagging the changed columns."""
    target, batches = _read_target_and_batches(spark, data_dir)
    return detect_changed_columns(
        target, batches, ["event_id"], "batch_no", _CHANGE_FLAGS
    )


def _read_target_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return STORED_EVENTS.read(spark, data_dir), EVENT_BATCHES.read(spark, data_dir)
