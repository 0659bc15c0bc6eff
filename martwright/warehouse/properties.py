"""Flatten JSON event properties and validate them against the tracking plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    map_keys,
    size,
    try_variant_get,
)

from martwright.functions.json_values import (
    is_missing_or_null,
    parse_json_object,
    json_number,
    json_string,
)
from martwright.operators.joins import LargeJoinSide


def flatten_properties(events: DataFrame) -> DataFrame:
    """Extract common properties into typed columns. Values of the wrong JSON type become null."""
    properties = col("members")
    channel = try_variant_get(properties["campaign"], "$.channel", "variant")
    return events.withColumn(
        "members", parse_json_object(col("event_properties"))
    ).select(
        "event_id",
        properties.isNotNull().alias("is_object"),
        array_size(map_keys(properties)).alias("key_count"),
        json_string(properties["screen"]).alias("screen"),
        json_string(channel).alias("campaign_channel"),
        json_number(properties["amount"]).alias("amount"),
    )


def count_missing_properties(events: DataFrame, tracking_plan: DataFrame) -> DataFrame:
    """Count unparseable payloads and missing or null values per event type and required key."""
    required_df = tracking_plan.select(
        "event_type",
        array_distinct(array_compact("required_keys")).alias("required_keys"),
    ).filter(size("required_keys") > 0)
    required_key = explode("required_keys").alias("required_key")

    properties = col("members")
    is_key_missing = properties.isNotNull() & is_missing_or_null(
        properties[col("required_key")]
    )
    counts_df = (
        LargeJoinSide(events, ["event_type"])
        .join(required_df)
        .withColumn("members", parse_json_object(col("event_properties")))
        .select("event_type", required_key, "members")
        .groupBy("event_type", "required_key")
        .agg(
            count("*").alias("events"),
            count_if(properties.isNull()).alias("unreadable_rows"),
            count_if(is_key_missing).alias("missing_rows"),
        )
    )
    rules_df = required_df.select("event_type", required_key)
    return rules_df.join(counts_df, rules_df.columns, "left").fillna(0)
