"""Load raw text data from the landing zone into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from martwright.catalog.relations import Layout, Relation
from martwright.functions.json_values import ALLOW_DUPLICATE_KEYS
from martwright.functions.types import to_spark_schema
from martwright.operators.columns import parse_columns
from martwright.plans.tables import replace_table, staged
from martwright.session import session_settings
from martwright.sources.csv_lines import LOADED, parse_csv_lines

PAYMENT_TYPES = {
    "user_ref": "SMALLINT",
    "amount": "NUMERIC(12,2)",
    "fx_rate": "FLOAT4",
    "currency": "VARCHAR(3)",
    "is_refund": "BOOLEAN",
    "billing_date": "DATE",
    "paid_at": "DATETIME",
    "client_time": "TIMESTAMP_TZ",
    "details": "VARIANT",
}

EXPORT_TYPES = {
    "event_id": "BIGINT",
    "event_type": "TEXT",
    "user_id": "BIGINT",
    "event_time": "TIMESTAMP_NTZ",
    "event_properties": "TEXT",
    "platform": "TEXT",
}


def load_payments(target: Relation, raw_df: DataFrame) -> None:
    """Write payments cast to their declared types, with a count of invalid values per row."""
    schema = to_spark_schema({"row_id": "BIGINT", **PAYMENT_TYPES}).add(
        "bad_values", "integer"
    )
    with session_settings(target.spark, ALLOW_DUPLICATE_KEYS):
        parsed_df = parse_columns(raw_df, to_spark_schema(PAYMENT_TYPES))
        replace_table(target, parsed_df, Layout(schema))


def load_export(target: Relation, quarantine: Relation, lines_df: DataFrame) -> None:
    """Load valid CSV lines as events and quarantine the rest with their position and reason.

    Lines are parsed only once. Both tables are overwritten, so the load is idempotent.
    """
    parsed_df = parse_csv_lines(lines_df, "line_text", to_spark_schema(EXPORT_TYPES))
    is_valid = col("status") == LOADED
    parsed_df = parsed_df.withColumn("line_text", when(~is_valid, col("line_text")))
    with staged(target, parsed_df) as (parsed_df, _):
        invalid_df = parsed_df.filter(~is_valid).select(
            *lines_df.columns, col("status").alias("reason")
        )
        replace_table(quarantine, invalid_df)
        replace_table(
            target, parsed_df.filter(is_valid).select("line_id", *EXPORT_TYPES)
        )
