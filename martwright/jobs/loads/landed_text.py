"""Jobs that load raw text data into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.jobs.support import new_relation
from martwright.sources.csv_lines import LOADED
from martwright.warehouse.events import QUARANTINE_SUFFIX
from martwright.warehouse.landing import EXPORT_TYPES, load_export, load_payments
from martwright.warehouse.sources import EXPORT_LINES, REVENUE_EVENTS


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw payments to their declared types. The JSON details are stored but not returned."""
    table = new_relation(spark, "payments")
    load_payments(table, REVENUE_EVENTS.read(spark, data_dir))
    return table.read().drop("details")


def csv_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports and report every line as either loaded or quarantined with a reason."""
    table = new_relation(spark, "exported_events")
    quarantine_table = table.sibling(QUARANTINE_SUFFIX)
    load_export(table, quarantine_table, EXPORT_LINES.read(spark, data_dir))
    loaded_df = table.read().select(
        "line_id", lit(LOADED).alias("status"), *EXPORT_TYPES
    )
    quarantined_df = quarantine_table.read().select(
        "line_id", col("reason").alias("status")
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
