"""Jobs that run, test and document the core event models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from martwright.catalog.relations import Relation
from martwright.catalog.scratch import scratch_schema
from martwright.jobs.support import build_model
from martwright.warehouse.project import CORE_MODELS, EVENT_WAREHOUSE

_CORE_MODEL_NAMES = [model.name for model in CORE_MODELS]

# Maps each aggregate model to the column that holds its per-row event count.
_EVENT_COUNT_COLUMNS = {
    "stg_event_summary": "event_count",
    "top_platform_events": "events",
}


def project_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four core models twice and report their relation types, row and event counts.

    The second run demonstrates idempotency: it leaves the results unchanged.
    """
    schema = scratch_schema(spark, "project")
    EVENT_WAREHOUSE.run(schema, data_dir, _CORE_MODEL_NAMES)
    EVENT_WAREHOUSE.run(schema, data_dir, _CORE_MODEL_NAMES)
    return reduce(
        DataFrame.unionByName,
        [_summarize_relation(schema.relation(name)) for name in _CORE_MODEL_NAMES],
    )


def project_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the incremental event table and return the results of its declared checks."""
    schema = scratch_schema(spark, "project")
    EVENT_WAREHOUSE.run(schema, data_dir, ["events_incremental"])
    return EVENT_WAREHOUSE.test(schema, data_dir, ["events_incremental"])


def project_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four core models and generate their data dictionary from the live catalog."""
    schema = scratch_schema(spark, "project")
    EVENT_WAREHOUSE.run(schema, data_dir, _CORE_MODEL_NAMES)
    return EVENT_WAREHOUSE.docs(schema).drop("table_database", "table_schema")


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the event source as a staging view for downstream models."""
    return build_model(spark, data_dir, "stg_events")


def staged_events_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a view of 1,000 arbitrary events as a cheap preview of a large source."""
    return build_model(spark, data_dir, "stg_events_preview")


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of event counts and first and last timestamps per user and event type.

    Null user ids and event types form their own groups, so the counts sum to the source row count.
    """
    return build_model(spark, data_dir, "stg_event_summary")


def top_platform_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of the 100 most frequent (platform, event type) pairs.

    Rows with a null event id are not counted. Ties are broken by platform, then type, ascending.
    """
    return build_model(spark, data_dir, "top_platform_events")


def _summarize_relation(relation: Relation) -> DataFrame:
    count_column = _EVENT_COUNT_COLUMNS.get(relation.name)
    event_count = coalesce(F.sum(count_column), lit(0)) if count_column else count("*")
    return relation.read().agg(
        lit(relation.name).alias("model"),
        lit(relation.kind()).alias("relation_type"),
        count("*").alias("row_count"),
        event_count.alias("events_covered"),
    )
