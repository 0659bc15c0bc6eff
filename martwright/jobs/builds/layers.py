"""Multi-layer projects with per-layer schemas or data quality gates."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit, zeroifnull

from martwright.catalog.relations import TABLE, VIEW, Relation
from martwright.catalog.scratch import scratch_schema
from martwright.jobs.support import new_relation
from martwright.operators.checks import Unique, find_duplicate_values
from martwright.operators.joins import LargeJoinSide
from martwright.plans.model import Defaults, Model
from martwright.plans.project import Project
from martwright.session import checkpoint
from martwright.warehouse.events import KEY_CHECKS, summarize
from martwright.warehouse.sources import RAW_EVENTS, TRACKING_PLAN, USER_EXTRACTS

_LAYERS = {
    "staging": Defaults(schema="{schema}_staging"),
    "marts": Defaults(materialized=TABLE, schema="{schema}_marts"),
}
_LAYERED_MODELS = (
    Model("stg_events", "SELECT * FROM {raw_events}", ["raw_events"], group="staging"),
    Model(
        "stg_event_summary",
        summarize,
        ["stg_events"],
        materialized=TABLE,
        group="staging",
    ),
    Model(
        "user_categories",
        """
        SELECT user_id, category, sum(event_count) AS event_count
        FROM {stg_event_summary} LEFT JOIN {tracking_plan} USING (event_type)
        GROUP BY user_id, category
        """,
        reads=["stg_event_summary", "tracking_plan"],
        alias="fct_user_categories",
        group="marts",
    ),
    Model(
        "category_totals",
        "SELECT category, sum(event_count) AS event_count FROM {user_categories} GROUP BY category",
        reads=["user_categories"],
        materialized=VIEW,
        group="marts",
    ),
)

_GATED_EVENTS = Model(
    "events", "SELECT * FROM {raw_events}", ["raw_events"], checks=KEY_CHECKS
)
_GATED_MODELS = (
    Model("summary", summarize, ["events"]),
    Model(
        "users",
        """
        SELECT DISTINCT * FROM {user_extracts}
        WHERE extracted_on = (SELECT max(extracted_on) FROM {user_extracts})
        """,
        reads=["user_extracts"],
        checks=[Unique("user_id")],
    ),
    Model("plans", lambda users: users.groupBy("plan_name").count(), ["users"]),
    Model(
        "activity",
        """
        SELECT user_id, plan_name, event_count
        FROM (SELECT user_id, sum(event_count) AS event_count FROM {summary} GROUP BY user_id)
        JOIN {users} USING (user_id)
        """,
        reads=["summary", "users"],
    ),
)


def project_layered_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging and marts in separate schemas from a catalog table and external files.

    Returns one summary row per relation built. All relations cover the same number of events.
    """
    landing_table = new_relation(spark, "landed_events")
    spark.catalog.createTable(
        str(landing_table), RAW_EVENTS.path(data_dir), RAW_EVENTS.format
    )
    sources = [
        replace(RAW_EVENTS, table=str(landing_table)),
        replace(TRACKING_PLAN, location=TRACKING_PLAN.path(data_dir)),
    ]
    schema = scratch_schema(spark, "layered")
    Project(sources, _LAYERED_MODELS, Defaults(materialized=VIEW), _LAYERS).run(
        schema, data_dir
    )
    summaries = [
        _summarize_relation(layer, relation)
        for layer in _LAYERS
        for relation in schema.beside(f"_{layer}").relations()
    ]
    return reduce(DataFrame.unionByName, summaries)


def project_gated_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a project with data quality gates, then fix the failed model and retry.

    The raw events fail their key checks, so the first attempt skips all downstream models. The
    retry keeps only events with a unique, non-null ID and does not rebuild completed models.
    """
    schema = scratch_schema(spark, "gated")
    sources = [RAW_EVENTS, USER_EXTRACTS]
    fixed_model = replace(_GATED_EVENTS, query=_exclude_null_and_duplicate_ids)
    initial_df = Project(sources, [_GATED_EVENTS, *_GATED_MODELS]).build(
        schema, data_dir
    )
    retry_df = Project(sources, [fixed_model, *_GATED_MODELS]).build(
        schema, data_dir, retry=True
    )
    return initial_df.unionByName(retry_df).drop("reason")


def _exclude_null_and_duplicate_ids(events: DataFrame) -> DataFrame:
    duplicate_ids = checkpoint(find_duplicate_values(events, "event_id"))
    return LargeJoinSide(
        events.filter(isnotnull("event_id")), ["event_id"]
    ).missing_from(duplicate_ids)


def _summarize_relation(layer: str, relation: Relation) -> DataFrame:
    df = relation.read()
    num_events = (
        zeroifnull(F.sum("event_count")) if "event_count" in df.columns else count("*")
    )
    return df.agg(
        lit(layer).alias("schema_role"),
        lit(relation.name).alias("relation_name"),
        lit(relation.kind()).alias("relation_type"),
        count("*").alias("row_count"),
        num_events.alias("events_covered"),
    )
