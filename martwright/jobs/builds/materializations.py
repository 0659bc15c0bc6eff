"""Table and view materializations, including hooks, persisted docs and pre-publish checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, to_date
from pyspark.sql.types import StructType

from martwright.catalog.docs import Docs, read_docs
from martwright.catalog.relations import VIEW, Layout
from martwright.catalog.scratch import scratch_schema
from martwright.jobs.support import (
    START_OF_APRIL,
    iter_incremental_batches,
    copy_stored_events,
    new_relation,
)
from martwright.operators.checks import NotNull, Unique, find_duplicate_values
from martwright.operators.joins import LargeJoinSide
from martwright.plans.incremental import APPEND, Incremental
from martwright.plans.model import Model
from martwright.plans.project import Project
from martwright.plans.publish import write_audit_publish
from martwright.plans.tables import append_rows, replace_table
from martwright.session import checkpoint, report_frame
from martwright.warehouse.events import KEY_CHECKS
from martwright.warehouse.sources import EVENT_BATCHES, RAW_EVENTS

_PURCHASES_SQL = """
    SELECT event_id, event_type, user_id, event_time, event_properties
    FROM {base}
    WHERE event_type = 'purchase'
"""

_AUDIT_COLUMNS = (
    "hook string, hook_no int, row_count bigint, last_loaded_at timestamp_ntz"
)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events to a table, then replace it with daily counts computed from that table.

    A plain overwrite would not work because it deletes the data the query is still reading.
    """
    table = new_relation(spark, "events")
    replace_table(table, RAW_EVENTS.read(spark, data_dir))
    daily_counts = (
        table.read()
        .groupBy(to_date("event_time").alias("event_date"), "platform")
        .agg(count("*").alias("row_count"), count("event_id").alias("events"))
    )
    replace_table(table, daily_counts)
    return table.read()


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a table with a purchases view that reflects appended rows without a rebuild."""
    target = copy_stored_events(spark, data_dir)
    base = target.schema.relation("base")
    (_, first_batch), (_, second_batch) = iter_incremental_batches(
        RAW_EVENTS.read(spark, data_dir), [START_OF_APRIL]
    )
    replace_table(base, first_batch)
    Model(target.name, _PURCHASES_SQL, reads=[base.name], materialized=VIEW).build(
        target.schema
    )
    append_rows(base, second_batch)
    return target.read()


def build_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with pre- and post-hooks that record the table's state in an audit table.

    The model's SQL header defines the batch. Only the two post-hooks see the appended rows.
    """
    table = copy_stored_events(spark, data_dir)
    audit_table = table.schema.relation("audit")
    audit_table.create(Layout(StructType.fromDDL(_AUDIT_COLUMNS)))
    model = Model(
        table.name,
        "SELECT * FROM {schema}.batch",
        reads=["event_batches"],
        materialized=Incremental(strategy=APPEND),
        pre_hooks=[_audit_hook("pre_1"), _audit_hook("pre_2")],
        header="""
            CREATE OR REPLACE VIEW {schema}.batch AS
            SELECT * FROM {event_batches} WHERE event_id IS NOT NULL
        """,
        post_hooks=[_audit_hook("post_1"), _audit_hook("post_2")],
    )
    Project([EVENT_BATCHES], [model]).run(table.schema, data_dir)
    return audit_table.read()


def persist_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a table with updated descriptions and return those persisted in the catalog."""
    draft_model = Model(
        "event_counts",
        "SELECT user_id, event_type, count(*) AS event_count FROM {raw_events} GROUP BY ALL",
        reads=["raw_events"],
        docs=Docs(
            "Draft", dict.fromkeys(["user_id", "event_type", "event_count"], "Draft")
        ),
    )
    final_docs = Docs(
        "Each user's events by type",
        {
            "user_id": "Who acted; null if anonymous",
            "event_count": "Rows, repeats included",
        },
    )
    schema = scratch_schema(spark, "described")
    for model in (draft_model, replace(draft_model, docs=final_docs)):
        Project([RAW_EVENTS], [model]).run(schema, data_dir)
    return read_docs(schema.relation(draft_model.name))


def checked_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run write-audit-publish on all events, then on those with a unique id, and report both runs.

    A candidate with duplicate or null ids is discarded, leaving the live table unchanged.
    """
    live_table = copy_stored_events(spark, data_dir)
    raw_events = RAW_EVENTS.read(spark, data_dir)
    duplicate_ids = checkpoint(find_duplicate_values(raw_events, "event_id"))
    events_with_id = LargeJoinSide(
        raw_events.filter(isnotnull("event_id")), ["event_id"]
    )

    report_rows = []
    for attempt, candidate in enumerate(
        [raw_events, events_with_id.missing_from(duplicate_ids)], start=1
    ):
        result = write_audit_publish(live_table, candidate, KEY_CHECKS)
        failures = result.failures(Unique.name), result.failures(NotNull.name)
        live_row_count = live_table.read().count()
        report_rows.append(
            (attempt, result.candidate_rows, *failures, result.passed, live_row_count)
        )
    return report_frame(
        spark,
        report_rows,
        "attempt int, candidate_rows bigint, repeated_ids bigint, null_ids bigint, "
        "published boolean, live_rows bigint",
    )


def _audit_hook(name: str) -> str:
    return f"""
        INSERT INTO {{schema}}.audit
        SELECT '{name}', (SELECT count(*) + 1 FROM {{schema}}.audit), count(*), max(loaded_at)
        FROM {{this}}
    """
