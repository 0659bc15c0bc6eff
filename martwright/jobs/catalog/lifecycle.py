"""DDL jobs (create, truncate, rename, drop) that report the resulting catalog state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from martwright.catalog.relations import TABLE, VIEW, Schema
from martwright.catalog.scratch import scratch_schema
from martwright.jobs.support import copy_stored_events
from martwright.plans.tables import replace_table, replace_view
from martwright.session import report_frame
from martwright.warehouse.sources import EVENT_BATCHES, RAW_EVENTS, STORED_EVENTS

_SCHEMA_STATS_COLUMNS = "is_present boolean, relations bigint, stored_rows bigint"


def drop_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a view, a table and two nonexistent relations, then report which relations remain."""
    history = copy_stored_events(spark, data_dir, "history")
    pending, recent, report, absent = map(
        history.schema.relation, ["pending", "recent", "report", "absent"]
    )
    replace_table(pending, EVENT_BATCHES.read(spark, data_dir))
    for view in (recent, report):
        replace_view(view, f"SELECT * FROM {history}")

    recent.drop(VIEW)
    for table in (pending, pending, absent):
        table.drop()

    report_rows = [
        (r.name, True, r.read().count()) if r.exists() else (r.name, False, None)
        for r in (history, pending, recent, report, absent)
    ]
    return report_frame(
        spark, report_rows, "relation_name string, is_present boolean, row_count bigint"
    )


def truncate_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the event table and report its row count and columns before and after."""
    table = copy_stored_events(spark, data_dir)

    def get_table_stats() -> tuple[int, str]:
        return table.read().count(), ",".join(table.read().columns)

    stats_before = get_table_stats()
    table.truncate()
    report_rows = [("before", *stats_before), ("after", *get_table_stats())]
    return report_frame(
        spark, report_rows, "step string, row_count bigint, column_names string"
    )


def rename_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Swap in a new table by renaming it, and move the old one to an archive schema."""
    live = copy_stored_events(spark, data_dir, "live")
    main_schema = live.schema
    archive_schema = scratch_schema(spark, "archive").create()
    incoming, previous, draft = map(
        main_schema.relation, ["incoming", "previous", "draft"]
    )
    replace_table(incoming, RAW_EVENTS.read(spark, data_dir))

    live.rename(previous)
    incoming.rename(live)
    replace_view(draft, f"SELECT * FROM {live} WHERE user_id IS NOT NULL")
    draft.rename(main_schema.relation("report"))
    previous.rename(archive_schema.relation(previous.name))

    relation_stats = [
        relation.read().agg(
            lit(role).alias("schema_role"),
            lit(relation.name).alias("relation_name"),
            lit(relation.kind()).alias("relation_type"),
            count("*").alias("row_count"),
            count_distinct("event_id").alias("distinct_ids"),
        )
        for role, schema in [("main", main_schema), ("archive", archive_schema)]
        for relation in schema.relations()
    ]
    return reduce(DataFrame.unionByName, relation_stats)


def create_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the same schema before each of two loads, preserving any existing tables."""
    schema = scratch_schema(spark, "landing")
    report_rows = [("absent", *_get_schema_stats(schema))]
    for source in (STORED_EVENTS, EVENT_BATCHES):
        replace_table(
            schema.create().relation(source.name), source.read(spark, data_dir)
        )
        report_rows.append((source.name, *_get_schema_stats(schema)))
    return report_frame(spark, report_rows, f"step string, {_SCHEMA_STATS_COLUMNS}")


def drop_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop a non-empty schema, cascading to its table and view."""
    table = copy_stored_events(spark, data_dir)
    replace_view(table.sibling("_view"), f"SELECT * FROM {table}")
    stats_before = _get_schema_stats(table.schema)
    table.schema.drop()
    report_rows = [
        ("before", *stats_before),
        ("after", *_get_schema_stats(table.schema)),
    ]
    return report_frame(spark, report_rows, f"step string, {_SCHEMA_STATS_COLUMNS}")


def schema_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate two schemas, rerun create on both, then drop one twice and recreate it empty."""
    prod = scratch_schema(spark, "prod")
    dev = scratch_schema(spark, "dev")
    report_rows = []

    def record_stats(stage: int) -> None:
        report_rows.extend(
            [
                (stage, "prod", *_get_schema_stats(prod)),
                (stage, "dev", *_get_schema_stats(dev)),
            ]
        )

    replace_table(prod.create().relation("events"), STORED_EVENTS.read(spark, data_dir))
    replace_table(dev.create().relation("batches"), EVENT_BATCHES.read(spark, data_dir))
    replace_view(dev.relation("pending"), f"SELECT * FROM {dev.relation('batches')}")
    record_stats(1)
    prod.create()
    dev.create()
    record_stats(2)
    dev.drop()
    dev.drop()
    record_stats(3)
    dev.create()
    record_stats(4)
    return report_frame(
        spark, report_rows, f"stage int, schema_role string, {_SCHEMA_STATS_COLUMNS}"
    )


def _get_schema_stats(schema: Schema) -> tuple[bool, int, int]:
    if not schema.exists():
        return False, 0, 0
    relations = schema.relations()
    return (
        True,
        len(relations),
        sum(r.read().count() for r in relations if r.kind() == TABLE),
    )
