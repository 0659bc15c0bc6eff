"""Jobs that apply batches of restated events to the event table with each incremental strategy.

The batches in ``event_batches`` touch nearly every date in the target, so partitioning would not
reduce the data rewritten. Their target tables are unpartitioned and written once per batch. See
``partitioned_merge`` for batches that touch only a few dates.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, isnull, lit

from martwright.catalog.relations import Layout
from martwright.errors import AmbiguousMergeError
from martwright.functions.times import load_time
from martwright.functions.types import to_spark_schema
from martwright.jobs.support import copy_stored_events, new_relation
from martwright.operators.batches import iter_sorted_batches
from martwright.plans.incremental import APPEND, DELETE_INSERT, MERGE, Incremental
from martwright.plans.tables import append_rows, replace_table, staged
from martwright.session import checkpoint, report_frame
from martwright.warehouse.events import (
    BY_EVENT_DATE,
    MERGE_NEWER_EVENTS,
    QUARANTINE_SUFFIX,
    TIE_BREAKERS,
)
from martwright.warehouse.sources import EVENT_BATCHES, EVENT_CORRECTIONS, STORED_EVENTS

logger = logging.getLogger(__name__)

_COMPOSITE_KEY = ("user_id", "event_id")


def incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch on event id, rejecting batches with ambiguous updates.

    A batch is ambiguous when multiple source rows match the same target id. It is logged and
    skipped, and later batches are still applied.
    """
    return _load_each_batch(spark, data_dir, Incremental("event_id", MERGE))


def partitioned_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into a date-partitioned table, rewriting only the affected partitions.

    Ids are matched across all partitions, so a corrected timestamp can move an event to another
    partition.
    """
    table = new_relation(spark, "events")
    config = Incremental("event_id", partition_by=BY_EVENT_DATE)
    config.load(table, STORED_EVENTS.read(spark, data_dir))
    _load_batches(table, EVENT_CORRECTIONS.read(spark, data_dir), config)
    return table.read(with_derived=True)


def incremental_merge_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch on the composite key of user id and event id.

    Rows with a null in either key column never match, so they are always inserted.
    """
    return _load_each_batch(spark, data_dir, Incremental(_COMPOSITE_KEY, MERGE))


def incremental_delete_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch, delete the target rows with a matching event id, then insert the batch.

    Unlike a merge, this never rejects a batch as ambiguous and does not preserve the number of
    target rows per id.
    """
    return _load_each_batch(spark, data_dir, Incremental("event_id", DELETE_INSERT))


def incremental_delete_insert_composite(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load each batch with delete+insert on the composite key of user id and event id."""
    return _load_each_batch(spark, data_dir, Incremental(_COMPOSITE_KEY, DELETE_INSERT))


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every row of each batch, ignoring the model's unique key."""
    return _load_each_batch(spark, data_dir, Incremental("event_id", APPEND))


def incremental_merge_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all pending rows without a unique key, which is equivalent to an append."""
    return _load_as_single_batch(spark, data_dir, Incremental(strategy=MERGE))


def incremental_delete_insert_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending rows by delete+insert without a key, which deletes nothing."""
    return _load_as_single_batch(spark, data_dir, Incremental(strategy=DELETE_INSERT))


def incremental_keyless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per event id what merge and delete+insert leave when the model has no key."""
    merge_stats, delete_insert_stats = [
        _load_as_single_batch(spark, data_dir, Incremental(strategy=strategy))
        .groupBy(lit(strategy).alias("strategy"), "event_id")
        .agg(
            count("*").alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        for strategy in (MERGE, DELETE_INSERT)
    ]
    return merge_stats.unionByName(delete_insert_stats)


def incremental_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental table's initial full load, which does not deduplicate on its key."""
    table = new_relation(spark, "events")
    MERGE_NEWER_EVENTS.load(table, STORED_EVENTS.read(spark, data_dir))
    return table.read()


def incremental_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a table from the pending rows, replacing both its data and its schema."""
    table = copy_stored_events(spark, data_dir)
    MERGE_NEWER_EVENTS.load(
        table, EVENT_BATCHES.read(spark, data_dir), full_refresh=True
    )
    return table.read()


def load_with_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with schema evolution, adding the batches' new platform column to the table.

    No full refresh is needed: existing rows get a null platform.
    """
    config = Incremental("event_id", DELETE_INSERT, add_new_columns=True)
    return _load_as_single_batch(spark, data_dir, config)


def merge_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all pending batches in a single merge, keeping the latest record per event id.

    Rows with a null id cannot be matched and are written to a quarantine table.
    """
    table = copy_stored_events(spark, data_dir)
    pending_df = EVENT_BATCHES.read(spark, data_dir)
    replace_table(
        table.sibling(QUARANTINE_SUFFIX), pending_df.filter(isnull("event_id"))
    )
    config = Incremental("event_id", latest_by=["batch_no", "loaded_at", *TIE_BREAKERS])
    config.load(table, pending_df.filter(isnotnull("event_id")))
    return table.read()


def truncate_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the table to reset its high-water mark, then reload it with an incremental run."""
    table = copy_stored_events(spark, data_dir)
    table.truncate()
    MERGE_NEWER_EVENTS.load(table, EVENT_BATCHES.read(spark, data_dir))
    return table.read()


def write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report affected row counts for the initial load and for each batch's delete and insert."""
    table = new_relation(spark, "events")
    config = Incremental("event_id", DELETE_INSERT)
    initial_metrics = config.load(table, STORED_EVENTS.read(spark, data_dir))
    report_rows = [(initial_metrics.operation, None, initial_metrics.inserted)]
    for batch_no, batch in iter_sorted_batches(
        EVENT_BATCHES.read(spark, data_dir), "batch_no"
    ):
        metrics = config.load(table, batch)
        report_rows += [
            ("delete", batch_no, metrics.deleted),
            ("insert", batch_no, metrics.inserted),
        ]
    return report_frame(
        spark, report_rows, "operation string, batch_no int, rows_affected bigint"
    )


def align_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending rows to a table with different columns, column order and types."""
    column_types = {
        "user_id": "TEXT",
        "event_id": "NUMBER",
        "loaded_at": "DATE",
        "event_time": "TIMESTAMP_NTZ",
        "event_type": "TEXT",
    }
    table = new_relation(spark, "events")
    table.create(Layout(to_spark_schema(column_types)))
    append_rows(table, EVENT_BATCHES.read(spark, data_dir))
    return table.read()


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the pending rows with a ``staged_at`` timestamp and report stats per staged batch."""
    pending_df = EVENT_BATCHES.read(spark, data_dir).withColumn(
        "staged_at", load_time()
    )
    with staged(new_relation(spark, "events"), pending_df) as (staged_df, _):
        batch_stats = staged_df.groupBy("batch_no").agg(
            count("*").alias("row_count"),
            count("event_id").alias("keyed_rows"),
            (F.min("staged_at") == F.max("staged_at")).alias("staged_at_once"),
        )
        return checkpoint(batch_stats)


def _load_each_batch(
    spark: SparkSession, data_dir: str, config: Incremental
) -> DataFrame:
    table = copy_stored_events(spark, data_dir)
    _load_batches(table, EVENT_BATCHES.read(spark, data_dir), config)
    return table.read()


def _load_batches(table: Relation, pending_df: DataFrame, config: Incremental) -> None:
    for batch_no, batch in iter_sorted_batches(pending_df, "batch_no"):
        try:
            config.load(table, batch)
        except AmbiguousMergeError as exc:
            logger.warning("Batch %s is refused. %s", batch_no, exc)


def _load_as_single_batch(
    spark: SparkSession, data_dir: str, config: Incremental
) -> DataFrame:
    table = copy_stored_events(spark, data_dir)
    config.load(table, EVENT_BATCHES.read(spark, data_dir).drop("batch_no"))
    return table.read()
