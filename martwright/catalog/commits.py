"""Commit and rollback protocols for table writes.

Parquet tables have no transactions, so each write first saves the state needed to roll it back:

===================  ====================================  ===============================
Write                Rollback state                        Commit point
===================  ====================================  ===============================
Full overwrite       The old table, renamed                New table is renamed into place
Partition overwrite  Backup of the affected partitions     Backup is dropped
Append               Property with the new files' prefix   Property is removed
Add columns          Property with the old column count    The accompanying write commits
===================  ====================================  ===============================

A failed write is rolled back before the exception propagates. If the process is killed,
:func:`rollback_pending_write` rolls back from the saved state. A single writer per table is
assumed. Every step is a catalog statement or an insert: the library never moves or deletes files
directly.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from typing import TYPE_CHECKING, Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, collect_set, count, raise_error, to_json, when
from pyspark.sql.types import StructField, StructType

from martwright.errors import ReadOnlyRelationError
from martwright.functions.names import column
from martwright.session import observe, session_settings

if TYPE_CHECKING:
    from martwright.catalog.relations import Layout, Relation

BATCH_SUFFIX = "__tmp"
_SWAP_NEW_SUFFIX = "__swap_new"
_SWAP_OLD_SUFFIX = "__swap_old"
_BACKUP_SUFFIX = "__swap_undo"
ROLLBACK_SUFFIXES = (_SWAP_NEW_SUFFIX, _SWAP_OLD_SUFFIX, _BACKUP_SUFFIX)
RESERVED_SUFFIXES = (BATCH_SUFFIX, *ROLLBACK_SUFFIXES)

# Marks a table whose readers only see files recorded in a streaming sink's metadata log.
APPEND_STREAM_PROPERTY = "martwright.append_stream"
_PENDING_APPEND_PROPERTY = "martwright.pending_append"
_PENDING_COLUMNS_PROPERTY = "martwright.pending_columns"
_PENDING_PROPERTIES = (_PENDING_APPEND_PROPERTY, _PENDING_COLUMNS_PROPERTY)
_SAVED_PARTITIONS_PROPERTY = "martwright.saved_partitions"

_WRITE_SETTINGS = {
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Unlike Spark's default INT96 timestamps, this type has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Validates written rows before they are committed, and raises to abort the commit.
Audit = Callable[[DataFrame], None]
Transform = Callable[[DataFrame], DataFrame]


def insert(
    table: Relation,
    layout: Layout,
    df: DataFrame,
    metrics: Mapping[str, Column] | None = None,
    *,
    overwrite: bool = False,
    arranged: bool = False,
) -> dict[str, Any]:
    """Insert without rollback support, and return the ``metrics`` plus the row count as ``rows``.

    Unless ``arranged`` is set, rows are rebalanced by the partition column, so the number of
    output files depends on data size rather than on the number of tasks.
    """
    df = layout.stored_form(df)
    if layout.partition_name and not arranged:
        df = df.hint("rebalance", column(layout.partition_name))
    observed_df, observation = observe(df, {"rows": count("*"), **(metrics or {})})
    with session_settings(df.sparkSession, _WRITE_SETTINGS):
        observed_df.write.insertInto(str(table), overwrite)
    return observation.get


def write_and_swap(
    target: Relation, layout: Layout, df: DataFrame, audit: Audit | None = None
) -> int:
    """Write to a staging table, swap it in for the target and return the row count.

    The target must have no pending write.
    """
    staging_table = target.sibling(_SWAP_NEW_SUFFIX)
    with _rollback_on_error(target):
        staging_table.create(layout)
        row_count = insert(staging_table, layout, df)["rows"]
        if audit:
            audit(staging_table.read())
    with set_aside(target):
        staging_table.relabel(target)
    return row_count


@contextmanager
def set_aside(target: Relation) -> Iterator[None]:
    """Rename any existing target so the block can replace it, then drop the old one on success."""
    old_relation = target.sibling(_SWAP_OLD_SUFFIX)
    with _rollback_on_error(target):
        if kind := target.kind():
            target.relabel(old_relation, kind)
        yield
    if kind:
        old_relation.discard()


def rewrite(
    target: Relation, layout: Layout, revise: Transform, affected: Transform
) -> None:
    """Replace a table's rows with ``revise(df)``, skipping unaffected partitions.

    ``affected(df)`` must return every row being removed or added, and is only called for
    partitioned tables. The target must have no pending write.
    """
    if not layout.partition_name:
        write_and_swap(target, layout, revise(target.read()))
        return
    # Safe to collect: one row per partition is no larger than the catalog's partition listing.
    partitions_df = (
        layout.stored_form(affected(target.read()))
        .select(layout.partition_text)
        .distinct()
    )
    replace_partitions(
        target, layout, [row[0] for row in partitions_df.collect()], revise
    )


def replace_partitions(
    target: Relation,
    layout: Layout,
    partitions: list[str | None],
    revise: Transform,
    *,
    arranged: bool = False,
) -> None:
    """Replace the rows in the given partitions with ``revise(df)``.

    Partition values are passed as strings. The target must have no pending write.
    """
    partition_filter = layout.in_partitions(partitions)
    with _rollback_on_error(target):
        backup = _backup_partitions(
            target,
            layout,
            partitions,
            target.read(with_derived=True).filter(partition_filter),
        )
        _overwrite_partitions(
            target, layout, partitions, revise(backup.read()), arranged
        )
        _sync_properties(target, layout.properties)
        backup.discard()


def append(target: Relation, layout: Layout, df: DataFrame) -> int:
    """Append rows using a file name prefix unique to this write, and return the row count.

    The target must have no pending write.
    """
    file_prefix = f"part-{uuid.uuid4().hex[:16]}"
    with _rollback_on_error(target):
        target.set_properties({_PENDING_APPEND_PROPERTY: file_prefix})
        with session_settings(
            df.sparkSession, {"mapreduce.output.basename": file_prefix}
        ):
            row_count = insert(target, layout, df)["rows"]
        target.unset_properties(_PENDING_PROPERTIES)
    return row_count


@contextmanager
def widened(target: Relation, added: Sequence[StructField]) -> Iterator[None]:
    """Add columns to a table, keeping them only if the block's single write commits.

    The target must have no pending write.
    """
    if not added:
        yield
        return
    with _rollback_on_error(target):
        target.set_properties(
            {_PENDING_COLUMNS_PROPERTY: str(len(target.read().columns))}
        )
        target.add_columns(added)
        yield
        if _PENDING_COLUMNS_PROPERTY in target.properties():
            target.unset_properties(_PENDING_PROPERTIES)


def rollback_pending_write(target: Relation) -> None:
    """Prepare a table for writing by rolling back any uncommitted write."""
    target.require_writable()
    old_relation = target.sibling(_SWAP_OLD_SUFFIX)
    backup = target.sibling(_BACKUP_SUFFIX)
    if kind := old_relation.kind():
        if target.exists():
            target.repair_partitions()
            old_relation.discard()
        else:
            old_relation.relabel(target, kind)
    target.sibling(_SWAP_NEW_SUFFIX).discard()
    if not target.exists():
        backup.discard()
        return

    properties = target.properties()
    if APPEND_STREAM_PROPERTY in properties:
        raise ReadOnlyRelationError(f"{target} is written by an appending stream alone")
    target.refresh()
    if backup.exists():
        _restore_partitions(target, backup)
        properties = target.properties()
    if _PENDING_APPEND_PROPERTY in properties:
        _rollback_append(target, properties[_PENDING_APPEND_PROPERTY])
    if _PENDING_COLUMNS_PROPERTY in properties:
        _rollback_added_columns(target, int(properties[_PENDING_COLUMNS_PROPERTY]))


def recover_interrupted_write(target: Relation) -> None:
    """Roll back an interrupted run's write and drop its staged batch."""
    rollback_pending_write(target)
    target.sibling(BATCH_SUFFIX).discard()


@contextmanager
def _rollback_on_error(target: Relation) -> Iterator[None]:
    """Roll back if the block fails. Interrupts defer rollback, since tasks may still be writing."""
    try:
        yield
    except Exception:
        rollback_pending_write(target)
        raise


def _overwrite_partitions(
    target: Relation,
    layout: Layout,
    partitions: list[str | None],
    df: DataFrame,
    arranged: bool,
) -> None:
    """Overwrite the given partitions with ``df``, dropping those that receive no rows."""
    # Fail the task on a row outside these partitions: it would overwrite data that has no backup.
    partition_error = raise_error("A revised row lies outside the affected partitions")
    partition_value = when(
        layout.in_partitions(partitions), layout.partition_text
    ).otherwise(partition_error)
    metrics = {"filled": to_json(collect_set(array(partition_value)))}
    write_stats = insert(target, layout, df, metrics, overwrite=True, arranged=arranged)
    written_partitions = {value for (value,) in json.loads(write_stats["filled"])}
    target.drop_partitions(layout.partition_name, set(partitions) - written_partitions)


def _restore_partitions(target: Relation, backup: Relation) -> None:
    """Restore partitions and table properties from a backup, then drop the backup.

    A backup without a partition list is incomplete, which means the target was not modified yet.
    """
    saved_properties = backup.properties()
    if partitions_json := saved_properties.pop(_SAVED_PARTITIONS_PROPERTY, None):
        backup.refresh()
        target.repair_partitions()
        _overwrite_partitions(
            target,
            target.layout(),
            json.loads(partitions_json),
            backup.read(),
            arranged=False,
        )
        _sync_properties(target, saved_properties)
    backup.discard()


def _sync_properties(target: Relation, desired: Mapping[str, str]) -> None:
    current = target.properties()
    target.unset_properties(current.keys() - desired.keys())
    target.set_properties(dict(desired.items() - current.items()))


def _rollback_append(target: Relation, file_prefix: str) -> None:
    """Roll back a partial append by rewriting the affected data without the appended rows."""
    target.repair_partitions()
    layout = target.layout()
    target_df = target.read(with_derived=True)
    is_appended = target_df.metadataColumn("_metadata")["file_name"].startswith(
        file_prefix
    )
    if layout.partition_name:
        partition_rows = (
            target_df.filter(is_appended)
            .select(layout.partition_text)
            .distinct()
            .collect()
        )
        # Back up the original rows of these partitions, then restore them the same way as after
        # a failed rewrite.
        if partitions := [row[0] for row in partition_rows]:
            original_df = target_df.filter(
                layout.in_partitions(partitions) & ~is_appended
            )
            _restore_partitions(
                target, _backup_partitions(target, layout, partitions, original_df)
            )
    elif not target_df.filter(is_appended).isEmpty():
        _rebuild_for_rollback(target, layout, target_df.filter(~is_appended))
    target.unset_properties([_PENDING_APPEND_PROPERTY])


def _rollback_added_columns(target: Relation, original_column_count: int) -> None:
    """Rebuild a table without the columns a failed write added, since Spark cannot drop them."""
    layout = target.layout()
    if added_count := len(layout.columns) - original_column_count:
        added = [f for f in layout.columns if f.name != layout.partition_name][
            -added_count:
        ]
        original_schema = StructType(
            [field for field in layout.columns if field not in added]
        )
        _rebuild_for_rollback(
            target, replace(layout, columns=original_schema), target.read()
        )
    target.unset_properties([_PENDING_COLUMNS_PROPERTY])


def _rebuild_for_rollback(target: Relation, layout: Layout, df: DataFrame) -> None:
    """Rebuild a table from ``df`` during rollback. If this also fails, the next rollback retries."""
    staging_table = target.sibling(_SWAP_NEW_SUFFIX)
    old_table = target.sibling(_SWAP_OLD_SUFFIX)
    staging_table.create(layout)
    insert(staging_table, layout, df)
    target.relabel(old_table)
    staging_table.relabel(target)
    old_table.discard()


def _backup_partitions(
    target: Relation, layout: Layout, partitions: list[str | None], df: DataFrame
) -> Relation:
    """Back up the rows and table properties needed to restore the given partitions."""
    backup = target.sibling(_BACKUP_SUFFIX)
    unpartitioned_layout = replace(
        layout, partition_by=None, properties=target.properties()
    )
    backup.create(unpartitioned_layout)
    insert(backup, unpartitioned_layout, df)
    backup.set_properties({_SAVED_PARTITIONS_PROPERTY: json.dumps(partitions)})
    return backup
