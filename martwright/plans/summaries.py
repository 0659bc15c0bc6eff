"""Incremental summary tables that merge each run's aggregates exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from martwright.catalog import commits
from martwright.catalog.relations import Layout, Relation
from martwright.functions.names import columns
from martwright.operators.joins import LargeJoinSide, total_bytes
from martwright.operators.rollup import Rollup
from martwright.plans.tables import staged


def merge_into_summary(
    target: Relation, partials_df: DataFrame, rollup: Rollup, run: int
) -> None:
    """Idempotently merge one run's partial aggregates into the summary table.

    Run numbers must increase. The table stores the last committed run number, so retrying an
    interrupted run does not double-count.
    """
    commits.recover_interrupted_write(target)
    totals_df = rollup.total(partials_df)
    if not target.exists():
        commits.write_and_swap(
            target, Layout.of(totals_df, rollup.partition_by).after_run(run), totals_df
        )
    elif not (layout := target.layout()).has_run(run):
        upsert_groups(
            target, layout.after_run(run), totals_df, rollup.keys, rollup.total
        )


def upsert_groups(
    target: Relation,
    layout: Layout,
    updates_df: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Upsert groups, replacing matched target rows with ``combine(matched_df, updates_df)``.

    The target must have no pending write. Both inputs must have one row per key, and the key must
    determine the partition. Key matching is null-safe. Unaffected partitions are not rewritten,
    and unmatched target groups are not re-aggregated.
    """
    if not target.read().inputFiles():
        commits.write_and_swap(target, layout, updates_df)
        return
    group_key = struct(*columns(keys))
    key_bytes = total_bytes(updates_df.select(*columns(keys)).schema)
    with staged(target, layout.stored_form(updates_df), {"size": key_bytes}) as (
        batch,
        metrics,
    ):
        batch = batch.select(*columns(layout.columns.names))

        def merge_groups(target_df: DataFrame) -> DataFrame:
            target_side = LargeJoinSide(
                target_df.withColumn("_group", group_key), ["_group"]
            )
            unmatched_df, matched_df = (
                target_side.join(
                    batch.select(group_key.alias("_group")), how, size=metrics["size"]
                )
                for how in ("left_anti", "left_semi")
            )
            return unmatched_df.drop("_group").unionByName(
                combine(matched_df.drop("_group"), batch)
            )

        commits.rewrite(target, layout, merge_groups, affected=lambda _: batch)
