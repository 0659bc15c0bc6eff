"""Table writes that preserve existing data on failure. See :mod:`martwright.catalog.commits`."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame

from martwright.catalog import commits
from martwright.catalog.commits import Audit, Transform
from martwright.catalog.docs import Docs
from martwright.catalog.relations import TABLE, Layout, Relation


@dataclass(frozen=True)
class WriteReport:
    """A write's operation type, such as ``create`` or ``merge``, and affected row counts."""

    operation: str
    inserted: int = 0
    updated: int = 0
    deleted: int = 0

    def __str__(self) -> str:
        counts = (
            f"{self.inserted} inserted, {self.updated} updated, {self.deleted} deleted"
        )
        return f"{self.operation}, {counts}"


def replace_table(
    target: Relation,
    rows: DataFrame,
    layout: Layout | None = None,
    audit: Audit | None = None,
) -> int:
    """Create or replace a table, and return the number of rows written.

    ``rows`` may read from the target itself, and the target may currently be a view.
    """
    commits.rollback_pending_write(target)
    return commits.write_and_swap(target, layout or Layout.of(rows), rows, audit)


def replace_view(target: Relation, query: str, docs: Docs = Docs()) -> None:
    """Create or replace a view. A table with that name is dropped only after the view exists."""
    comments = (
        docs.for_columns(target.spark.sql(query).columns) if docs.columns else None
    )
    if target.kind() != TABLE:
        target.define_view(query, docs.description, comments)
        return
    commits.rollback_pending_write(target)
    with commits.set_aside(target):
        target.define_view(query, docs.description, comments)


def append_rows(target: Relation, rows: DataFrame) -> int:
    """Append rows to a table, matching columns by name, and return the number of rows written."""
    commits.rollback_pending_write(target)
    return commits.append(target, target.layout(), rows)


def overwrite_partitions(target: Relation, rows: DataFrame) -> None:
    """Overwrite only the partitions in ``rows`` (dynamic partition overwrite). Idempotent."""
    commits.rollback_pending_write(target)
    layout = target.layout()
    if not layout.partition_by:
        raise ValueError(
            f"{target} has no partitions, so all its rows would be overwritten"
        )
    with staged(target, rows) as (batch, metrics):
        if metrics["rows"]:
            commits.rewrite(
                target, layout, revise=lambda _: batch, affected=lambda _: batch
            )


def rewrite_rows(
    target: Relation, transform: Transform, affected: Transform, run: int | None = None
) -> None:
    """Replace a table's rows with ``transform(rows)``, rewriting only affected partitions.

    ``affected(rows)`` must return all rows being removed or added, and is only called for
    partitioned tables. If given, the ``run`` number is committed together with the new rows.
    """
    commits.rollback_pending_write(target)
    layout = target.layout()
    commits.rewrite(
        target, layout if run is None else layout.after_run(run), transform, affected
    )


@contextmanager
def staged(
    target: Relation, rows: DataFrame, totals: Mapping[str, Column] | None = None
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Materialize a batch to a staging table in the target's schema, and drop the table on exit.

    Yields the staged DataFrame and a metrics dict with the requested ``totals`` and the row count
    under ``rows``. On an interrupt, tasks may still be writing to the staging table, so cleanup is
    left to the next run.
    """
    staging_table = target.sibling(commits.BATCH_SUFFIX)
    layout = Layout.of(rows)
    staging_table.discard()
    try:
        staging_table.create(layout)
        metrics = commits.insert(staging_table, layout, rows, totals)
        yield staging_table.read(), metrics
    except Exception:
        staging_table.discard()
        raise
    staging_table.discard()
