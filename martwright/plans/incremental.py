"""Incremental tables: an initial full load followed by incremental batch loads."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martwright.catalog import commits
from martwright.catalog.commits import Audit
from martwright.catalog.docs import Docs
from martwright.catalog.partitioning import Partitioning, date_of
from martwright.catalog.relations import TABLE, Layout, Relation
from martwright.functions.names import column
from martwright.operators import strategies
from martwright.operators.columns import (
    align_to_schema,
    find_new_columns,
    require_columns,
)
from martwright.operators.high_water import HighWaterMark
from martwright.operators.joins import has_non_null_key
from martwright.operators.latest import latest_per_key
from martwright.operators.strategies import MatchedKeys
from martwright.plans.tables import WriteReport, staged

MERGE = "merge"
DELETE_INSERT = "delete+insert"
APPEND = "append"
STRATEGIES = (MERGE, DELETE_INSERT, APPEND)


@dataclass(frozen=True)
class Incremental:
    """Configuration for selecting incremental batches and writing them to a table.

    Attributes:
        unique_key: The column or columns used to match batch rows to the target rows they replace.
            Uniqueness is not enforced. Without a key, every strategy appends.
        strategy: ``merge``, ``delete+insert`` or ``append``.
        high_water: The high-water mark column. Only rows with a value greater than the target's
            maximum are loaded.
        lookback: Also load rows within this interval before the high-water mark.
        latest_by: Ordering columns used to deduplicate the batch. Only the latest row per key is
            loaded, so a merge never fails on duplicate keys.
        resolve_by: Like ``latest_by``, but only deduplicates existing keys that would make a merge
            ambiguous. Duplicates of new keys are all inserted. The table must have these columns.
        partition_by: A date, integer or derived column. Partitions unaffected by a batch are not
            rewritten. When set to ``date_of`` the high-water column, the high-water mark is read
            from the latest partition. If the input has that date column under the same name, as
            when the source is partitioned by it, older source partitions are pruned too.
        add_new_columns: Whether to add new batch columns to the table schema or ignore them.
    """

    unique_key: str | Sequence[str] | None = None
    strategy: str = MERGE
    high_water: str | None = None
    lookback: timedelta | None = None
    latest_by: Sequence[str] = ()
    partition_by: Partitioning = None
    add_new_columns: bool = False
    resolve_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"strategy must be one of {STRATEGIES}, not {self.strategy!r}"
            )
        if self.unique_key is not None and not self.unique_key:
            raise ValueError("unique_key must name at least one column, or be None")
        if (self.latest_by or self.resolve_by) and not self.keys:
            raise ValueError("latest_by and resolve_by need a unique_key")
        if self.lookback is not None and self.high_water is None:
            raise ValueError("lookback needs a high_water column")

    @property
    def keys(self) -> tuple[str, ...]:
        """The unique key columns, or an empty tuple if no key is configured."""
        if isinstance(self.unique_key, str):
            return (self.unique_key,)
        return tuple(self.unique_key or ())

    def load(
        self,
        target: Relation,
        rows: DataFrame,
        *,
        full_refresh: bool = False,
        audit: Audit | None = None,
        docs: Docs = Docs(),
    ) -> WriteReport:
        """Load rows incrementally, using only state stored in the target table.

        If the target is missing or is a view, or ``full_refresh`` is set, the table is built from
        all rows with the comments in ``docs``. ``audit`` validates the staged batch before commit.
        A failed or rejected load leaves the table unchanged, and an interrupted load is rolled
        back by the next one.
        """
        require_columns(
            rows, filter(None, [*self.keys, *self.latest_by, self.high_water])
        )
        commits.recover_interrupted_write(target)
        if full_refresh or target.kind() != TABLE:
            layout = docs.applied_to(Layout.of(rows, self.partition_by))
            return WriteReport(
                "create",
                commits.write_and_swap(target, layout, self._winners(rows), audit),
            )

        layout = target.layout()
        if not self.high_water:
            return self._apply(target, layout, rows, audit)
        if layout.derived and layout.derived == date_of(
            self.high_water, layout.derived.name
        ):
            date_column = layout.derived.name
            batch = self._newest(target, date_column).rows_past(
                rows, self.lookback, date_column=date_column
            )
            return self._apply(target, layout, batch, audit)

        property_key = f"martwright.high_water.{self.high_water}"
        previous_watermark = layout.properties.get(property_key)
        watermark = HighWaterMark.of(target.read(), self.high_water, previous_watermark)
        report = self._apply(
            target, layout, watermark.rows_past(rows, self.lookback), audit
        )
        if watermark.text not in (None, previous_watermark):
            target.set_properties({property_key: watermark.text})
        return report

    def _newest(self, target: Relation, day: str) -> HighWaterMark:
        """Read the high-water mark from the latest partition, or the whole table if it is empty."""
        latest_date = lit(max(filter(None, target.partitions()), default=None)).cast(
            "date"
        )
        target_df = target.read(with_derived=True)
        watermark = HighWaterMark.of(
            target_df.filter(column(day) >= latest_date), self.high_water
        )
        return (
            watermark
            if watermark.text
            else HighWaterMark.of(target_df, self.high_water)
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        if not self.latest_by:
            return rows
        has_key = has_non_null_key(self.keys)
        latest_df = latest_per_key(rows.filter(has_key), self.keys, self.latest_by)
        return latest_df.unionByName(rows.filter(~has_key))

    def _apply(
        self, target: Relation, layout: Layout, rows: DataFrame, audit: Audit | None
    ) -> WriteReport:
        new_columns = (
            find_new_columns(rows, layout.stored_columns)
            if self.add_new_columns
            else []
        )
        layout = replace(layout, columns=StructType([*layout.columns, *new_columns]))
        rows = align_to_schema(self._winners(rows), layout.columns)
        operation = self.strategy if self.keys else APPEND
        if operation == APPEND and not audit and not new_columns:
            # Skip staging because the batch is only read once.
            return WriteReport(APPEND, commits.append(target, layout, rows))

        aggregates = (
            {}
            if operation == APPEND
            else strategies.key_summary_aggregates(rows, self.keys)
        )
        with staged(target, rows, aggregates) as (batch, metrics):
            if audit:
                audit(batch)
            matched_keys = None
            if operation != APPEND and metrics["rows"]:
                matched_keys = strategies.find_matched_keys(
                    target.read(), batch, self.keys, metrics
                )
            if matched_keys and operation == MERGE:
                batch, matched_keys = self._resolved(batch, matched_keys)

            apply_strategy = (
                strategies.merge if operation == MERGE else strategies.delete_insert
            )
            with commits.widened(target, new_columns):
                if matched_keys and matched_keys.key_count:
                    commits.rewrite(
                        target,
                        layout,
                        revise=lambda target_df: apply_strategy(
                            target_df, batch, matched_keys
                        ),
                        affected=lambda target_df: matched_keys.rows_matched(
                            target_df
                        ).unionByName(batch),
                    )
                elif metrics["rows"]:
                    commits.append(target, layout, batch)
        return _build_write_report(operation, metrics["rows"], matched_keys)

    def _resolved(
        self, batch: DataFrame, shared: MatchedKeys
    ) -> tuple[DataFrame, MatchedKeys]:
        """Deduplicate ambiguous merge keys using ``resolve_by``, or raise if it is not set."""
        if not (shared.ambiguous_keys and self.resolve_by):
            shared.require_unambiguous()
            return batch, shared
        latest_df = latest_per_key(
            shared.rows_matched(batch), self.keys, self.resolve_by
        )
        return shared.rows_unmatched(batch).unionByName(latest_df), replace(
            shared, ambiguous_keys=0
        )


def _build_write_report(
    operation: str, batch_rows: int, shared: MatchedKeys | None
) -> WriteReport:
    if shared is None:
        return WriteReport(operation, batch_rows)
    if operation == MERGE:
        return WriteReport(
            MERGE, batch_rows - shared.batch_rows, updated=shared.stored_rows
        )
    return WriteReport(DELETE_INSERT, batch_rows, deleted=shared.stored_rows)
