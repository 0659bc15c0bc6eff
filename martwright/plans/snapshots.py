"""Snapshots: SCD Type 2 history tables built from successive extracts of a source table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull, lit
from pyspark.sql.types import IntegerType

from martwright.catalog import commits
from martwright.catalog.partitioning import DerivedPartition, date_of
from martwright.catalog.relations import VIEW, Layout, Relation
from martwright.functions.names import column
from martwright.operators.batches import iter_sorted_batches
from martwright.operators.history import (
    update_history_by_columns,
    update_history_by_timestamp,
    build_candidate_versions,
)
from martwright.plans.tables import WriteReport, staged

_END_PARTITION_COLUMN = "ended_on"


@dataclass(frozen=True)
class Snapshot:
    """SCD Type 2 history of the ``tracked`` columns per key, with ``valid_from`` and ``valid_to``.

    The table is partitioned by version end date. Each extract rewrites only the partition of open
    versions and the partitions that receive newly closed versions.

    Attributes:
        taken_on: The extract date column.
        updated_at: If set, a new version opens whenever this column increases, with its value as
            ``valid_from``. Otherwise full extracts are required: a version opens on the extract
            date when new values appear, and closes when they change or the key is missing.
    """

    keys: Sequence[str]
    tracked: Sequence[str]
    taken_on: str
    updated_at: str | None = None

    def __post_init__(self) -> None:
        if not self.keys or isinstance(self.keys, str) or isinstance(self.tracked, str):
            raise ValueError(
                "Give keys and tracked columns as lists, with at least one key"
            )

    def load(self, target: Relation, extracts_df: DataFrame) -> WriteReport:
        """Apply all extracts newer than the last processed one, in date order.

        The report counts opened versions as inserted and closed versions as updated.
        """
        if extracts_df.select(column(self.taken_on)).dtypes[0][1] != "date":
            raise ValueError(f"{self.taken_on} must be a date column")
        commits.recover_interrupted_write(target)
        if target.kind() == VIEW:
            raise ValueError(f"{target} is a view, which cannot keep a history")
        if not target.exists():
            versions_df = self._offered(extracts_df)
            target.create(Layout.of(versions_df, _partition_by_end(versions_df)))

        opened_count = closed_count = 0
        for extract_date, extract_df in iter_sorted_batches(extracts_df, self.taken_on):
            layout = target.layout()
            if not layout.has_run(extract_date.toordinal()):
                report = self._apply(
                    target,
                    layout.after_run(extract_date.toordinal()),
                    extract_df,
                    extract_date,
                )
                opened_count = opened_count + report.inserted
                closed_count = closed_count + report.updated
        return WriteReport("snapshot", opened_count, closed_count)

    def _apply(
        self,
        target: Relation,
        layout: Layout,
        extract_df: DataFrame,
        extract_date: date,
    ) -> WriteReport:
        is_current = isnull(
            _END_PARTITION_COLUMN
            if layout.partition_name == _END_PARTITION_COLUMN
            else "valid_to"
        )
        current_df = (
            target.read(with_derived=True)
            .filter(is_current)
            .drop(_END_PARTITION_COLUMN)
        )
        current_count = current_df.count()
        aggregates = {"closed": count("valid_to")}
        with staged(
            target, self._advance(current_df, extract_df, extract_date), aggregates
        ) as (versions_df, metrics):
            commits.rewrite(
                target,
                layout,
                revise=lambda target_df: target_df.filter(
                    isnotnull("valid_to")
                ).unionByName(versions_df),
                affected=lambda _: current_df.unionByName(versions_df),
            )
        return WriteReport(
            "snapshot", metrics["rows"] - current_count, metrics["closed"]
        )

    def _advance(
        self, history_df: DataFrame, extract_df: DataFrame, extract_date: date
    ) -> DataFrame:
        candidates_df = self._offered(extract_df)
        if self.updated_at:
            return update_history_by_timestamp(history_df, candidates_df, self.keys)
        return update_history_by_columns(
            history_df, candidates_df, self.keys, self.tracked, lit(extract_date)
        )

    def _offered(self, extract_df: DataFrame) -> DataFrame:
        valid_from = column(self.updated_at or self.taken_on)
        return build_candidate_versions(extract_df, self.keys, self.tracked, valid_from)


def _partition_by_end(versions_df: DataFrame) -> DerivedPartition:
    """Partition by end date, with open versions in the null partition.

    If ``valid_to`` is not a date or timestamp, all closed versions share one partition.
    """
    if dict(versions_df.dtypes)["valid_to"].startswith(("date", "timestamp")):
        return date_of("valid_to", _END_PARTITION_COLUMN)
    return DerivedPartition(
        _END_PARTITION_COLUMN, "if(valid_to IS NULL, NULL, 0)", IntegerType()
    )
