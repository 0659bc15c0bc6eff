"""Persisted build outcomes, which let any session retry a project's build."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from martwright.catalog.commits import recover_interrupted_write
from martwright.catalog.relations import Layout, Schema
from martwright.plans.tables import append_rows
from martwright.session import report_frame

BUILT = "built"
KEPT = "kept"
FAILED = "failed"
SKIPPED = "skipped"

_OUTCOME_SCHEMA = (
    "attempt int, model string, status string, row_count bigint, reason string"
)


class BuildOutcome(NamedTuple):
    """One model's build result. ``row_count`` is null if its relation is missing or unreadable."""

    model: str
    status: str
    row_count: int | None
    reason: str | None = None


class BuildAttempt:
    """A new build attempt for a schema, recorded in ``<schema>_builds.outcomes``."""

    def __init__(self, schema: Schema) -> None:
        self._table = schema.beside("_builds").create().relation("outcomes")
        recover_interrupted_write(self._table)
        if not self._table.exists():
            self._table.create(
                Layout.of(report_frame(schema.spark, [], _OUTCOME_SCHEMA))
            )
        self.number = (self._table.read().agg(F.max("attempt")).first()[0] or 0) + 1

    def finished_before(self) -> set[str]:
        """Return the names of models with status ``built`` or ``kept`` in the previous attempt."""
        previous_df = self._table.read().filter(col("attempt") == self.number - 1)
        return {
            row.model
            for row in previous_df.filter(col("status").isin(BUILT, KEPT)).collect()
        }

    def record(self, outcomes: Sequence[BuildOutcome]) -> None:
        """Persist outcomes immediately so they are not lost if the run is interrupted."""
        if records := [(self.number, *outcome) for outcome in outcomes]:
            append_rows(
                self._table,
                report_frame(self._table.spark, records, _OUTCOME_SCHEMA).coalesce(1),
            )

    def outcomes(self) -> DataFrame:
        """Return the outcomes recorded for this attempt."""
        return self._table.read().filter(col("attempt") == self.number)
