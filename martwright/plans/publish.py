"""Write-audit-publish (WAP): replace a table only if the staged data passes its checks."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from martwright.catalog.relations import Layout, Relation
from martwright.errors import ChecksFailedError
from martwright.operators.checks import Check, run_checks
from martwright.plans.tables import replace_table


@dataclass(frozen=True)
class ValidationReport:
    """The row count and data quality check results for a candidate table."""

    candidate_rows: int
    outcomes: Sequence[Row]

    @property
    def passed(self) -> bool:
        """Whether all checks passed, meaning the candidate was published."""
        return all(outcome.failures == 0 for outcome in self.outcomes)

    def failures(self, check_name: str) -> int:
        """Return the total failure count for checks with the given name."""
        return sum(o.failures for o in self.outcomes if o.check_name == check_name)

    def require_passed(self) -> None:
        """Raise if any check failed."""
        failed_checks = [
            f"{o.check_name}({o.column_name})" for o in self.outcomes if o.failures
        ]
        if failed_checks:
            raise ChecksFailedError(f"Failed checks: {', '.join(failed_checks)}")


def write_audit_publish(
    target: Relation,
    df: DataFrame,
    checks: Sequence[Check],
    layout: Layout | None = None,
) -> ValidationReport:
    """Write to a staging table, validate it, and swap it in only if all checks pass.

    The entire table is replaced, so pass its ``layout`` to preserve partitioning and comments.
    Tables referenced by checks are resolved in the target's schema.
    """
    reports = []

    def audit(candidate_df: DataFrame) -> None:
        outcomes_df = run_checks(
            candidate_df, checks, lambda name: target.schema.relation(name).read()
        )
        reports.append(ValidationReport(candidate_df.count(), outcomes_df.collect()))
        reports[0].require_passed()

    with suppress(ChecksFailedError):
        replace_table(target, df, layout, audit)
    return reports[0]
