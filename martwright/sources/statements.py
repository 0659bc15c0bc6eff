"""Execute user-supplied SQL statements."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.session import session_settings

# Parse "name" as an identifier rather than a string literal, as most warehouses do.
DOUBLE_QUOTED_IDENTIFIER_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def run_statement(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
    *,
    limit: int | None = None,
    double_quoted_names: bool = False,
) -> DataFrame:
    """Run a single Spark SQL statement, optionally capping the result at ``limit`` rows.

    Parameters are bound to ``:name`` markers as values and never parsed as SQL. A naive
    ``datetime`` is bound as ``TIMESTAMP_NTZ``.
    """
    sql_args = {
        name: _to_sql_parameter(value) for name, value in (parameters or {}).items()
    }
    with session_settings(
        spark, DOUBLE_QUOTED_IDENTIFIER_SETTINGS if double_quoted_names else {}
    ):
        result_df = spark.sql(statement, sql_args)
    return result_df if limit is None else result_df.limit(limit)


def run_and_discard(spark: SparkSession, statement: str) -> None:
    """Run a statement and discard the result, using the noop sink to force full evaluation."""
    spark.sql(statement).write.format("noop").mode("append").save()


def _to_sql_parameter(value: Any) -> Any:
    if isinstance(value, datetime) and value.tzinfo is None:
        return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")
    return value
