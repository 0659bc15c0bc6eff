"""Test helpers for inspecting tables and query plans, and comparing results as multisets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, spark_partition_id

from martwright import Relation, Schema
from martwright.session import session_settings


def multiset(rows: DataFrame | Relation | Iterable[Sequence]) -> Counter:
    """Count occurrences of each row, so comparisons ignore order but respect duplicates."""
    if isinstance(rows, Relation):
        rows = rows.read()
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(tuple(row) for row in rows)


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail at execution time."""
    return rows.repartition(2).filter(
        assert_true(spark_partition_id() < 0, "broken").isNull()
    )


def data_files(table: Relation) -> set[str]:
    return {
        row[0]
        for row in table.read().select("_metadata.file_path").distinct().collect()
    }


def rows_per_task(rows: DataFrame) -> list[int]:
    return [
        row["count"] for row in rows.groupBy(spark_partition_id()).count().collect()
    ]


def count_scanned_rows(rows: DataFrame) -> int:
    """Execute the query and return the total row count output by its scans, before filtering."""
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        evaluated = rows.select("*")
        evaluated.collect()
    scans = evaluated._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).metrics().apply("numOutputRows").value()
        for n in range(scans.size())
    )


def relation_names(schema: Schema) -> list[str]:
    return [relation.name for relation in schema.relations()]


def physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan."""
    return rows.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {rows}", rows=rows
    ).first()[0]


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for file in Path(data_dir).glob("*.parquet"):
        pattern = file / "*.parquet" if file.is_dir() else file
        connection.execute(f"CREATE VIEW {file.stem} AS FROM read_parquet('{pattern}')")
    return connection


def assert_equals_sql(result: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert _describe_columns(actual) == _describe_columns(
        expected
    ), f"{_describe_columns(actual)} != {_describe_columns(expected)}"
    actual_rows = _arrow_multiset(actual)
    expected_rows = _arrow_multiset(expected)
    extra = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert not extra and not missing, f"surplus {extra[:3]}, lacking {missing[:3]}"


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in table.schema]


def _arrow_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*[column.to_pylist() for column in table.columns]))
