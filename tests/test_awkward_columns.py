"""Operations support column names with dots or spaces, and types that Spark cannot compare."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from martwright import Incremental
from martwright.operators.previews import detect_changed_columns
from martwright.operators.profile import profile_columns
from martwright.operators.reconcile import reconcile
from tests.helpers import multiset


@pytest.fixture
def rows(spark):
    return spark.sql("""
        SELECT id % 2 AS `the.key`, id AS `Order`, date'2024-01-01' AS `the day`,
               parse_json(concat('{"n":', id, '}')) AS doc, array(map('n', id % 2)) AS tags
        FROM range(4)
    """)


def test_incremental_load(either_join, rows, table):
    incremental = Incremental(
        "the.key", high_water="order", latest_by=["ORDER"], partition_by="the day"
    )
    incremental.load(table, rows.filter("`Order` = 0"))
    incremental.load(table, rows)
    assert multiset(table.read().selectExpr("to_json(doc)")) == multiset(
        [('{"n":2}',), ('{"n":3}',)]
    )


def test_profiling(rows):
    distinct_counts = dict(
        profile_columns(rows).select("column_name", "distinct_count").collect()
    )
    assert distinct_counts == {
        "the.key": 2,
        "order": 4,
        "the day": 1,
        "doc": 4,
        "tags": 2,
    }


def test_reconciliation_and_change_detection(rows):
    subset_df = rows.filter("`Order` < 3")
    assert multiset(reconcile(rows, subset_df)) == multiset([(3, 1, 0)])
    changes_df = detect_changed_columns(
        rows, subset_df, ["the.key"], "the day", {"a": "doc", "b": "tags"}
    )
    expected = [(0, "same", False, False), (1, "changed", True, False)]
    assert multiset(changes_df.drop("the day")) == multiset(expected)


@pytest.mark.parametrize(
    ("one", "other", "are_equal"),
    [
        ("parse_json('1')", """parse_json('"1"')""", False),
        ("parse_json('null')", "NULL::variant", False),
        ("map('a', '1, b -> 2')", "map('a', '1', 'b', '2')", False),
        (
            "struct(array(map(1, 1, 2, 2)) AS m)",
            "struct(array(map(2, 2, 1, 1)) AS m)",
            True,
        ),
    ],
)
def test_nested_values_are_compared_semantically(spark, one, other, are_equal):
    counts_df = reconcile(
        spark.sql(f"SELECT {one} AS v"), spark.sql(f"SELECT {other} AS v")
    )
    assert counts_df.first().matching_rows == are_equal


def test_reconcile_groups_by_nested_field(rows):
    counts_df = reconcile(rows, rows, col("tags")[0]["n"])
    assert multiset(counts_df) == multiset([(0, 2, 0, 0), (1, 2, 0, 0)])
