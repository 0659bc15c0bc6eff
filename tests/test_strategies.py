"""Merge and delete+insert against worked examples and against a database's own statements."""

from __future__ import annotations

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martwright.errors import AmbiguousMergeError
from martwright.operators.strategies import delete_insert, merge, find_matched_keys
from tests.helpers import multiset, physical_plan, rows_per_task

SCHEMA = "k1 int, k2 string, v string"
STORED = [
    (1, "a", "t1"),
    (2, "a", "t2"),
    (2, "b", "t3"),
    (None, "a", "t4"),
    (3, None, "t5"),
]
BATCH = [
    (2, "a", "s1"),
    (4, "a", "s2"),
    (None, "a", "s3"),
    (3, None, "s4"),
    (4, "b", "s5"),
]

KEY_PARTS = st.none() | st.integers(0, 4), st.sampled_from([None, "a", "A"])
ROWS = st.lists(st.tuples(*KEY_PARTS, st.sampled_from("xy")), max_size=7)


def apply(strategy, stored_df, batch_df, keys):
    return strategy(stored_df, batch_df, find_matched_keys(stored_df, batch_df, keys))


@pytest.mark.parametrize(
    ("strategy", "keys", "expected"),
    [
        (merge, ["k1"], "s1 s1 s2 s3 s4 s5 t1 t4"),
        (delete_insert, ["k1"], "s1 s2 s3 s4 s5 t1 t4"),
        (merge, ["k1", "k2"], "s1 s2 s3 s4 s5 t1 t3 t4 t5"),
        (delete_insert, ["k1", "k2"], "s1 s2 s3 s4 s5 t1 t3 t4 t5"),
    ],
)
def test_strategies_return_expected_rows(either_join, frame, strategy, keys, expected):
    result_df = apply(strategy, frame(STORED, SCHEMA), frame(BATCH, SCHEMA), keys)
    assert sorted(row.v for row in result_df.collect()) == expected.split()


def test_merge_rejects_identical_batch_rows_for_matched_key(frame):
    with pytest.raises(AmbiguousMergeError, match="'k1': 2"):
        apply(merge, frame(STORED, SCHEMA), frame([*BATCH, BATCH[0]], SCHEMA), ["k1"])


@settings(max_examples=30, deadline=None, derandomize=True, database=None)
@given(stored=ROWS, batch=ROWS, keys=st.sampled_from([["k1"], ["k2", "k1"]]))
def test_strategies_match_duckdb(frame, stored, batch, keys):
    def run_in_duckdb(statements: str):
        conn = duckdb.connect()
        for name, rows in [("t", stored), ("b", batch)]:
            conn.execute(f"CREATE TABLE {name} ({SCHEMA})")
            for row in rows:
                conn.execute(f"INSERT INTO {name} VALUES (?, ?, ?)", row)
        conn.execute(statements)
        return multiset(conn.sql("FROM t").fetchall())

    join_condition = " AND ".join(f"t.{key} = b.{key}" for key in keys)
    input_dfs = frame(stored, SCHEMA), frame(batch, SCHEMA)
    matched_keys = find_matched_keys(*input_dfs, keys)
    expected_delete_insert = run_in_duckdb(
        f"DELETE FROM t USING b WHERE {join_condition}; INSERT INTO t FROM b"
    )
    assert multiset(delete_insert(*input_dfs, matched_keys)) == expected_delete_insert

    merge_sql = f"MERGE INTO t USING b ON {join_condition} WHEN MATCHED THEN UPDATE WHEN NOT MATCHED THEN INSERT"
    try:
        expected_merge = run_in_duckdb(merge_sql)
    except duckdb.Error:
        with pytest.raises(AmbiguousMergeError):
            merge(*input_dfs, matched_keys)
    else:
        assert multiset(merge(*input_dfs, matched_keys)) == expected_merge


def test_stored_rows_are_not_shuffled_when_few_keys_match(spark):
    stored_df = spark.range(1000)
    batch_df = spark.range(990, 5000)
    assert "hashpartitioning" not in physical_plan(
        apply(merge, stored_df, batch_df, ["id"])
    )


def test_merge_distributes_hot_key_updates_across_tasks(spark, frame):
    stored_df = spark.range(1_250_001).select(lit(7).alias("k"), lit("old").alias("v"))
    merged_df = apply(
        merge, stored_df, frame([(7, "new"), (8, "new")], "k int, v string"), ["k"]
    )
    assert multiset(merged_df.groupBy("k", "v").count()) == multiset(
        [(7, "new", 1_250_001), (8, "new", 1)]
    )
    assert max(rows_per_task(merged_df)) < 1_250_001 / 3
