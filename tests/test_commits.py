"""Tests that a write failing at any step is rolled back and can be retried without data loss."""

from __future__ import annotations

from dataclasses import replace
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, when

from martwright import Incremental, Layout, Model, Project, Relation
from martwright.catalog.commits import recover_interrupted_write
from martwright.plans.compaction import compact, get_partition_stats
from martwright.plans.tables import append_rows, replace_table, rewrite_rows
from tests.helpers import multiset, data_files, relation_names

SCHEMA = "k int, v string, part int"
STORED = [(k, "old", k or None) for k in range(6)]
MERGE = Incremental("k", partition_by="part")


@pytest.fixture
def stored(frame, table):
    MERGE.load(table, frame(STORED, SCHEMA))
    return table


@pytest.fixture
def failing_step(monkeypatch):
    """Run a write with an error injected at its nth table mutation; return whether it was raised.

    SQL statements fail before executing. Inserts fail afterwards, simulating a catalog outage.
    """

    def run(table: Relation, step: int, error: type[BaseException], write) -> bool:
        step_counter = count()
        original_sql = SparkSession.sql
        original_insert = DataFrameWriter.insertInto

        def patched_sql(session, sql_text, *args, **kwargs):
            is_mutation = (
                sql_text.startswith("ALTER")
                or sql_text.startswith("DROP")
                and "undo" in sql_text
            )
            if is_mutation and next(step_counter) == step:
                raise error
            return original_sql(session, sql_text, *args, **kwargs)

        def patched_insert(writer, name, *args):
            original_insert(writer, name, *args)
            if name == str(table) and next(step_counter) == step:
                raise error

        with monkeypatch.context() as patch:
            patch.setattr(SparkSession, "sql", patched_sql)
            patch.setattr(DataFrameWriter, "insertInto", patched_insert)
            try:
                write()
            except error:
                return True
        return False

    return run


@pytest.mark.parametrize(
    "batch",
    [
        [(1, "new", 9)],
        [(k, "new", 9) for k in range(5)],
        [(7, "new", 1), (8, "new", 8)],
    ],
    ids=["small share", "large share", "append"],
)
def test_error_at_any_step_rolls_back_immediately(frame, stored, failing_step, batch):
    batch_df = frame(batch, SCHEMA)
    for step in count():
        if not failing_step(
            stored, step, OSError, lambda: MERGE.load(stored, batch_df)
        ):
            break
        assert (multiset(stored), relation_names(stored.schema)) == (
            multiset(STORED),
            [stored.name],
        )
        assert stored.properties() == {}
    assert step >= 3
    assert multiset(stored) == multiset(
        {row[0]: row for row in [*STORED, *batch]}.values()
    )


def test_recovery_rolls_back_rows_and_run_number_at_any_step(stored, failing_step):
    def update_partition(df):
        return df.withColumn("part", when(col("k") < 2, 9).otherwise(col("part")))

    def write():
        rewrite_rows(
            stored,
            update_partition,
            lambda df: df.union(update_partition(df)).filter("k < 2"),
            run=4,
        )

    for step in count():
        if not failing_step(stored, step, KeyboardInterrupt, write):
            break
        recover_interrupted_write(stored)
        assert (multiset(stored), relation_names(stored.schema)) == (
            multiset(STORED),
            [stored.name],
        )
        assert not stored.layout().has_run(4)
    assert step >= 4 and stored.layout().has_run(4)


@pytest.mark.parametrize("key", [1, 7], ids=["rewrite", "append"])
def test_failed_load_does_not_add_columns(frame, stored, failing_step, key):
    batch_df = frame([(key, "new", 1, 5)], f"{SCHEMA}, extra int")
    layout = stored.layout()
    evolving_merge = replace(MERGE, add_new_columns=True)
    for step in count():
        if not failing_step(
            stored, step, OSError, lambda: evolving_merge.load(stored, batch_df)
        ):
            break
        assert (stored.layout(), multiset(stored)) == (layout, multiset(STORED))
    assert step >= 2 and "extra" in stored.read().columns


def test_rewrite_rejects_rows_outside_affected_partitions(stored):
    with pytest.raises(PySparkException, match="outside the affected"):
        rewrite_rows(
            stored,
            lambda df: df.withColumn("part", lit(3)),
            lambda df: df.filter("k = 1"),
        )
    assert multiset(stored) == multiset(STORED)


@pytest.mark.parametrize("partition_by", [None, "part"])
@pytest.mark.parametrize("strategy", ["merge", "append"])
def test_restart_recovers_partially_committed_append(
    spark, frame, table, monkeypatch, partition_by, strategy
):
    rows = [(k, "v", k // 4) for k in range(12)]
    settings = Incremental("k", strategy, high_water="k", partition_by=partition_by)
    settings.load(table, frame(rows[:3], SCHEMA))
    original_insert = DataFrameWriter.insertInto
    table_path = f"{table.schema.location}/{table.name}"

    def simulate_partial_commit(writer, name, *args):
        if name != str(table):
            return original_insert(writer, name, *args)
        partial_df = frame([rows[3], *rows[-2:]], SCHEMA)
        partial_df.write.parquet(table_path, mode="append", partitionBy=partition_by)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DataFrameWriter, "insertInto", simulate_partial_commit)
        settings.load(table, frame(rows, SCHEMA))
    reopened_table = table.in_session(spark.newSession())
    assert (
        settings.load(
            reopened_table, reopened_table.spark.createDataFrame(rows, SCHEMA)
        ).inserted
        == 9
    )
    assert (multiset(reopened_table), relation_names(table.schema)) == (
        multiset(rows),
        [table.name],
    )


class TestAfterAKilledRewrite:
    @pytest.fixture(autouse=True)
    def killed(self, frame, stored, failing_step):
        batch_df = frame([(1, "new", 9)], SCHEMA)
        assert failing_step(
            stored, 1, KeyboardInterrupt, lambda: MERGE.load(stored, batch_df)
        )
        assert "things__swap_undo" in relation_names(stored.schema)

    @pytest.mark.parametrize("empty", [Relation.truncate, Relation.drop])
    def test_rows_are_not_restored_after_truncate_or_drop(self, frame, stored, empty):
        empty(stored)
        MERGE.load(stored, frame([(7, "later", 7)], SCHEMA))
        assert (multiset(stored), relation_names(stored.schema)) == (
            multiset([(7, "later", 7)]),
            [stored.name],
        )

    def test_rename_preserves_original_rows(self, stored):
        stored.rename(renamed_table := stored.sibling("_moved"))
        assert multiset(renamed_table) == multiset(STORED)

    def test_data_dictionary_excludes_helper_tables(self, stored):
        docs_df = Project([], [Model(stored.name, "SELECT 1")]).docs(stored.schema)
        assert {row.table_name for row in docs_df.collect()} == {stored.name}


class TestCompaction:
    @pytest.fixture
    def scattered(self, frame, table):
        """Write three files each to a small and a large partition of duplicates, one to a third."""
        initial_df = frame([(0, "a", 1)], SCHEMA)
        replace_table(table, initial_df, Layout.of(initial_df, "part"))
        for _ in range(3):
            append_rows(table, frame([(1, "b", None), *[(2, "c", 2)] * 5], SCHEMA))
        return table

    def test_rewrites_only_fragmented_partitions_and_is_idempotent(self, scattered):
        rows_before = multiset(scattered)
        files_before = data_files(scattered)
        assert compact(scattered, rows_per_file=10) == 2
        files_after = data_files(scattered)
        file_counts = dict(get_partition_stats(scattered).drop("row_count").collect())
        assert (file_counts[None], file_counts[1]) == (1, 1) and file_counts[2] <= 2
        assert (multiset(scattered), len(files_before & files_after)) == (
            rows_before,
            1,
        )
        assert (
            compact(scattered, rows_per_file=10) == 0
            and data_files(scattered) == files_after
        )
        files_on_disk = Path(urlparse(scattered.schema.location).path).rglob(
            "*.parquet"
        )
        assert len(list(files_on_disk)) == len(files_after)

    def test_failure_preserves_original_rows(self, scattered, failing_step):
        rows_before = multiset(scattered)
        assert failing_step(scattered, 1, OSError, lambda: compact(scattered))
        assert (multiset(scattered), relation_names(scattered.schema)) == (
            rows_before,
            [scattered.name],
        )
