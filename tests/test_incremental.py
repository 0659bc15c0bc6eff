"""Tests for incremental loads: batch selection, write strategies and write reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from martwright import Docs, Incremental, WriteReport
from martwright.catalog.docs import persist_docs
from martwright.errors import AmbiguousMergeError, MissingColumnsError
from martwright.operators.high_water import HighWaterMark
from martwright.plans.tables import append_rows, replace_table, replace_view
from martwright.warehouse.events import MERGE_NEWER_EVENTS, with_load_time
from martwright.warehouse.sources import STORED_EVENTS
from tests.helpers import multiset, failing, data_files, relation_names

SCHEMA = "k int, t int"
STORED = [(1, 1), (1, 2), (2, 3), (None, 4)]


@pytest.fixture
def stored(frame, table):
    replace_table(table, frame(STORED, SCHEMA))
    return table


@pytest.mark.parametrize(
    "settings",
    [
        {"strategy": "upsert"},
        {"unique_key": []},
        {"unique_key": ""},
        {"latest_by": ["t"]},
        {"lookback": timedelta(days=1)},
    ],
)
def test_invalid_settings_are_rejected(settings):
    with pytest.raises(ValueError):
        Incremental(**settings)


def test_missing_key_column_is_rejected_before_initial_load(frame, table):
    with pytest.raises(MissingColumnsError, match="nope"):
        Incremental("nope").load(table, frame(STORED, SCHEMA))
    assert relation_names(table.schema) == []


@pytest.mark.parametrize(
    ("settings", "report", "kept"),
    [
        (Incremental("k"), WriteReport("merge", 2, updated=2), [(1, 9), *STORED[2:]]),
        (
            Incremental("k", "delete+insert"),
            WriteReport("delete+insert", 3, deleted=2),
            STORED[2:],
        ),
        (Incremental("k", "append"), WriteReport("append", 3), STORED),
        (Incremental(None, "merge"), WriteReport("append", 3), STORED),
        (Incremental(None, "delete+insert"), WriteReport("append", 3), STORED),
    ],
)
def test_strategy_produces_expected_rows_and_report(
    frame, stored, settings, report, kept
):
    batch_df = frame(
        [(9, "x", 1), (9, "x", 5), (9, "x", None)], "T bigint, extra string, k int"
    )
    assert settings.load(stored, batch_df) == report
    assert multiset(stored) == multiset([*kept, (1, 9), (5, 9), (None, 9)])
    assert relation_names(stored.schema) == [stored.name]


@pytest.mark.parametrize("rows", [[], [(7, 7)]])
def test_unmatched_batch_does_not_rewrite_files(frame, stored, rows):
    files_before = data_files(stored)
    Incremental("k").load(stored, frame(rows, SCHEMA))
    assert files_before <= data_files(stored)
    assert multiset(stored) == multiset([*STORED, *rows])


def test_rejected_and_failed_loads_leave_table_unchanged(frame, stored):
    settings = Incremental("k", add_new_columns=True)
    with pytest.raises(AmbiguousMergeError):
        settings.load(stored, frame([(2, 8, 0), (2, 9, 0)], f"{SCHEMA}, extra int"))
    with pytest.raises(MissingColumnsError):
        settings.load(stored, frame([(2,)], "k int"))
    for full_refresh in (False, True):
        with pytest.raises(PySparkException, match="broken"):
            settings.load(
                stored, failing(frame(STORED, SCHEMA)), full_refresh=full_refresh
            )
    assert multiset(stored) == multiset(STORED)
    assert relation_names(stored.schema) == [stored.name]


@pytest.mark.parametrize("strategy", ["delete+insert", "append"])
def test_new_session_restarts_interrupted_load(spark, frame, stored, strategy):
    def interrupt(_):
        raise KeyboardInterrupt

    source = stored.sibling("_source")
    replace_table(source, frame([*STORED, (8, 5)], SCHEMA))
    settings = Incremental("k", strategy, high_water="t")
    with pytest.raises(KeyboardInterrupt):
        settings.load(stored, source.read(), audit=interrupt)
    assert multiset(stored) == multiset(STORED)
    assert "things__tmp" in relation_names(stored.schema)

    for _ in range(2):
        session = spark.newSession()
        settings.load(stored.in_session(session), source.in_session(session).read())
        assert multiset(stored.in_session(session)) == multiset([*STORED, (8, 5)])
    assert relation_names(stored.schema) == [stored.name, source.name]


def test_task_retries_write_and_count_rows_exactly_once(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    def make_flaky_range(start: int, end: int):
        return spark.range(start, end, numPartitions=2).mapInArrow(
            fail_first_attempt, "id bigint"
        )

    assert Incremental("id").load(table, make_flaky_range(0, 100)) == WriteReport(
        "create", 100
    )
    assert Incremental("id").load(table, make_flaky_range(60, 130)) == WriteReport(
        "merge", 30, 40
    )
    assert multiset(table) == multiset(spark.range(130))


def test_full_build_replaces_view_and_preserves_underlying_table(frame, stored):
    model = stored.sibling("_model")
    replace_view(model, f"SELECT * FROM {stored}")
    Incremental("k", high_water="t").load(model, frame([(1, 0), (1, 0)], SCHEMA))
    assert (model.kind(), multiset(model), multiset(stored)) == (
        "table",
        multiset([(1, 0)] * 2),
        multiset(STORED),
    )


def test_merge_preserves_table_and_column_descriptions(frame, stored):
    persist_docs(stored, Docs("Things", {"k": "The key"}))
    layout_before = stored.layout()
    Incremental("k").load(stored, frame([(2, 9)], SCHEMA))
    assert stored.layout() == layout_before


def test_merge_moves_rows_and_rewrites_only_affected_partitions(frame, table):
    settings = Incremental("k", partition_by="T", add_new_columns=True)
    settings.load(table, frame([(k, k) for k in range(6)], "t int, k int"))
    files_before = data_files(table)
    settings.load(table, frame([(0, 9, "moved")], f"{SCHEMA}, note string"))
    expected = [(0, 9, "moved"), *[(k, k, None) for k in range(1, 6)]]
    assert multiset(table.read().select("k", "t", "note")) == multiset(expected)
    assert len(files_before & data_files(table)) == 5


def test_merge_keeps_latest_record_and_is_idempotent(frame, stored):
    backlog_df = frame(
        [(1, 5, 2), (1, 9, 1), (7, None, 1), (7, 1, 1)], f"{SCHEMA}, batch_no int"
    )
    for _ in range(2):
        Incremental("k", latest_by=["batch_no"]).load(stored, backlog_df)
        assert multiset(stored) == multiset([(1, 5), (1, 5), (7, 1), *STORED[2:]])


def test_each_run_sets_one_load_time_on_upserted_rows_only(frame, table):
    def make_events(*ids_and_days):
        rows = [(i, "x", 1, datetime(2024, 1, day), None) for i, day in ids_and_days]
        return with_load_time(frame(rows, STORED_EVENTS.schema[:5].toDDL()))

    MERGE_NEWER_EVENTS.load(table, make_events((1, 1), (2, 2)))
    (first_load_time,) = {row.loaded_at for row in table.read().collect()}
    MERGE_NEWER_EVENTS.load(table, make_events((1, 1), (2, 3), (3, 4), (4, 2)))
    loaded_at = dict(table.read().select("event_id", "loaded_at").collect())
    assert sorted(loaded_at) == [1, 2, 3]
    assert first_load_time == loaded_at[1] < loaded_at[2] == loaded_at[3]


@pytest.mark.parametrize(
    ("data_type", "mark", "step"),
    [
        ("timestamp_ntz", datetime(2024, 3, 10, 2, 30), timedelta(microseconds=1)),
        (
            "timestamp",
            datetime(2024, 11, 3, 6, 30, tzinfo=timezone.utc),
            timedelta(microseconds=1),
        ),
        ("date", date(2024, 3, 10), timedelta(days=1)),
        ("bigint", 2**62, 1),
        ("decimal(20,2)", Decimal("1.25"), Decimal("0.01")),
    ],
)
def test_high_water_mark_is_exact_and_excludes_ties_and_nulls(
    frame, data_type, mark, step
):
    boundary_rows = [(-1, mark - step), (0, mark), (1, mark + step), (2, None)]
    df = frame(boundary_rows, f"n int, t {data_type}")
    high_water_mark = HighWaterMark.of(df.filter("n = 0"), "t")
    assert multiset(high_water_mark.rows_past(df).select("n")) == multiset([(1,)])
    assert HighWaterMark.of(df.filter("n = 2"), "t").rows_past(df).count() == 4


def test_high_water_mark_comparison_uses_target_column_type(frame, table):
    replace_table(table, frame([(date(2024, 1, 1),)], "t date"))
    batch_df = frame([(datetime(2024, 1, 2, 10),)], "t timestamp_ntz")
    assert [
        Incremental(high_water="t").load(table, batch_df).inserted for _ in range(2)
    ] == [1, 0]


def test_high_water_mark_ignores_stale_table_property(frame, stored):
    settings = Incremental("k", high_water="t")
    settings.load(stored, frame([(8, 5)], SCHEMA))
    assert stored.layout().properties == {"martwright.high_water.t": "4"}
    stored.truncate()
    append_rows(stored, frame([(1, 1)], SCHEMA))
    settings.load(stored, frame([(2, 1), (3, 2)], SCHEMA))
    assert multiset(stored) == multiset([(1, 1), (3, 2)])


def test_resolve_by_deduplicates_only_matched_keys(frame, stored):
    batch_df = frame([(1, 8), (1, 9), (7, 1), (7, 2), (None, 5)], SCHEMA)
    assert Incremental("k", resolve_by=["t"]).load(stored, batch_df) == WriteReport(
        "merge", 3, 2
    )
    assert multiset(stored) == multiset(
        [(1, 9), (1, 9), (7, 1), (7, 2), (None, 5), *STORED[2:]]
    )
