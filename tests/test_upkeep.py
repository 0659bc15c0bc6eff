"""Incrementally updated tables match a full rebuild, and reruns are idempotent."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from martwright import Snapshot, WriteReport
from martwright.plans.summaries import merge_into_summary
from martwright.plans.tables import replace_view
from martwright.warehouse import activity, events
from martwright.warehouse.landing import load_export
from martwright.warehouse.sessions import update_sessions
from martwright.warehouse.sources import EXPORT_LINES
from tests.helpers import multiset, data_files, relation_names

NOON = datetime(2024, 1, 31, 12)


def test_summary_merge_is_idempotent_per_run(deliveries, table):
    events_df = deliveries({"event_time": NOON}, {})
    for run in (1, 1, 2, 2, 1):
        merge_into_summary(
            table, events.partial_summaries(events_df), events.SUMMARY, run
        )
    assert multiset(table) == multiset([(None, None, 4, NOON, NOON)])


def test_daily_refresh_overwrites_only_affected_partitions(deliveries, table):
    initial_df = deliveries(
        *[{"event_time": NOON + timedelta(days=n), "user_id": 1} for n in range(3)]
    )
    late_df = deliveries({"event_time": NOON, "user_id": 1}, {"event_time": None})
    activity.build_daily_counts(table, initial_df, run=1)
    files_before = data_files(table)
    for _ in range(2):
        activity.refresh_daily_counts(table, initial_df.union(late_df), late_df, run=2)
        counts = multiset(table.read().select("events", "users", "built_in_run"))
        assert counts == multiset([(2, 1, 2), (1, 1, 1), (1, 1, 1)])
    assert len(files_before & data_files(table)) == 2


def reference_sessions(visits: list[tuple[int, datetime]]) -> list[list]:
    sessions = []
    for user, time in sorted(visits):
        last = sessions[-1] if sessions else None
        if last and last[0] == user and time - last[2] <= timedelta(minutes=30):
            last[2:] = time, last[3] + 1
        else:
            sessions.append([user, time, time, 1])
    return sessions


def test_sessions_are_independent_of_arrival_order(either_join, deliveries, table):
    rng = random.Random(3)
    visits = [
        (
            rng.randrange(3),
            NOON
            + timedelta(minutes=15 * rng.randrange(90), microseconds=rng.randrange(2)),
        )
        for _ in range(150)
    ]
    for run in (0, 1, 1, 2):
        batch = [{"user_id": user, "event_time": time} for user, time in visits[run::3]]
        update_sessions(
            table, deliveries(*batch, {"user_id": 1}, {"event_time": NOON}), run
        )
    actual_df = table.read().select("user_id", "session_start", "session_end", "events")
    assert multiset(actual_df) == multiset(reference_sessions(visits))
    assert relation_names(table.schema) == [table.name]


def test_late_event_merges_sessions_across_months_without_rewriting_older_partitions(
    deliveries, table
):
    midnight = datetime(2024, 7, 1)
    gap = timedelta(minutes=25)
    times = [datetime(2024, m, 1) for m in range(1, 6)] + [
        midnight - gap,
        midnight + gap,
    ]
    update_sessions(
        table, deliveries(*[{"user_id": 1, "event_time": t} for t in times]), run=1
    )
    files_before = data_files(table)
    update_sessions(table, deliveries({"user_id": 1, "event_time": midnight}), run=2)
    actual_df = table.read().select("user_id", "session_start", "session_end", "events")
    assert multiset(actual_df) == multiset(
        reference_sessions([(1, time) for time in [*times, midnight]])
    )
    assert len(files_before & data_files(table)) == 5


@pytest.mark.parametrize(
    ("updated_at", "expected"),
    [
        (None, [("a", 1, 3), ("a", 4, 5), (None, 5, None)]),
        ("changed_on", [("a", 1, 2), ("a", 2, None)]),
    ],
)
def test_snapshot_handles_deleted_and_reinserted_record(
    frame, table, updated_at, expected
):
    def to_date(day):
        return day and date(2024, 1, day)

    rows = [
        (1, "a", 1, 1),
        (1, "a", 2, 2),
        (2, "x", 3, 3),
        (1, "a", 4, 1),
        (1, None, 5, 2),
    ]
    extracts_df = frame(
        [
            (key, plan, to_date(taken_on), to_date(changed_on))
            for key, plan, taken_on, changed_on in rows * 2
        ],
        "id int, plan string, taken_on date, changed_on date",
    )
    snapshot = Snapshot(["id"], ["plan"], "taken_on", updated_at)
    initial_report = snapshot.load(table, extracts_df.filter("taken_on = '2024-01-01'"))
    assert initial_report == WriteReport("snapshot", inserted=1)
    assert snapshot.load(table, extracts_df).inserted == len(expected)
    assert snapshot.load(table, extracts_df) == WriteReport("snapshot")
    versions = multiset(table.read().filter("id = 1").drop("id"))
    assert versions == multiset(
        [(plan, to_date(start), to_date(end)) for plan, start, end in expected]
    )


def test_extract_with_conflicting_rows_leaves_history_unchanged(frame, table):
    rows = [
        (1, "a", date(2024, 1, 1)),
        (1, "a", date(2024, 1, 2)),
        (1, None, date(2024, 1, 2)),
    ]
    with pytest.raises(PySparkException, match="conflicting rows for key 1"):
        Snapshot(["id"], ["plan"], "day").load(
            table, frame(rows, "id int, plan string, day date")
        )
    assert multiset(table) == multiset([(1, "a", date(2024, 1, 1), None)])


def test_snapshot_rejects_view_as_target(frame, table):
    replace_view(table, "SELECT 1 AS id")
    with pytest.raises(ValueError, match="view"):
        Snapshot(["id"], [], "day").load(table, frame([], "id int, day date"))


def test_deduplication_counts_deliveries_and_quarantines_null_ids(deliveries, table):
    events_df = deliveries(
        {"event_id": 1, "arrived_at": NOON, "event_type": "first"},
        {"event_id": 1, "arrived_at": NOON + timedelta(seconds=1)},
        {"event_type": "no id"},
    )
    events.store_deduplicated(table, events_df)
    assert multiset(
        table.read().select("event_id", "event_type", "deliveries")
    ) == multiset([(1, None, 2)])
    assert multiset(
        table.sibling("_quarantine").read().select("event_type")
    ) == multiset([("no id",)])


def test_load_export_is_idempotent(frame, table):
    # Synthetic CSV lines: one valid, one truncated, and one with a non-numeric ID.
    raw_lines = ["1,a,2,,,web", '2,"cut', "x,a,2,,,web"]
    rows = [(n, "a.csv", n + 1, line) for n, line in enumerate(raw_lines)]
    lines_df = frame(rows, EXPORT_LINES.schema.toDDL())
    quarantine = table.sibling("_quarantine")
    for _ in range(2):
        load_export(table, quarantine, lines_df)
    assert multiset(table) == multiset([(0, 1, "a", 2, None, None, "web")])
    assert multiset(quarantine) == multiset(
        [
            (1, "a.csv", 2, raw_lines[1], "bad_format"),
            (2, "a.csv", 3, raw_lines[2], "bad_value"),
        ]
    )
