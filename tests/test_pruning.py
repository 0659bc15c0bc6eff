"""Check that incremental loads prune reads and writes, using scan metrics and file listings."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, timestamp_seconds

from martwright import Incremental, Layout, Project, Snapshot, date_of
from martwright.operators.high_water import HighWaterMark
from martwright.plans import incremental
from martwright.plans.summaries import merge_into_summary
from martwright.plans.tables import replace_table
from martwright.session import session_settings
from martwright.warehouse import activity, events
from martwright.warehouse.project import EVENT_WAREHOUSE
from martwright.warehouse.sources import RAW_EVENTS
from tests.helpers import multiset, data_files, count_scanned_rows

DAYS = [datetime(2024, 3, day, 12) for day in range(1, 11)]
EVENTS_WITH_DATE = replace(
    RAW_EVENTS, columns={**RAW_EVENTS.columns, "event_date": "date"}
)


@pytest.fixture
def history(deliveries):
    """Return twenty events per day for ten days, spread across several Spark partitions."""
    rows = [
        {"event_id": n, "user_id": n, "event_time": DAYS[n // 20]} for n in range(200)
    ]
    return deliveries(*rows).repartition(7)


@pytest.fixture
def land(tmp_path):
    def write_events(df) -> str:
        dated_df = df.withColumn("event_date", col("event_time").cast("date"))
        dated_df.write.parquet(
            EVENTS_WITH_DATE.path(str(tmp_path)), "append", partitionBy="event_date"
        )
        return str(tmp_path)

    return write_events


@pytest.fixture
def scans(monkeypatch):
    """Spy on a function, recording the rows scanned for one of its arguments on each call."""

    def spy_on(target, name: str, arg_index: int) -> list[int]:
        original_func = getattr(target, name)
        scan_counts = []

        def wrapper(*args):
            scan_counts.append(count_scanned_rows(args[arg_index]))
            return original_func(*args)

        monkeypatch.setattr(target, name, wrapper)
        return scan_counts

    return spy_on


def test_event_model_prunes_scans_and_rewrites_only_affected_partitions(
    schema, history, deliveries, land, scans
):
    project = Project(
        [EVENTS_WITH_DATE], [EVENT_WAREHOUSE.models["events_incremental"]]
    )
    project.run(schema, land(history))
    table = schema.relation("events_incremental")
    files_before = data_files(table)
    assert len(files_before) == len(DAYS)

    high_water_scans = scans(HighWaterMark, "of", 0)
    batch_scans = scans(incremental, "staged", 1)
    redelivered_df = deliveries(
        {"event_id": 0, "event_time": DAYS[-1] + timedelta(days=1)}
    )
    assert project.run(schema, land(redelivered_df))[table.name].updated == 1
    assert (high_water_scans, batch_scans) == ([20], [21])
    assert (len(files_before & data_files(table)), table.read().count()) == (
        len(DAYS) - 1,
        200,
    )


def test_daily_counts_refresh_scans_only_affected_dates(
    spark, table, history, deliveries, land, scans
):
    activity.build_daily_counts(table, history, run=1)
    late_df = deliveries({"event_time": DAYS[3]})
    scan_counts = scans(activity, "daily_counts", 0)
    activity.refresh_daily_counts(
        table,
        EVENTS_WITH_DATE.read(spark, land(history.union(late_df))),
        late_df,
        run=2,
    )
    assert scan_counts == [21]


def test_timestamp_high_water_mark_skips_older_files(spark, table):
    replace_table(
        table, spark.range(0, 1_000, 1, 10).select(timestamp_seconds("id").alias("t"))
    )
    high_water_mark = HighWaterMark.of(
        table.read().filter("unix_seconds(t) < 950"), "t"
    )
    assert count_scanned_rows(high_water_mark.rows_past(table.read())) == 100


def test_date_partitioning_is_independent_of_session_time_zone(spark, frame, table):
    midnight = datetime(2024, 3, 2, tzinfo=timezone.utc)
    minute = timedelta(minutes=1)
    config = Incremental("k", high_water="t", partition_by=date_of("t", "day"))
    config.load(
        table, frame([(1, midnight - minute), (2, midnight)], "k int, t timestamp")
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        config.load(table, frame([(1, midnight + minute)], "k int, t timestamp"))
    assert (table.partitions(), table.read().count()) == (["2024-03-02"], 2)
    assert table.layout() == Layout.of(table.read(), config.partition_by)


@pytest.mark.parametrize(
    ("partials", "rollup"),
    [
        (events.partial_summaries, events.SUMMARY),
        (events.partial_hourly_counts, events.HOURLY_COUNTS),
    ],
)
def test_single_event_rewrites_one_summary_partition(
    table, history, deliveries, partials, rollup
):
    merge_into_summary(table, partials(history), rollup, run=1)
    files_before = data_files(table)
    late_df = deliveries({"event_id": 1, "user_id": 1, "event_time": DAYS[0]})
    merge_into_summary(table, partials(late_df), rollup, run=2)
    assert len(files_before - data_files(table)) == 1 < len(files_before)
    assert multiset(table) == multiset(rollup.total(partials(history.union(late_df))))


@pytest.mark.parametrize("updated_at", [None, "day"])
def test_snapshot_does_not_rewrite_closed_versions(frame, table, updated_at):
    extracts_df = frame(
        [(1, n, date(2024, 1, n)) for n in (1, 2, 3, 4)], "id int, plan int, day date"
    )
    snapshot = Snapshot(["id"], ["plan"], "day", updated_at)
    snapshot.load(table, extracts_df.filter("plan < 4"))
    files_before = data_files(table)
    snapshot.load(table, extracts_df)
    assert (
        len(files_before),
        len(files_before & data_files(table)),
        table.read().count(),
    ) == (3, 2, 4)


def test_snapshot_accepts_version_number_as_updated_at(frame, table):
    extracts_df = frame(
        [(1, n, date(2024, 1, n)) for n in (1, 2, 3)], "id int, version int, day date"
    )
    Snapshot(["id"], [], "day", updated_at="version").load(table, extracts_df)
    assert multiset(table) == multiset([(1, 1, 2), (1, 2, 3), (1, 3, None)])
