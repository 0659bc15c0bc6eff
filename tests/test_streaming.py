"""Streaming output is independent of arrival order, micro-batch size, restarts and replays."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from martwright import Incremental
from martwright.errors import MartwrightError, ReadOnlyRelationError
from martwright.operators.latest import latest_per_key
from martwright.plans.summaries import merge_into_summary
from martwright.plans.tables import append_rows, replace_table
from martwright.streaming import sinks
from martwright.streaming.files import read_parquet_stream
from martwright.warehouse import events
from martwright.warehouse.sources import RAW_EVENTS
from tests.helpers import multiset

TIMES = [datetime(2024, 3, 10) + timedelta(minutes=50 * n) for n in range(5)]


@pytest.fixture
def files(deliveries):
    """Return three DataFrames, one per file, of out-of-order events with duplicate and null IDs."""
    random_choice = random.Random(1).choice

    def make_event():
        return {
            "event_id": random_choice([None, *range(25)]),
            "user_id": random_choice([None, 1, 2]),
            "event_time": random_choice([None, datetime(1970, 1, 1), *TIMES]),
            "platform": random_choice([None, "web"]),
            "arrived_at": random_choice(TIMES),
        }

    return [deliveries(*[make_event() for _ in range(15)]) for _ in range(3)]


@pytest.fixture
def everything(files):
    return files[0].union(files[1]).union(files[2])


@pytest.fixture
def run_stream(spark, files, tmp_path, monkeypatch):
    """Stream one file, then restart with two more, failing once between a write and its commit."""
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = str(tmp_path / "progress")
    original_foreach_batch = DataStreamWriter.foreachBatch
    batch_ids = []

    def write_then_fail_once(write, batch_df, batch_id):
        write(batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise RuntimeError("the machine is gone")

    monkeypatch.setattr(
        DataStreamWriter,
        "foreachBatch",
        lambda self, write: original_foreach_batch(
            self, partial(write_then_fail_once, write)
        ),
    )

    def run(make_sink) -> list[int]:
        def process_available_files():
            stream = read_parquet_stream(
                spark, landing_dir, RAW_EVENTS.schema, max_batch_bytes=1
            )
            make_sink(stream).catch_up(checkpoint_dir)

        for file_group in (files[:1], files[1:]):
            for file_df in file_group:
                file_df.coalesce(1).write.parquet(landing_dir, mode="append")
            try:
                process_available_files()
            except StreamingQueryException as error:
                assert "the machine is gone" in str(error)
                process_available_files()
        return batch_ids

    return run


def test_append(run_stream, everything, table):
    run_stream(lambda stream: sinks.append_to(stream, table))
    assert multiset(table) == multiset(everything)


def test_append_sink_table_rejects_other_writes(run_stream, everything, table):
    run_stream(lambda stream: sinks.append_to(stream, table))
    writers = [
        append_rows,
        replace_table,
        Incremental("event_id").load,
        lambda t, _: t.truncate(),
    ]
    for write in writers:
        with pytest.raises(ReadOnlyRelationError, match="appending stream"):
            write(table, everything)
    assert multiset(table) == multiset(everything)


def test_append_sink_rejects_existing_rows_and_changed_checkpoint(
    spark, files, table, tmp_path
):
    landing_dir, checkpoint_dir, other_checkpoint_dir = (
        str(tmp_path / name) for name in ("landing", "progress", "other")
    )
    files[0].write.parquet(landing_dir)
    replace_table(table, files[1])
    sink = sinks.append_to(
        read_parquet_stream(spark, landing_dir, RAW_EVENTS.schema), table
    )
    with pytest.raises(MartwrightError, match="would hide"):
        sink.catch_up(checkpoint_dir)
    table.truncate()
    sink.catch_up(checkpoint_dir)
    with pytest.raises(MartwrightError, match="belongs to the stream"):
        sink.catch_up(other_checkpoint_dir)
    assert multiset(table) == multiset(files[0])


def test_upsert(run_stream, everything, table):
    quarantine = table.sibling("_quarantine")
    order_by = events.DELIVERY_ORDER
    batch_ids = run_stream(
        lambda s: sinks.upsert_latest(s, table, quarantine, ["event_id"], order_by)
    )
    assert batch_ids == [0, 1, 1, 2]
    valid_df = everything.filter("event_id IS NOT NULL")
    assert multiset(table) == multiset(latest_per_key(valid_df, ["event_id"], order_by))
    assert multiset(quarantine.read().drop("batch_id")) == multiset(
        everything.filter("event_id IS NULL")
    )


@pytest.mark.parametrize(
    ("partials", "rollup"),
    [
        (events.partial_summaries, events.SUMMARY),
        (events.partial_hourly_counts, events.HOURLY_COUNTS),
    ],
)
def test_summaries(run_stream, everything, table, partials, rollup):
    assert run_stream(lambda s: sinks.summarize_into(partials(s), table, rollup)) == [
        0,
        1,
        1,
        2,
    ]
    assert multiset(table) == multiset(rollup.total(partials(everything)))


def test_summary_sink_rejects_stream_with_lost_checkpoint(
    spark, files, table, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    files[0].write.parquet(landing_dir)
    merge_into_summary(table, events.partial_summaries(files[1]), events.SUMMARY, run=5)
    partials_df = events.partial_summaries(
        read_parquet_stream(spark, landing_dir, RAW_EVENTS.schema)
    )
    with pytest.raises(StreamingQueryException, match="ahead of this stream"):
        sinks.summarize_into(partials_df, table, events.SUMMARY).catch_up(
            str(tmp_path / "new")
        )


def test_stateful_totals(run_stream, everything, table):
    def make_sink(stream):
        return sinks.upsert_totals(
            events.find_key_violations(stream), table, ["event_id"]
        )

    assert run_stream(make_sink) == [0, 1, 1, 2]
    assert multiset(table) == multiset(events.find_key_violations(everything))


def test_streaming_load_matches_equivalent_batch_loads(run_stream, files, table):
    config = Incremental("event_id", high_water="event_id", latest_by=["arrived_at"])
    assert run_stream(lambda stream: sinks.load_into(stream, table, config)) == [
        0,
        1,
        1,
        2,
    ]
    batch_table = table.sibling("_twin")
    for file_df in files:
        config.load(batch_table, file_df)
    assert multiset(table) == multiset(batch_table)


def test_replay_is_idempotent_with_null_high_water_mark(run_stream, everything, table):
    config = Incremental(high_water="event_time")
    run_stream(
        lambda stream: sinks.load_into(
            stream.filter("event_time IS NULL"), table, config
        )
    )
    assert multiset(table) == multiset(everything.filter("event_time IS NULL"))


def test_load_into_rejects_non_idempotent_config(files, table):
    with pytest.raises(ValueError, match="high_water"):
        sinks.load_into(files[0], table, Incremental("event_id"))
