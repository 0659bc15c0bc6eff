"""Tests for jobs with no SQL equivalent: sketches, ML models, previews and catalog reports."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import array_repeat, col, explode, to_date

from martwright.catalog.scratch import scratch_scope
from martwright.jobs.registry import all_jobs
from martwright.warehouse.monitoring import detect_volume_anomalies
from martwright.warehouse.returns import return_scores
from martwright.warehouse.segments import segment_users
from martwright.warehouse.sources import RAW_EVENTS
from tests.helpers import multiset, connect_duckdb
from tests.odd_tables import write_edge_case_tables

JOBS = all_jobs()


@pytest.fixture(autouse=True)
def scratch():
    with scratch_scope():
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, tmp_path) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.1")
    write_edge_case_tables(tmp_path)
    return str(tmp_path)


def test_approx_weekly_users_are_close_to_exact_count(spark, data_dir):
    reference = connect_duckdb(data_dir).sql("""
        SELECT date_trunc('week', event_time)::DATE, platform, count(*), count(DISTINCT user_id)
        FROM raw_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
    """)
    exact_counts = {row[:3]: row[3] for row in reference.fetchall()}
    rows = JOBS["approx_active_users"](spark, data_dir).collect()
    assert multiset(row[:3] for row in rows) == multiset(exact_counts)
    assert all(
        abs(row.users - exact_counts[row[:3]]) <= 0.03 * exact_counts[row[:3]]
        for row in rows
    )


def test_delay_percentiles_are_within_rank_error_tolerance(spark, data_dir):
    reference = connect_duckdb(data_dir).sql("""
        SELECT platform, list_sort(list((epoch_us(arrived_at) - epoch_us(event_time)) / 1e6))
        FROM raw_events WHERE event_time IS NOT NULL GROUP BY platform
    """)
    delays = dict(reference.fetchall())
    rows = JOBS["approx_arrival_delay"](spark, data_dir).collect()
    assert multiset(row[:2] for row in rows) == multiset(
        (name, len(d)) for name, d in delays.items()
    )
    for platform, n, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * n), 1)
            max_rank = min(math.ceil((quantile + 0.002) * n) + 1, n)
            assert (
                delays[platform][min_rank - 1]
                <= estimate
                <= delays[platform][max_rank - 1]
            )


def test_sample_keeps_all_rows_for_ten_percent_of_users(spark, data_dir):
    source_rows = (
        connect_duckdb(data_dir)
        .sql("FROM raw_events WHERE user_id IS NOT NULL")
        .fetchall()
    )
    sample_rows = JOBS["user_sample"](spark, data_dir).collect()
    sampled_ids = {row.user_id for row in sample_rows}
    user_count = len({row[2] for row in source_rows})
    assert multiset(sample_rows) == multiset(
        row for row in source_rows if row[2] in sampled_ids
    )
    assert abs(len(sampled_ids) - user_count / 10) <= 1.5 * math.sqrt(user_count) + 1


@pytest.mark.parametrize(
    ("job", "table", "cap"),
    [
        ("staged_events_preview", "raw_events", 1000),
        ("limit_rows", "stored_events", 100),
    ],
)
def test_limited_results_are_subset_of_source(spark, data_dir, job, table, cap):
    result_df = JOBS[job](spark, data_dir)
    source_rows = multiset(
        spark.read.parquet(f"{data_dir}/{table}.parquet").select(*result_df.columns)
    )
    rows = multiset(result_df)
    assert rows <= source_rows and rows.total() == min(cap, source_rows.total())


def test_segments_have_low_variance_and_match_nearest_centroid(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    counts = connect_duckdb(data_dir).sql("""
        PIVOT (
            SELECT user_id, category FROM raw_events JOIN tracking_plan USING (event_type)
            WHERE user_id IS NOT NULL
        ) ON category USING count(*) ORDER BY user_id
    """)
    user_ids, counts = np.hsplit(np.array(counts.fetchall()), [1])
    rows = np.array(sorted(JOBS["user_segments"](spark, data_dir).collect()))
    assert (rows[:, 0] == user_ids[:, 0]).all() and (
        rows[:, 1] == counts.sum(axis=1)
    ).all()

    profiles = counts / counts.sum(axis=1, keepdims=True)
    segments = rows[:, 2]
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99
    total_sum_of_squares = profiles.var(axis=0).sum() * len(profiles)
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.25 * total_sum_of_squares


@pytest.mark.parametrize("kinds", ["a", "ab", "abcd"])
def test_few_distinct_profiles_get_separate_segments_even_if_rare(
    frame, deliveries, kinds
):
    tracking_plan_df = frame(
        [(kind, kind.upper()) for kind in "abcd"], "event_type string, category string"
    )
    rows = [
        {"user_id": n, "event_type": kind} for n, kind in enumerate("a" * 300 + kinds)
    ]
    ignored_rows = [{"event_type": "a"}, {"user_id": -1, "event_type": "unplanned"}]
    segments = dict(
        segment_users(deliveries(*rows, *ignored_rows), tracking_plan_df)
        .drop("events")
        .collect()
    )
    assert len(segments) == len(rows)
    assert len(set(segments.values())) == len(kinds)
    assert len({segments[user_id] for user_id in range(301)}) == 1


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    score_diffs = scores[labels][:, None] - scores[~labels]
    return (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2


def test_return_scores_predict_holdout_period(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    ground_truth = connect_duckdb(data_dir).sql("""
        SELECT user_id, count(*) FILTER (is_history) AS history_rows,
               epoch(max(arrived_at) FILTER (is_history))::BIGINT, bool_or(NOT is_history)
        FROM (SELECT *, arrived_at < TIMESTAMP '2024-04-17' AS is_history FROM raw_events)
        WHERE user_id IS NOT NULL GROUP BY user_id HAVING history_rows > 0 ORDER BY user_id
    """)
    ground_truth = ground_truth.fetchall()
    rows = sorted(JOBS["user_return_model"](spark, data_dir).collect())
    assert [row[:2] for row in rows] == [row[:2] for row in ground_truth]

    scores = np.array([row.score for row in rows])
    last_seen, labels = (
        np.array([row[index] for row in ground_truth]) for index in (2, 3)
    )
    assert area_under_curve(scores, labels) >= area_under_curve(last_seen, labels)
    assert abs(scores.mean() - labels.mean()) <= 0.05


def test_return_scores_do_not_leak_future_data(spark, data_root):
    events_df = RAW_EVENTS.read(spark, str(data_root / "sf0.01"))
    as_of = datetime(2024, 4, 17)
    history_df = events_df.filter(to_date("arrived_at") < as_of.date()).repartition(3)
    assert multiset(return_scores(events_df, as_of)) == multiset(
        return_scores(history_df, as_of)
    )


def test_return_score_defaults_to_half_without_training_data(deliveries):
    events_df = deliveries({"user_id": 1, "arrived_at": datetime(2024, 4, 16)}, {})
    assert multiset(return_scores(events_df, datetime(2024, 4, 17))) == multiset(
        [(1, 1, 0.5)]
    )


def test_detects_outage_and_spike_despite_seasonality(frame):
    rng = random.Random(5)
    start = datetime(2024, 3, 4)
    outage_hour = start + timedelta(days=9, hours=14)
    spike_hour = start + timedelta(days=15, hours=3)
    hours = [start + timedelta(hours=n) for n in range(28 * 24)]
    counts = []
    for platform in ("web", None):
        for hour in hours:
            baseline = (100 if 8 <= hour.hour < 22 else 10) * (
                0.3 if hour.weekday() >= 5 else 1
            )
            injected_count = {(None, outage_hour): 0, ("web", spike_hour): 100}.get(
                (platform, hour)
            )
            count = max(1, int(rng.gauss(baseline, math.sqrt(baseline))))
            counts.append(
                (platform, hour, count if injected_count is None else injected_count)
            )
    arrivals_df = frame(
        counts, "platform string, arrived_at timestamp_ntz, n int"
    ).withColumn("copy", explode(array_repeat("n", col("n"))))
    result_df = detect_volume_anomalies(arrivals_df)
    assert multiset(
        result_df.select("platform", "hour_start", "arrived_rows")
    ) == multiset(counts)
    anomalies_df = result_df.filter("status <> 'normal'").select(
        "platform", "hour_start", "status"
    )
    assert multiset(anomalies_df) == multiset(
        [(None, outage_hour, "low"), ("web", spike_hour, "high")]
    )


def test_classifies_every_hour_of_long_outage_and_retired_platform(frame):
    hours = [datetime(2024, 3, 4) + timedelta(hours=n) for n in range(42 * 24)]
    hours_by_platform = {"resumes": hours[:240] + hours[480:], "stops": hours[:336]}
    uploads = [
        (platform, hour, 40)
        for platform, active_hours in hours_by_platform.items()
        for hour in active_hours
    ] * 20
    uploads_df = frame(uploads, "platform string, arrived_at timestamp_ntz, n int")
    status_groups = detect_volume_anomalies(uploads_df, rows_column="n").groupBy(
        "platform", "status", "arrived_rows"
    )
    assert multiset(status_groups.count()) == multiset(
        [
            ("resumes", "normal", 800, len(hours) - 240),
            ("resumes", "low", 0, 240),
            ("stops", "normal", 800, 336),
            ("stops", "low", 0, 168),
            ("stops", "retired", 0, len(hours) - 336 - 168),
        ]
    )


def test_upload_monitor_deduplicates_uploads_and_flags_few_hours(spark, data_dir):
    reference = connect_duckdb(data_dir).sql("""
        SELECT platform, date_trunc('hour', arrived_at), sum(event_rows) AS arrived FROM (
            FROM upload_log QUALIFY 1 = row_number() OVER (
                PARTITION BY upload_id
                ORDER BY arrived_at, platform NULLS FIRST, event_rows NULLS FIRST
            )
        ) GROUP BY ALL HAVING arrived > 0
    """)
    rows = JOBS["upload_volume_anomalies"](spark, data_dir).collect()
    assert multiset(row[:3] for row in rows if row.arrived_rows) == multiset(
        reference.fetchall()
    )
    assert np.mean([row.status in ("low", "high") for row in rows]) < 0.05


def test_compaction_preserves_rows_and_leaves_one_file_per_day(spark, data_dir):
    reference = connect_duckdb(data_dir).sql("""
        SELECT event_time::DATE, count(*), count(DISTINCT event_id),
               count(DISTINCT date_trunc('week', arrived_at)), 1
        FROM raw_events GROUP BY 1
    """)
    assert multiset(JOBS["compact_table"](spark, data_dir)) == multiset(
        reference.fetchall()
    )


def test_rebuild_replaces_old_descriptions(spark, data_root):
    assert multiset(
        JOBS["persist_docs"](spark, str(data_root / "sf0.001"))
    ) == multiset(
        [
            (None, "Each user's events by type"),
            ("user_id", "Who acted; null if anonymous"),
            ("event_type", None),
            ("event_count", "Rows, repeats included"),
        ]
    )


def test_data_dictionary_describes_core_models(spark, data_root):
    event_columns = (
        "event_id NUMBER, event_type VARCHAR, user_id NUMBER, event_time TIMESTAMP_NTZ, "
        "event_properties VARCHAR"
    )
    model_schemas = {
        ("stg_events", "view"): event_columns,
        ("events_incremental", "table"): f"{event_columns}, loaded_at TIMESTAMP_LTZ",
        (
            "top_platform_events",
            "table",
        ): "platform VARCHAR, event_type VARCHAR, events NUMBER",
        ("stg_event_summary", "table"): (
            "user_id NUMBER, event_type VARCHAR, event_count NUMBER, "
            "first_event_time TIMESTAMP_NTZ, last_event_time TIMESTAMP_NTZ"
        ),
    }
    expected = [
        (*relation, column.split()[0], index, column.split()[1])
        for relation, columns in model_schemas.items()
        for index, column in enumerate(columns.split(", "), start=1)
    ]
    assert multiset(
        JOBS["project_docs"](spark, str(data_root / "sf0.001"))
    ) == multiset(expected)
