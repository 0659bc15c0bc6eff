"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from martwright.cli import main
from tests.helpers import relation_names


@pytest.fixture
def data(spark, data_root) -> list[str]:
    return ["--data-dir", str(data_root / "sf0.001")]


def test_jobs_command_lists_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert (
        "List the event ids that were delivered more than once."
        in capsys.readouterr().out
    )


def test_job_writes_output_and_cleans_up_schemas(spark, data, tmp_path):
    schemas_before = spark.sql("SHOW SCHEMAS").collect()
    assert main(["job", "event_summary", *data, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    assert spark.sql("SHOW SCHEMAS").collect() == schemas_before


def test_failed_check_returns_nonzero_exit_code(schema, data, capsys):
    options = [*data, "--schema", schema.name, "--select"]
    assert main(["project", "run", "test", "docs", *options, "user_totals"]) == 0
    assert relation_names(schema) == ["stg_event_summary", "stg_events", "user_totals"]
    assert main(["project", "run", "test", *options, "events_incremental"]) == 1
    assert "fail: unique(events_incremental.event_id)" in capsys.readouterr().out


def test_build_retry_reruns_only_failed_models(schema, data, capsys):
    command = ["project", "build", *data, "--schema", schema.name]
    selection = ["--select", "stg_events", "events_incremental"]
    assert main([*command, *selection]) == main([*command, "--retry", *selection]) == 1
    stdout = capsys.readouterr().out
    assert (
        stdout.count("failed: events_incremental") == 2 and "kept: stg_events" in stdout
    )
