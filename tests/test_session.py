"""Tests for the shared checkpoint directory and temporary session settings."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from martwright.errors import MartwrightError
from martwright.session import session_settings, shared_folder


def mock_session(master: str, conf: dict[str, str]) -> Mock:
    spark = Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir_unchanged():
    spark = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(spark) == "hdfs:///shared"
    spark.sparkContext.setCheckpointDir.assert_not_called()


def test_only_local_session_falls_back_to_temp_dir():
    with pytest.raises(MartwrightError, match="spark.checkpoint.dir"):
        shared_folder(mock_session("yarn", {}))
    local_spark = mock_session("local[2]", {})
    shared_folder(local_spark)
    local_spark.sparkContext.setCheckpointDir.assert_called_once()


def test_settings_are_restored_after_error(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.martwright.unset": "x"}
    with pytest.raises(ZeroDivisionError), session_settings(spark, overrides):
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
