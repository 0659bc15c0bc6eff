"""User behaviour analytics and prediction marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.jobs.support import (
    MID_APRIL,
    iter_incremental_batches,
    build_model,
    new_relation,
)
from martwright.plans.summaries import merge_into_summary
from martwright.plans.tables import replace_table
from martwright.warehouse.activity import (
    WEEKLY_USERS,
    estimate_users,
    weekly_user_sketches,
)
from martwright.warehouse.returns import return_scores
from martwright.warehouse.sources import RAW_EVENTS

_SCORING_DAY = datetime(2024, 4, 17)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a funnel table of each user's progress from item view to purchase."""
    return build_model(spark, data_dir, "purchase_funnel")


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of weekly cohorts and their retention rates in subsequent weeks."""
    return build_model(spark, data_dir, "weekly_retention")


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of exact daily, 7-day and 28-day active user counts."""
    return build_model(spark, data_dir, "rolling_active_users")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly active users per platform from incrementally merged sketches."""
    table = new_relation(spark, "weekly_users")
    for run, batch in iter_incremental_batches(
        RAW_EVENTS.read(spark, data_dir), [MID_APRIL]
    ):
        merge_into_summary(table, weekly_user_sketches(batch), WEEKLY_USERS, run)
    return estimate_users(table.read())


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their distribution of event categories."""
    return build_model(spark, data_dir, "user_segments")


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which users will be active in the next two weeks and write their scores to a table.

    Uses only events that had arrived by 17 April, holding out the rest of the month for evaluation.
    """
    table = new_relation(spark, "return_scores")
    replace_table(table, return_scores(RAW_EVENTS.read(spark, data_dir), _SCORING_DAY))
    return table.read()
