"""Build the denormalized event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from martwright.operators.history import join_as_of
from martwright.operators.joins import LargeJoinSide

_EVENT_COLUMNS = ("event_id", "event_type", "user_id", "event_time")
_USER_COLUMNS = ("extracted_on", "plan_name", "country")


def enrich(
    events: DataFrame, user_extracts: DataFrame, tracking_plan: DataFrame
) -> DataFrame:
    """Add each event's category and the user's last extracted plan and country as of that date."""
    users_df = user_extracts.select("user_id", *_USER_COLUMNS)
    user_events_df = join_as_of(
        events.select(*_EVENT_COLUMNS),
        users_df,
        ["user_id"],
        "extracted_on",
        to_date("event_time"),
    )
    categories_df = tracking_plan.select("event_type", "category")
    enriched_df = LargeJoinSide(user_events_df, ["event_type"]).join(
        categories_df, "left"
    )
    return enriched_df.select(*_EVENT_COLUMNS, "category", *_USER_COLUMNS)
