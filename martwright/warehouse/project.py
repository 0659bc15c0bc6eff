"""Model definitions for the event warehouse."""

from __future__ import annotations

from functools import partial

from martwright.catalog.docs import Docs
from martwright.catalog.relations import VIEW
from martwright.operators.checks import AcceptedValues, NotNull, Relationship, Unique
from martwright.operators.sampling import sample_by_key
from martwright.plans.model import Model
from martwright.plans.project import Project
from martwright.plans.snapshots import Snapshot
from martwright.warehouse import activity, events
from martwright.warehouse.enrichment import enrich
from martwright.warehouse.funnel import funnel
from martwright.warehouse.properties import flatten_properties
from martwright.warehouse.segments import segment_users
from martwright.warehouse.sources import (
    RAW_EVENTS,
    STORED_EVENTS,
    TRACKING_PLAN,
    USER_EXTRACTS,
)

_COLUMN_DOCS = {
    **RAW_EVENTS.column_docs,
    "loaded_at": "When the load that last wrote the row began",
    "event_count": "Rows, repeats included",
    "first_event_time": "The earliest event time",
    "last_event_time": "The latest event time",
}

CORE_MODELS = (
    Model(
        "stg_events",
        "SELECT event_id, event_type, user_id, event_time, event_properties FROM {raw_events}",
        reads=["raw_events"],
        materialized=VIEW,
        docs=Docs("Every delivery of an event, as other models read it", _COLUMN_DOCS),
    ),
    Model(
        "stg_event_summary",
        events.summarize,
        reads=["stg_events"],
        docs=Docs("Each user's events by type", _COLUMN_DOCS),
    ),
    Model(
        "top_platform_events",
        """
        SELECT platform, event_type, count(event_id) AS events
        FROM {raw_events}
        GROUP BY platform, event_type
        ORDER BY events DESC, platform NULLS LAST, event_type NULLS LAST
        LIMIT 100
        """,
        reads=["raw_events"],
        docs=Docs(
            "The 100 most frequent pairs of platform and event type", _COLUMN_DOCS
        ),
    ),
    Model(
        "events_incremental",
        events.with_load_time,
        reads=["raw_events"],
        materialized=events.MERGE_NEWER_EVENTS,
        incremental_query=events.for_later_load,
        docs=Docs(
            "Events, kept current by merging those newer than the newest", _COLUMN_DOCS
        ),
        checks=events.KEY_CHECKS,
    ),
)

DEVELOPMENT_MODELS = (
    Model(
        "stg_events_preview",
        "SELECT * FROM {stg_events} LIMIT 1000",
        reads=["stg_events"],
        materialized=VIEW,
        docs=Docs("Any 1,000 events, for a cheap look at a large source"),
    ),
    Model(
        "user_sample",
        partial(sample_by_key, key="user_id", share=0.1),
        reads=["raw_events"],
        docs=Docs(
            "The whole history of a tenth of the users, the same ones in every build"
        ),
    ),
)

SNAPSHOT_MODELS = (
    Model(
        "user_updates",
        "SELECT * FROM {user_extracts}",
        reads=["user_extracts"],
        materialized=Snapshot(
            ["user_id"], ["plan_name", "country"], "extracted_on", "updated_at"
        ),
        docs=Docs("A version of each user for every advance of their update time"),
    ),
    Model(
        "user_history",
        "SELECT * FROM {user_extracts}",
        reads=["user_extracts"],
        materialized=Snapshot(["user_id"], ["plan_name", "country"], "extracted_on"),
        docs=Docs(
            "A version of each user for every run of extracts that show the same values"
        ),
    ),
)

MARTS = (
    Model(
        "user_totals",
        """
        SELECT user_id, count(event_type) AS event_types, sum(event_count) AS event_count,
               min(first_event_time) AS first_event_time, max(last_event_time) AS last_event_time
        FROM {stg_event_summary}
        GROUP BY user_id
        """,
        reads=["stg_event_summary"],
        docs=Docs("Each user's events over all types", _COLUMN_DOCS),
        checks=[Unique("user_id")],
    ),
    Model(
        "event_properties",
        flatten_properties,
        reads=["raw_events"],
        docs=Docs("The common JSON properties of each delivery as typed columns"),
    ),
    Model(
        "events_enriched",
        enrich,
        reads=["raw_events", "user_extracts", "tracking_plan"],
        docs=Docs(
            "Events with their category, and the user's plan and country at the time"
        ),
        checks=[Relationship("user_id", "user_extracts", "user_id")],
    ),
    Model(
        "purchase_funnel",
        funnel,
        reads=["raw_events"],
        docs=Docs("How far each user got from viewing an item to buying"),
        checks=[Unique("user_id"), AcceptedValues("steps_reached", [1, 2, 3, 4])],
    ),
    Model(
        "rolling_active_users",
        activity.rolling_users,
        reads=["raw_events"],
        docs=Docs("Exact daily, 7-day and 28-day active users"),
        checks=[Unique("event_date"), NotNull("event_date")],
    ),
    Model(
        "weekly_retention",
        activity.retention,
        reads=["stored_events", "raw_events"],
        docs=Docs("The share of each weekly cohort that is active in later weeks"),
    ),
    Model(
        "user_segments",
        segment_users,
        reads=["raw_events", "tracking_plan"],
        docs=Docs("Four segments of users by the event categories they use"),
        checks=[Unique("user_id")],
    ),
)

EVENT_WAREHOUSE = Project(
    sources=[RAW_EVENTS, STORED_EVENTS, USER_EXTRACTS, TRACKING_PLAN],
    models=[*CORE_MODELS, *DEVELOPMENT_MODELS, *SNAPSHOT_MODELS, *MARTS],
)
