"""Source table definitions for the event warehouse."""

from __future__ import annotations

from martwright.sources.declared import Source

_EVENT_FIELDS = {
    "event_id": "bigint",
    "event_type": "string",
    "user_id": "bigint",
    "event_time": "timestamp_ntz",
    "event_properties": "string",
}
_RELATION_NAME_FIELDS = {
    "table_catalog": "string",
    "table_schema": "string",
    "table_name": "string",
}

EVENT_COLUMNS = tuple(_EVENT_FIELDS)

RAW_EVENTS = Source(
    "raw_events",
    {**_EVENT_FIELDS, "platform": "string", "arrived_at": "timestamp_ntz"},
    "One row per delivery of an event. Deliveries repeat, come late and lack values.",
    column_docs={
        "event_id": "Meant to identify the event; the source does not enforce that",
        "event_type": "What happened, spelled as the client sent it",
        "user_id": "Who acted; null if anonymous",
        "event_time": "When it happened, by the device's clock",
        "event_properties": "Details as JSON text, not validated",
        "platform": "The kind of client",
        "arrived_at": "When the warehouse received the row",
    },
)
STORED_EVENTS = Source(
    "stored_events",
    {**_EVENT_FIELDS, "loaded_at": "timestamp_ntz"},
    "The event table as earlier loads left it. Its key was never enforced.",
)
EVENT_BATCHES = Source(
    "event_batches",
    {
        **_EVENT_FIELDS,
        "loaded_at": "timestamp_ntz",
        "platform": "string",
        "batch_no": "int",
    },
    "Restated and missed events that wait to be applied to the stored ones, in numbered batches.",
)
EVENT_CORRECTIONS = Source(
    "event_corrections",
    {**_EVENT_FIELDS, "loaded_at": "timestamp_ntz", "batch_no": "int"},
    "Restated and missed events in numbered batches, each confined to a few days.",
)
UPLOAD_LOG = Source(
    "upload_log",
    {
        "upload_id": "bigint",
        "platform": "string",
        "arrived_at": "timestamp_ntz",
        "event_rows": "int",
    },
    "The collector's log, one row per upload of events received. Uploads may be received twice.",
)
EXPORT_LINES = Source(
    "export_lines",
    {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "Old events as the lines of CSV files.",
)
REVENUE_EVENTS = Source(
    "revenue_events",
    {
        "row_id": "bigint",
        "user_ref": "string",
        "amount": "string",
        "fx_rate": "string",
        "currency": "string",
        "is_refund": "string",
        "billing_date": "string",
        "paid_at": "string",
        "client_time": "string",
        "details": "string",
    },
    "Payments, landed with every value as text.",
)
USER_EXTRACTS = Source(
    "user_extracts",
    {
        "user_id": "bigint",
        "extracted_on": "date",
        "plan_name": "string",
        "country": "string",
        "updated_at": "timestamp_ntz",
    },
    "Full extracts of the application's user table.",
)
TRACKING_PLAN = Source(
    "tracking_plan",
    {
        "event_type": "string",
        "category": "string",
        "is_active": "boolean",
        "required_keys": "array<string>",
    },
    "The agreed event types, one row each, with the properties they must carry.",
)
INFO_SCHEMATA = Source(
    "info_schemata",
    {"catalog_name": "string", "schema_name": "string"},
    "The schemas of all databases.",
)
INFO_TABLES = Source(
    "info_tables",
    {"table_id": "bigint", **_RELATION_NAME_FIELDS, "table_type": "string"},
    "The tables and views of all databases.",
)
INFO_COLUMNS = Source(
    "info_columns",
    {
        **_RELATION_NAME_FIELDS,
        "column_name": "string",
        "ordinal_position": "int",
        "data_type": "string",
        "character_maximum_length": "int",
        "numeric_precision": "int",
        "numeric_scale": "int",
    },
    "The columns of all tables and views.",
)
MODEL_REFS = Source(
    "model_refs",
    {"model_id": "bigint", "parent_id": "bigint"},
    "Which relation each model reads, one row per mention.",
)
