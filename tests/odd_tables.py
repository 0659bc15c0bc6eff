"""Small source tables of edge-case rows. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from martwright import Source
from martwright.warehouse import sources

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_LARGE_ID = 2**62
_HOT_USER = _LARGE_ID + 7
_USERS = [None, -1, 0, *range(_LARGE_ID, _LARGE_ID + 12), *[_HOT_USER] * 8]
_FUNNEL = ["view_item", "add_to_cart", "begin_checkout", "purchase"]
# The last two sort differently by code point and by UTF-16 code unit.
_EVENT_TYPES = [
    *_FUNNEL * 2,
    None,
    "",
    "Purchase",
    "App_Error",
    "editor's_pick",
    "～",
    "\U0001f600",
]
_PLATFORMS = [None, "", "ios", "iOS", "ios ", "android", "WEB", "Télé"]
_PROPERTIES = [
    None,
    "",
    " ",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    '{"screen":',
    "{screen:1}",
    '{"screen":"a"} rest',
    '{"screen":"a"}{"screen":"b"}',
    '{"screen":"a"},0]',
    '{"screen":"a",}',
    "{'screen':'a'}",
    '{"amount":NaN}',
    '{"amount":01}',
    ' {"screen":"\\u00e9\\n\\""} ',
    '{"screen":null,"Screen":"x"}',
    '{"screen":7,"amount":"1.5"}',
    '{"screen":"","amount":-1e2}',
    '{"screen":["a"],"amount":true}',
    '{"amount":12345678901234567890123}',
    '{"a.b":0,"x/y":1}',
    '{"campaign":{"channel":"mail"},"amount":0.1}',
    '{"campaign":"mail"}',
    '{"campaign":{"channel":3}}',
    '{"nested":{"screen":"a"}}',
    '{"screen":"' + "x" * 40_000 + '"}',
]
# Boundary timestamps: the DST transition in the test time zone, load times and month ends.
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2),
    datetime(2024, 3, 31, 23, 30),
    datetime(2024, 4, 1),
    datetime(2024, 4, 9),
    datetime(2024, 4, 15, 23),
    datetime(2024, 4, 16),
    datetime(2024, 4, 25),
    datetime(2024, 4, 30),
    datetime(2024, 4, 30, 12),
]
_OFFSETS = [timedelta(minutes=m) for m in (-60, -30, 0, 0, 29, 30, 60)] + [
    timedelta(microseconds=-1),
    timedelta(minutes=90, microseconds=1),
]
_OUTLIER_TIMESTAMPS = [datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(900, 3, 1)]
_DELAYS = [timedelta(hours=h) for h in (0, 0, 0, 0, -1, 1, 72, 24 * 7, 24 * 28)]

_HEADER = "event_id,event_type,user_id,event_time,event_properties,platform"
_LINES = [
    _HEADER,
    "",
    " ",
    ",,,,,",
    '"","","","","",""',
    ",,,,",
    ",,,,,,",
    _HEADER.upper(),
    "1,a,2,2024-03-10 02:30:00,{},web",
    '"+1","a,""b""","-2",2024-01-01 00:00:00.5,"""",x ',
    '1,a"b,2,,,',
    '1,"a"b,2,,,',
    '1,"a,2,,,',
    '1, "a",2,,,',
    " 1,a,2,,,",
    "1.0,a,2,,,",
    "9223372036854775807,,,,,",
    "9223372036854775808,,,,,",
    "1,a,2,2024-02-30 00:00:00,,",
    "1,a,2,2024-01-01 24:00:00,,",
    "1,a,2,2024-01-01T00:00:00,,",
    "1,a,2,2024-01-01,,",
    "1,a,2,2024-01-01 00:00:00.1234567,,",
    '1,"two\nlines",2,,,\n',
    "1\n,a,2,,,",
    "#1,a,2,,,",
    '1,a,2,,"' + 'x"",' * 30_000 + '",web',
    "١,a,2,,,",
]
_PAYMENT_TEXTS = {
    "user_ref": [
        "7",
        "+7",
        "-07",
        "7.0",
        "1e3",
        "9223372036854775808",
        "\t7",
        "7\n",
        "7L",
    ],
    "amount": [
        "1",
        "-0.005",
        "2.675",
        "9999999999.994",
        "9999999999.995",
        "1,5",
        "1e2",
        ".5",
        ".",
    ],
    "fx_rate": ["0.1", "1E-3", "1e999", "NaN", "inf", "1d", "0x10", "1.0.8"],
    "currency": ["EUR", "eur", "zł", "EURO", "\U0001f4b6" * 3],
    "is_refund": ["true", "FALSE", "1", "0", "t", "yes", "01"],
    "billing_date": [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "2024-1-1",
        "2024-01-01 x",
        "2024",
    ],
    "paid_at": [
        "2024-03-10 02:30:00",
        "2024-01-01 00:00:00.123456",
        "2024-01-01 00:00:60",
        "2024-01-01 00:00",
        "2024-01-01 00:00:00+01:00",
    ],
    "client_time": [
        "2024-03-10 02:30:00-05:00",
        "2024-01-01 00:00:00.5+05:30",
        "2024-01-01 00:00:00",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00+25:00",
    ],
    "details": [
        "{}",
        "null",
        "1",
        '"a"',
        "{} x",
        "{a:1}",
        "1,2",
        "[1,]",
        '{"a":1,"a":2}',
    ],
}
_TYPE_NAMES = [
    None,
    "text",
    "Number",
    "INT",
    "double precision",
    "DATETIME",
    "char",
    " INT",
    "odd",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every source table with nulls, duplicates, ties, a hot key and malformed text."""
    choice = random.Random(seed).choice
    relations = _make_relations(choice)
    tables = {
        "raw_events": _make_raw_events(choice),
        "stored_events": _make_stored_events(choice),
        "event_batches": _make_event_batches(choice),
        "event_corrections": _make_event_corrections(random.Random(seed).choice),
        "upload_log": _make_uploads(random.Random(seed).choice),
        "export_lines": [
            (n, "a.csv", n + 1, line) for n, line in enumerate(_LINES * 2)
        ],
        "revenue_events": _make_payments(choice),
        "user_extracts": _make_user_extracts(choice),
        "tracking_plan": [
            ("view_item", "browse", True, ["screen", "screen", None, "a.b", "x/y"]),
            ("add_to_cart", "commerce", True, []),
            ("begin_checkout", "commerce", False, None),
            ("purchase", "money", False, ["amount", "Screen"]),
            ("never_sent", "system", True, ["screen"]),
        ],
        "info_schemata": sorted(
            {r[1:3] for r in relations[5:]} | {("empty", "test' OR '1'='1")}
        ),
        "info_tables": relations[3:],
        "info_columns": _make_columns(choice, relations),
        "model_refs": _make_model_refs(choice),
    }
    _write(output_dir, tables)


def write_empty_tables(output_dir: Path) -> None:
    """Write every source table with its schema and no rows."""
    _write(output_dir, {})


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    for source in vars(sources).values():
        if isinstance(source, Source):
            schema = pa.schema(
                {name: _ARROW_TYPES[t] for name, t in source.columns.items()}
            )
            rows = [
                dict(zip(source.columns, row)) for row in tables.get(source.name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), source.path(str(output_dir))
            )


def _make_event(choice, event_id: int | None, event_time: datetime) -> tuple:
    event_time = choice([event_time] * 20 + [None, None, *_OUTLIER_TIMESTAMPS])
    return (
        event_id,
        choice(_EVENT_TYPES),
        choice(_USERS),
        event_time,
        choice(_PROPERTIES),
    )


def _make_raw_events(choice) -> list[tuple]:
    rows = []
    for i in range(600):
        arrived_at = choice(_BASE_TIMESTAMPS) + choice(_OFFSETS)
        # Reuse IDs only among the earliest and latest arrivals so that some merges succeed.
        duplicate_id = (
            choice(range(5))
            if not _BASE_TIMESTAMPS[1] < arrived_at < _BASE_TIMESTAMPS[-3]
            else None
        )
        event_id = choice([_LARGE_ID + i] * 4 + [None, duplicate_id])
        event = _make_event(choice, event_id, arrived_at - choice(_DELAYS))
        rows += [(*event, choice(_PLATFORMS), arrived_at)] * choice([1, 1, 1, 1, 2])
    resent_event = (
        0,
        "purchase",
        _HOT_USER,
        datetime(2024, 4, 10),
        None,
        "ios",
        datetime(2024, 4, 10),
    )
    future_event = (
        9,
        "view_item",
        0,
        datetime(9000, 1, 31),
        None,
        "ios",
        datetime(2024, 4, 26),
    )
    return [*rows, resent_event, future_event, *[rows[0]] * 300]


def _make_stored_events(choice) -> list[tuple]:
    ids = [None, None, *range(40), *range(10), *[3] * 25]
    return [
        (
            *_make_event(choice, i, datetime(2024, 2, choice([5, 29]))),
            datetime(2024, 3, 1),
        )
        for i in ids
    ]


def _make_event_batches(choice) -> list[tuple]:
    ids_by_batch = {
        -1: [None, None, 3, 4, 20, 100, 100, 101],
        2: [5, 5, 102],
        7: [*range(15, 45), 100, 3],
        30: [None, 200, 200],
    }
    rows = [
        (
            *_make_event(choice, i, datetime(2024, 2, 29)),
            datetime(2024, 3, 2),
            choice(_PLATFORMS),
            batch_no,
        )
        for batch_no, ids in ids_by_batch.items()
        for i in ids
    ]
    return [*rows, rows[-1]]


def _make_event_corrections(choice) -> list[tuple]:
    event_times = [datetime(2024, 2, 5), datetime(2024, 3, 10, 2, 30)]
    return [
        (
            *_make_event(choice, event_id, choice(event_times)),
            datetime(2024, 3, 2),
            batch_no,
        )
        for batch_no, ids in {1: [3, 100], 2: [*range(45), 100], 5: [4, 101]}.items()
        for event_id in ids
    ]


def _make_uploads(choice) -> list[tuple]:
    timestamps = [choice(_BASE_TIMESTAMPS) + choice(_OFFSETS) for _ in range(100)]
    return [
        (choice(range(80)), choice(_PLATFORMS[:3]), ts, choice([None, 0, 40]))
        for ts in timestamps
    ]


def _make_payments(choice) -> list[tuple]:
    def sample_raw_value(values: list[str]) -> str | None:
        return choice([choice(values)] * 6 + [f" {choice(values)}  ", None, "", " "])

    return [
        (row_id, *map(sample_raw_value, _PAYMENT_TEXTS.values()))
        for row_id in range(150)
    ]


def _make_user_extracts(choice) -> list[tuple]:
    rows = [
        (
            user_id,
            extract_date,
            choice(["free", "free", None]),
            choice(["SE", "SE", "se"]),
            choice([None, *_BASE_TIMESTAMPS]),
        )
        for user_id in sorted(set(_USERS[3:]))
        for extract_date in [
            date(2024, 3, 10),
            date(2024, 3, 31),
            date(2024, 4, 1),
            date(2024, 4, 16),
        ]
        if choice([True, True, True, False])
    ]
    return rows + rows[::3]


def _make_relations(choice) -> list[tuple]:
    names = [
        (catalog, schema, name)
        for catalog in ["common", "Events"]
        for schema in ["staging", "STAGING", "staging ", "marts", "raw"]
        for name in [
            "events",
            "EVENTS",
            "events__tmp",
            "events__tmp__tmp",
            "calendar",
            "é__tmp",
        ]
    ]
    table_types = ["BASE TABLE", "BASE TABLE", "VIEW", "MATERIALIZED VIEW"]
    return [
        (table_id, *name, choice(table_types)) for table_id, name in enumerate(names)
    ]


def _make_columns(choice, relations: list[tuple]) -> list[tuple]:
    sizes = [None, 0, 2, 38]
    return [
        (
            *relation[1:4],
            name,
            choice([1, 2]),
            choice(_TYPE_NAMES),
            *map(choice, [sizes] * 3),
        )
        for relation in relations
        for name in ["id", "ID", "a.b", "when"]
        if choice([True, False])
    ]


def _make_model_refs(choice) -> list[tuple]:
    chain_refs = [(model + 1, model) for model in range(10, 24)]
    random_dag_refs = [
        (model, choice(range(model - 8, model)))
        for model in range(30, 58)
        for _ in range(2)
    ]
    cyclic_refs = [
        (5, 6),
        (6, 7),
        (7, 5),
        (5, 1),
        (8, 7),
        (8, 10),
        (9, 8),
        (70, 71),
        (71, 70),
    ]
    dangling_refs = [(12, 99), (12, 98), (40, 0), (99, 97)]
    return (
        chain_refs
        + random_dag_refs
        + cyclic_refs
        + dangling_refs
        + [(4, 4), (20, 20), (24, 10), (24, 10)]
    )
