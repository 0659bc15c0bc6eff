"""Tests for column expressions: identifiers, strings, timestamps, types, parsing and JSON."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    VarcharType,
)

from martwright.functions import times
from martwright.functions.json_values import parse_json_object, parse_strict_json
from martwright.functions.names import column, quote_text
from martwright.functions.parsing import parse_text
from martwright.functions.text import concat_literal, recode
from martwright.functions.types import SPARK_TYPES, to_spark_schema, to_spark_type
from martwright.operators.columns import parse_columns


def values(df, expression) -> list:
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    "text", ["it's", "a\\b", "${spark.app.name}", "'; DROP TABLE x; --", None]
)
def test_quote_text_round_trips(spark, text):
    assert spark.sql(f"SELECT {quote_text(text)}").first()[0] == text


def test_column_resolves_names_with_special_characters(frame):
    assert values(frame([(1,)], "`a.b ``c` int"), column("a.b `c")) == [1]


def test_concat_literal_appends_by_default_and_preserves_nulls(frame):
    df = frame([("a",), ("",), (None,)], "t string")
    assert values(df, concat_literal("t", "'s")) == ["a's", "'s", None]
    assert values(df, concat_literal("t", "x", "prepend")) == ["xa", "x", None]
    with pytest.raises(ValueError, match="location"):
        concat_literal("t", "x", "middle")


def test_recode_uses_first_matching_group(frame):
    df = frame([("A",), ("b",), ("a ",), (None,)], "t string")
    recoded = recode("t", {"one": ["a"], "two": ["a", "B"]}, fallback=col("t"))
    assert values(df, recoded) == ["one", "two", "a ", None]


def test_shift_time_clamps_to_month_end(frame):
    df = frame([(datetime(2024, 3, 31, 1, 2, 3, 4),)], "t timestamp_ntz")
    assert values(df, times.shift_time("t", -1, "MONTH")) == [
        datetime(2024, 2, 29, 1, 2, 3, 4)
    ]
    with pytest.raises(ValueError, match="unit"):
        times.shift_time("t", 1, "fortnight")


def test_time_functions_ignore_session_timezone_dst_gap(frame):
    df = frame([(datetime(2024, 3, 10, 2, 30, 0, 500_000),)], "t timestamp_ntz")
    assert values(df, times.hour_start("t")) == [datetime(2024, 3, 10, 2)]
    assert values(df, times.week_start("t")) == [date(2024, 3, 4)]
    noon = times.timestamp_literal(datetime(2024, 3, 10, 12))
    assert values(df, times.seconds_between("t", noon)) == [9.5 * 3600 - 0.5]


@pytest.mark.parametrize("days", [[], [3], [0, 1, 2, 9], [n * n for n in range(19)]])
def test_is_on_dates_matches_arbitrary_date_sets(frame, days):
    midnights = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(330)]
    timestamps = midnights + [
        midnight - timedelta(microseconds=1) for midnight in midnights
    ]
    dates = [midnights[n].date() for n in days]
    df = frame([(ts,) for ts in timestamps], "t timestamp_ntz")
    assert values(df, times.is_on_dates("t", dates)) == [
        ts.date() in dates for ts in timestamps
    ]


@pytest.mark.parametrize(
    ("declaration", "expected"),
    [
        ("text", "string"),
        ("VARCHAR(3)", "varchar(3)"),
        ("varchar(0)", "string"),
        ("ByteInt", "bigint"),
        ("NUMBER", "decimal(38,0)"),
        ("decimal(9)", "decimal(9,0)"),
        (" numeric ( 12 , 2 ) ", "decimal(12,2)"),
        ("FLOAT4", "double"),
        ("double  precision", "double"),
        ("TIMESTAMP(9)", "timestamp_ntz"),
        ("TIMESTAMP_TZ", "timestamp"),
        ("OBJECT", "map<string,variant>"),
    ],
)
def test_declarations_map_to_spark_types(declaration, expected):
    assert to_spark_type(declaration).simpleString() == expected


@pytest.mark.parametrize("declaration", ["VECTOR", "NUMBER(a)", ""])
def test_unknown_declarations_are_rejected(declaration):
    with pytest.raises(ValueError, match="Unknown column type"):
        to_spark_type(declaration)


def test_parse_columns_handles_every_type_alias_without_raising(frame):
    target_schema = to_spark_schema(
        {f"c{n}": type_name for n, type_name in enumerate(SPARK_TYPES)}
    )
    raw_df = frame(
        [("1",) * len(target_schema)],
        ", ".join(f"{n} string" for n in target_schema.names),
    )
    parsed_df = parse_columns(raw_df, target_schema)
    assert [f.dataType for f in parsed_df.schema[:-1]] == [
        f.dataType for f in target_schema
    ]
    # "1" is invalid for the date, object and array types and for the five timestamp types.
    assert parsed_df.first().bad_values == 8


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (LongType(), {"+07": 7, "7.0": None, "7\n": None, "9223372036854775808": None}),
        (DecimalType(3, 2), {"-0.005": Decimal("-0.01"), "9.995": None, "1e0": None}),
        (DoubleType(), {"1E-3": 0.001, "1e999": None, "NaN": None, "1d": None}),
        (BooleanType(), {"TRUE": True, "0": False, "yes": None}),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024": None},
        ),
        (VarcharType(2), {"zł": "zł", "EUR": None}),
    ],
)
def test_parse_text_enforces_strict_formats(frame, data_type, expected):
    df = frame([(text,) for text in expected], "t string")
    assert values(df, parse_text(col("t"), data_type)) == list(expected.values())


def test_json_validation_matches_stdlib_parser(frame):
    # Truncate synthetic documents at every position and append trailing garbage.
    documents = [
        '{"a": [1, {"b": "}"}], "": null}',
        "[1, 2]",
        '"text"',
        "-1.5e3",
        " true ",
    ]
    suffixes = ["", "]", ",0]", ',{"":0}]', " {}", "}"]
    texts = [
        d[:end] + suffix
        for d in documents
        for end in range(len(d) + 1)
        for suffix in suffixes
    ]

    def classify_json(text: str) -> tuple[bool, bool]:
        try:
            return True, isinstance(json.loads(text), dict)
        except ValueError:
            return False, False

    df = frame([(text,) for text in texts], "t string").select(
        "t",
        parse_strict_json(col("t")).isNotNull(),
        parse_json_object(col("t")).isNotNull(),
    )
    assert {
        text: (is_valid, is_object) for text, is_valid, is_object in df.collect()
    } == {text: classify_json(text) for text in texts}


def test_json_exceeding_spark_parser_limits_is_invalid(frame):
    texts = ["[" * 999 + "]" * 999, "[" * 1_000 + "]" * 1_000, "9" * 1_000, "9" * 1_001]
    df = frame([(text,) for text in texts], "t string")
    assert values(df, parse_strict_json(col("t")).isNotNull()) == [
        True,
        False,
        True,
        False,
    ]
