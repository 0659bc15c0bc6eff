"""Tests for declared sources, user-supplied SQL and CSV line parsing."""

from __future__ import annotations

import csv
import io
from dataclasses import replace
from datetime import datetime
from itertools import product

import pytest

from martwright import Incremental, Source
from martwright.catalog.docs import read_docs
from martwright.errors import (
    MissingColumnsError,
    ReadOnlyRelationError,
    RelationExistsError,
)
from martwright.functions.types import to_spark_schema
from martwright.plans.tables import append_rows, replace_table
from martwright.sources.csv_lines import parse_csv_lines
from martwright.sources.statements import run_statement
from tests.helpers import multiset

CLICKS = Source("clicks", {"id": "bigint", "day": "int"})


@pytest.fixture
def data_dir(frame, tmp_path):
    df = frame([(1, "x", 1), (2, "x", 2)], "id int, extra string, day int")
    df.write.partitionBy("day").parquet(CLICKS.path(str(tmp_path)))
    return str(tmp_path)


def test_source_conforms_to_declared_schema(spark, schema, data_dir):
    for df in (CLICKS.read(spark, data_dir), CLICKS.register(schema, data_dir).read()):
        assert df.dtypes == [("id", "bigint"), ("day", "int")]


@pytest.mark.parametrize("folder", ["data", "it's 100% data/"])
def test_relative_data_dir_resolves_against_working_directory(
    frame, schema, tmp_path, monkeypatch, folder
):
    frame([(1, 2)], "id int, day int").write.parquet(
        str(tmp_path / folder / "clicks.parquet")
    )
    monkeypatch.chdir(tmp_path)
    assert multiset(CLICKS.register(schema, folder)) == multiset([(1, 2)])


def test_source_docs_are_persisted_to_catalog(schema, data_dir):
    documented_source = replace(
        CLICKS, description="Clicks", column_docs={"day": "When"}
    )
    docs = read_docs(documented_source.register(schema, data_dir))
    assert multiset(docs) == multiset([(None, "Clicks"), ("id", None), ("day", "When")])


def test_source_supports_csv_format(schema, tmp_path):
    (tmp_path / "hand-kept.txt").write_text("Day;ID\n3;7\n")
    options = {"header": "true", "sep": ";"}
    csv_source = replace(
        CLICKS, location="hand-kept.txt", format="csv", options=options
    )
    assert multiset(csv_source.register(schema, str(tmp_path))) == multiset([(7, 3)])


def test_rejects_source_missing_declared_column(spark, schema, data_dir):
    source = Source("clicks", {"id": "bigint", "user_id": "bigint"})
    with pytest.raises(MissingColumnsError, match="user_id"):
        source.read(spark, data_dir)
    with pytest.raises(MissingColumnsError, match="user_id"):
        source.register(schema, data_dir)


def test_register_and_drop_preserve_source_files(spark, schema, data_dir):
    CLICKS.register(schema, data_dir)
    source_relation = CLICKS.register(schema, data_dir)
    assert multiset(source_relation.read().filter("day = 2").select("id")) == multiset(
        [(2,)]
    )
    schema.drop()
    assert CLICKS.read(spark, data_dir).count() == 2


@pytest.mark.parametrize("write", [replace_table, append_rows, Incremental("id").load])
def test_source_and_backing_table_are_read_only(schema, data_dir, write):
    source_relation = CLICKS.register(schema, data_dir)
    for target in (source_relation, schema.relation("clicks_files")):
        with pytest.raises(ReadOnlyRelationError):
            write(target, source_relation.read())


def test_register_does_not_overwrite_existing_table(spark, schema, data_dir):
    replace_table(schema.relation("clicks"), spark.range(5))
    with pytest.raises(RelationExistsError):
        CLICKS.register(schema, data_dir)


def test_parameter_binding_prevents_sql_injection(spark):
    parameters = {"text": "x' OR '1'='1", "time": datetime(2024, 3, 10, 2, 30)}
    result_df = run_statement(spark, "SELECT :text, :time", parameters)
    assert multiset(result_df) == multiset([parameters.values()])


def test_row_limit_is_optional(spark):
    assert run_statement(spark, "SELECT * FROM range(9)").count() == 9
    assert run_statement(spark, "SELECT * FROM range(9)", limit=0).count() == 0


def test_double_quoted_identifiers_are_enabled_per_statement(spark):
    statement = 'SELECT "id" FROM range(1)'
    assert run_statement(spark, statement, double_quoted_names=True).first()[0] == 0
    assert run_statement(spark, statement).first()[0] == "id"


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_csv_lines_round_trips_csv_writer_output(frame, quoting):
    field_values = [None, " ", "a", ",", '"', '""', '","', "\\", 'x"\ny', "é,"]
    records = list(product(field_values, repeat=3))

    def to_csv_line(record: tuple) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    lines_df = frame([(to_csv_line(record),) for record in records], "line string")
    parsed_df = parse_csv_lines(
        lines_df, "line", to_spark_schema(dict.fromkeys("pqr", "TEXT"))
    )
    assert multiset(parsed_df.drop("line")) == multiset(
        [("loaded", *record) for record in records]
    )
