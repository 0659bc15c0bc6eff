"""Tests for lifecycle operations, descriptions and metadata listings in the session catalog."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import ArrayType, TimestampType

from martwright import Docs, Layout, Schema
from martwright.catalog import information_schema, listings
from martwright.catalog.docs import persist_docs, read_docs
from martwright.catalog.scratch import scratch_schema, scratch_scope
from martwright.errors import ReadOnlyRelationError, RelationExistsError
from martwright.functions.types import SPARK_TYPES, to_spark_schema
from martwright.plans.tables import replace_table, replace_view
from martwright.session import session_settings
from martwright.sources.statements import DOUBLE_QUOTED_IDENTIFIER_SETTINGS
from tests.helpers import multiset, relation_names


@pytest.fixture
def archive(schema):
    archive_schema = replace(schema, name="archive").create()
    yield archive_schema
    archive_schema.drop()


def test_drop_deletes_underlying_data_for_tables_but_not_views(spark, table, tmp_path):
    view = table.sibling("_view")
    replace_table(table, spark.range(3))
    replace_view(view, f"SELECT * FROM {table}")
    with pytest.raises(AnalysisException):
        view.drop()
    view.drop("view")
    assert table.read().count() == 3
    table.drop()
    table.drop()
    assert relation_names(table.schema) == [] and not list(tmp_path.rglob("*.parquet"))


def test_drop_schema_preserves_parent_directory(spark, schema, tmp_path):
    (tmp_path / "neighbour.txt").write_text("stays")
    replace_table(schema.relation("t"), spark.range(3))
    schema.drop()
    assert not schema.exists()
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour.txt"]


@pytest.mark.parametrize("by_rename", [False, True])
def test_table_recreated_after_drop_in_another_session_is_not_stale(
    spark, table, by_rename
):
    replace_table(table, spark.range(3))
    table.read().count()
    table.in_session(spark.newSession()).drop()
    new_table = table.sibling("_next") if by_rename else table
    new_table.create(Layout(to_spark_schema({"name": "TEXT"})))
    if by_rename:
        new_table.rename(table)
    assert (table.read().columns, table.read().count()) == (["name"], 0)


def test_truncate_preserves_columns_and_clears_run_history(spark, table):
    replace_table(table, spark.range(3), Layout.of(spark.range(3)).after_run(1))
    table.truncate()
    assert not table.layout().has_run(1)
    assert (table.read().dtypes, table.read().count()) == ([("id", "bigint")], 0)


def test_rename_to_existing_name_raises(spark, table):
    existing_table = table.sibling("_other")
    replace_table(table, spark.range(1))
    replace_table(existing_table, spark.range(2))
    with pytest.raises(RelationExistsError):
        table.rename(existing_table)
    assert (table.read().count(), existing_table.read().count()) == (1, 2)


@pytest.mark.parametrize("folder", ["with space", "things_of_old"])
def test_rename_preserves_partitions_regardless_of_directory_name(
    spark, frame, tmp_path, folder
):
    df = frame([("a", 1), ("b", None)], "v string, part int")
    schema = Schema(spark, "placed", str(tmp_path / folder)).create()
    try:
        replace_table(schema.relation("things"), df, Layout.of(df, "part"))
        schema.relation("things").rename(schema.relation("items"))
        assert multiset(schema.relation("items")) == multiset(df)
        assert schema.location == f"file:{tmp_path / folder}/placed.db"
    finally:
        schema.drop()


def test_cross_schema_rename_preserves_table_layout(frame, table, archive):
    df = frame([("a", 1), ("a", 1), (None, None)], "v string, part int")
    replace_table(table, df, Layout.of(df, "part").after_run(3))
    persist_docs(table, Docs("Things", {"v": "A value"}))
    layout = table.layout()
    target = archive.relation("old_things")
    table.rename(target)
    assert (target.layout(), multiset(target)) == (layout, multiset(df))
    assert (relation_names(table.schema), relation_names(archive)) == (
        [],
        [target.name],
    )


def test_cross_schema_rename_preserves_view_semantics(spark, table, archive):
    view = table.sibling("_view")
    replace_table(table, spark.range(1))
    with session_settings(spark, DOUBLE_QUOTED_IDENTIFIER_SETTINGS):
        replace_view(view, f'SELECT "id" FROM {table}', Docs("Ids"))
    view.rename(target := archive.relation("ids"))
    assert (target.kind(), target.comment(), multiset(target)) == (
        "view",
        "Ids",
        multiset([(0,)]),
    )
    assert not view.exists()


def test_read_only_schema_rejects_modifications(spark, table):
    replace_table(table, spark.range(1))
    read_only_table = replace(table.schema, read_only=True).relation(table.name)
    for operation in (
        read_only_table.drop,
        read_only_table.truncate,
        read_only_table.schema.drop,
    ):
        with pytest.raises(ReadOnlyRelationError):
            operation()


def test_layout_rejects_bucketed_table(spark, table):
    spark.range(3).write.bucketBy(2, "id").saveAsTable(str(table))
    with pytest.raises(ValueError, match="unbucketed"):
        table.layout()


def test_layout_excludes_redacted_properties(spark, table):
    replace_table(table, spark.range(1))
    table.set_properties({"wiki_url": "somewhere", "team": "growth"})
    assert table.layout().properties == {"team": "growth"}


def test_identifiers_are_safe_from_sql_injection(spark, schema):
    assert not Schema(spark, "test' OR '1'='1").exists()
    assert schema.relation("x`; DROP SCHEMA work; --").kind() is None


def test_listing_missing_schema_raises(spark):
    with pytest.raises(AnalysisException):
        information_schema.tables(spark, [Schema(spark, "nowhere")])


def test_persist_docs_clears_omitted_descriptions(frame, table):
    replace_table(table, frame([(1, 2)], "a int, b int"))
    persist_docs(table, Docs("Draft", {"a": "Draft", "b": "Draft"}))
    persist_docs(table, Docs(None, {"A": "It's ${exact} \\ text"}))
    expected = [(None, None), ("a", "It's ${exact} \\ text"), ("b", None)]
    assert multiset(read_docs(table)) == multiset(expected)


def test_scratch_schemas_are_dropped_on_scope_exit(spark):
    with scratch_scope():
        temp_schema = scratch_schema(spark, "trial").create()
        temp_schema.for_sources().create()
    assert not temp_schema.exists() and not temp_schema.for_sources().exists()


@pytest.mark.parametrize("bare_timestamp", ["TIMESTAMP_LTZ", "TIMESTAMP_NTZ"])
def test_create_table_supports_all_declared_types(spark, table, bare_timestamp):
    declared_schema = to_spark_schema(
        {f"c{n}": type_name for n, type_name in enumerate(SPARK_TYPES)}
    )
    declared_schema.add("instants", ArrayType(TimestampType()))
    with session_settings(spark, {"spark.sql.timestampType": bare_timestamp}):
        table.create(Layout(declared_schema))
    assert table.columns() == declared_schema


class TestListingsOfTheLiveCatalog:
    @pytest.fixture(autouse=True)
    def contents(self, spark, table, archive):
        types = {
            "code": "VARCHAR(3)",
            "amount": "NUMERIC(12,2)",
            "age": "BIGINT",
            "rate": "REAL",
        }
        table.create(Layout(to_spark_schema(types)))
        replace_view(table.schema.relation("work"), "SELECT current_timestamp() AS now")
        spark.range(1).createOrReplaceTempView("only_temporary")
        yield
        spark.catalog.dropTempView("only_temporary")

    def test_schemas(self, spark):
        schemata_df = information_schema.schemata(spark)
        relation_counts = multiset(
            listings.count_relations_by_schema(
                schemata_df, information_schema.tables(spark)
            )
        )
        assert (
            multiset([("spark_catalog", "work", 2), ("spark_catalog", "archive", 0)])
            <= relation_counts
        )
        matches_df = listings.count_matching_schemas(schemata_df, ["WORK", "wor%"])
        presence_df = matches_df.select("wanted", "is_present")
        assert multiset(presence_df) == multiset([("WORK", True), ("wor%", False)])

    def test_relations(self, spark):
        relations_df = listings.list_schema_relations(
            information_schema.tables(spark), "Work"
        )
        assert multiset(relations_df.select("name", "type")) == multiset(
            [("things", "table"), ("work", "view")]
        )

    def test_search_matches_identifier_parts_separately(self, spark, schema):
        predicates = [
            listings.name_matches(database="work"),
            listings.name_matches(name="WORK"),
        ]
        matches_df = listings.search_relations(
            information_schema.tables(spark, [schema]), predicates
        )
        assert multiset(matches_df.select("search_no", "table_name")) == multiset(
            [(2, "work")]
        )

    def test_columns(self, spark, schema):
        columns_df = information_schema.columns(spark, [schema])
        declarations_df = listings.list_column_declarations(columns_df).select(
            "ordinal_position", "declaration"
        )
        table_declarations = enumerate(
            ["VARCHAR(3)", "NUMBER(12,2)", "NUMBER", "FLOAT"], start=1
        )
        assert multiset(declarations_df) == multiset(
            [*table_declarations, (1, "TIMESTAMP_LTZ")]
        )
        age_row = (
            listings.classify_column_types(columns_df)
            .filter("column_name = 'age'")
            .first()
        )
        assert tuple(age_row[4:]) == (False, True, True, False, True)

    def test_schema_name_requiring_quotes_in_named_catalog(self, spark, schema):
        quoted_schema = replace(schema, name="2024_raw").create()
        catalog = schema.catalog
        try:
            replace_table(quoted_schema.relation("events"), spark.range(1))
            schemata_df = information_schema.schemata(spark, catalog)
            tables_df = information_schema.tables(spark, catalog=catalog)
            columns_df = listings.list_column_declarations(
                information_schema.columns(spark, catalog=catalog)
            )
            predicate = listings.name_matches(schema="2024_RAW")
            assert (catalog, "2024_raw", 1) in multiset(
                listings.count_relations_by_schema(schemata_df, tables_df)
            )
            assert (
                listings.count_matching_schemas(schemata_df, ["2024_raw"])
                .first()
                .is_present
            )
            assert listings.list_schema_relations(tables_df, "2024_raw").first()[
                2:
            ] == ("events", "table")
            assert (
                listings.search_relations(tables_df, [predicate]).first().table_name
                == "events"
            )
            assert (
                columns_df.filter("table_schema = '2024_raw'").first().column_name
                == "id"
            )
        finally:
            quoted_schema.drop()

    def test_unknown_catalog_raises(self, spark):
        with pytest.raises(AnalysisException):
            information_schema.schemata(spark, "nowhere")
