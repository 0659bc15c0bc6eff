"""Tests for models and projects: build order, selection, hooks, checks and documentation."""

from __future__ import annotations

from dataclasses import replace
from graphlib import CycleError

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from martwright import (
    AcceptedValues,
    Defaults,
    Docs,
    Incremental,
    Layout,
    Model,
    NotNull,
    Project,
    Relationship,
    Source,
    Unique,
)
from martwright.catalog.docs import read_docs
from martwright.plans.publish import write_audit_publish
from martwright.plans.tables import replace_table
from martwright.sources.statements import DOUBLE_QUOTED_IDENTIFIER_SETTINGS
from martwright.warehouse.project import EVENT_WAREHOUSE
from martwright.warehouse.sources import RAW_EVENTS
from tests.helpers import multiset, failing, data_files, relation_names

ORDERS = Source("orders", {"id": "int", "state": "string"})
STAGED = Model("staged", "SELECT * FROM {orders}", ["orders"], materialized="view")
COUNTS = Model("counts", lambda staged: staged.groupBy("state").count(), ["staged"])
LOADED = Model(
    "loaded", lambda orders: orders, ["orders"], Incremental("id", high_water="id")
)


@pytest.fixture
def data_dir(frame, tmp_path):
    rows = [(1, "open"), (1, "open"), (2, "lost"), (None, None)]
    frame(rows, "id int, state string").write.parquet(ORDERS.path(str(tmp_path)))
    return str(tmp_path)


@pytest.mark.parametrize(
    "change",
    [
        {"materialized": "cube"},
        {"materialized": "view"},
        {"name": "counts__tmp"},
        {"alias": "counts__tmp"},
        {"incremental_query": "SELECT 1", "materialized": "table"},
        {"pre_hooks": "SELECT 1"},
    ],
)
def test_rejects_invalid_model_config(change):
    with pytest.raises(ValueError):
        replace(COUNTS, **change)


def test_rejects_invalid_project_config(schema):
    with pytest.raises(ValueError, match="not declared: staged"):
        Project([ORDERS], [COUNTS])
    with pytest.raises(ValueError, match="more than once: staged"):
        Project([ORDERS], [STAGED, replace(STAGED, name="Staged")])
    with pytest.raises(CycleError):
        Project([], [COUNTS, replace(STAGED, reads=["counts"])])
    with pytest.raises(ValueError, match="No such model: nope"):
        Project([ORDERS], [STAGED]).run(schema, "unused", ["nope"])
    with pytest.raises(ValueError, match="No such group: nope"):
        Project([ORDERS], [replace(STAGED, group="nope")])
    with pytest.raises(ValueError, match="Built more than once"):
        Project([ORDERS], [STAGED, replace(COUNTS, alias="Staged")]).run(
            schema, "unused"
        )
    with pytest.raises(ValueError, match="is not incremental"):
        Project([], [Model("model", "SELECT 1", incremental_query="SELECT 2")]).run(
            schema, "unused"
        )


def test_config_precedence_is_model_then_group_then_project(schema, data_dir):
    models = [
        replace(STAGED, materialized=None),
        replace(COUNTS, group="marts", alias="fct_counts", checks=[Unique("state")]),
        Model(
            "total",
            "SELECT sum(count) AS n FROM {counts}",
            ["counts"],
            "view",
            group="marts",
        ),
    ]
    group_defaults = {
        "marts": Defaults("table", schema="{schema}_marts", catalog=schema.catalog)
    }
    project = Project([ORDERS], models, Defaults("view"), group_defaults)
    for _ in range(2):
        project.run(schema, data_dir)
        relations_df = (
            project.docs(schema)
            .select("table_schema", "table_name", "table_type")
            .distinct()
        )
        expected_marts = [
            ("work_marts", "fct_counts", "table"),
            ("work_marts", "total", "view"),
        ]
        assert multiset(relations_df) == multiset(
            [("work", "staged", "view"), *expected_marts]
        )
    assert multiset(project.relations(schema)["total"]) == multiset([(4,)])
    assert project.test(schema, data_dir).first().status == "pass"


def test_sources_support_catalog_tables_and_external_locations(spark, table, data_dir):
    replace_table(table, spark.range(3))
    sources = [
        Source("ids", {"id": "int"}, table=f"{table.schema.name}.{table.name}"),
        replace(ORDERS, location=f"file://{ORDERS.path(data_dir)}"),
    ]
    model = Model(
        "known", "SELECT id FROM {orders} JOIN {ids} USING (id)", ["orders", "ids"]
    )
    Project(sources, [model]).run(table.schema, "unused")
    assert multiset(table.schema.relation("known")) == multiset([(1,), (1,), (2,)])
    assert replace(ORDERS, location="hdfs://host/x").path("/data") == "hdfs://host/x"


@pytest.mark.parametrize(
    "fault", [{"checks": [Unique("id")]}, {"query": "SELECT nothing"}]
)
def test_failure_skips_only_downstream_models_until_retry(
    spark, schema, data_dir, fault
):
    def build_and_get_statuses(
        staging_model: Model, target_schema, retry: bool
    ) -> dict:
        results_df = Project([ORDERS], [staging_model, COUNTS, LOADED]).build(
            target_schema, data_dir, retry=retry
        )
        return dict(results_df.select("model", "status").collect())

    initial_statuses = build_and_get_statuses(
        replace(STAGED, **fault), schema, retry=False
    )
    assert initial_statuses == {
        "staged": "failed",
        "counts": "skipped",
        "loaded": "built",
    }
    assert not schema.relation("counts").exists()
    files_before = data_files(schema.relation("loaded"))
    retry_statuses = build_and_get_statuses(
        STAGED, replace(schema, spark=spark.newSession()), retry=True
    )
    assert retry_statuses == {"staged": "built", "counts": "built", "loaded": "kept"}
    assert data_files(schema.relation("loaded")) == files_before


def test_selected_model_is_built_after_upstream_models(schema, data_dir):
    project = Project([ORDERS], [COUNTS, LOADED, STAGED])
    schema.drop()
    assert list(project.run(schema, data_dir, ["counts"])) == ["staged", "counts"]
    assert list(project.run(schema, data_dir, ["counts"], upstream=False)) == ["counts"]
    assert relation_names(schema) == ["counts", "staged"]


def test_rerun_completes_failed_build(schema, data_dir):
    failing_model = replace(COUNTS, query=failing)
    with pytest.raises(PySparkException, match="broken"):
        Project([ORDERS], [STAGED, LOADED, failing_model]).run(schema, data_dir)
    Project([ORDERS], [STAGED, LOADED, COUNTS]).run(schema, data_dir)
    row_counts = {
        relation.name: relation.read().count() for relation in schema.relations()
    }
    assert row_counts == {"counts": 3, "loaded": 4, "staged": 4}


def test_rerun_is_idempotent_for_events_without_timestamps(
    deliveries, schema, tmp_path
):
    deliveries({"event_id": 1}, {"event_id": 1}, {}).write.parquet(
        RAW_EVENTS.path(str(tmp_path))
    )
    table = schema.relation("events_incremental")

    def run_and_count_rows() -> int:
        EVENT_WAREHOUSE.run(schema, str(tmp_path), [table.name])
        return table.read().count()

    assert run_and_count_rows() == run_and_count_rows() == 3
    table.truncate()
    assert run_and_count_rows() == 3


def test_model_reads_own_table_only_on_incremental_runs(spark, schema):
    model = Model(
        "counter",
        lambda: spark.range(1),
        materialized=Incremental(),
        incremental_query=lambda this: this.agg((F.max("id") + 1).alias("id")),
    )
    for _ in range(3):
        model.build(schema)
    assert multiset(schema.relation("counter")) == multiset([(0,), (1,), (2,)])
    model.build(schema, full_refresh=True)
    assert multiset(schema.relation("counter")) == multiset([(0,)])


@pytest.mark.parametrize("materialized", ["table", "view", Incremental()])
def test_hooks_header_settings_and_docs_apply_to_all_materializations(
    spark, schema, materialized
):
    model = Model(
        "model",
        'SELECT "n" FROM {schema}.by_header',
        materialized=materialized,
        pre_hooks=["CREATE VIEW {schema}.by_hook AS SELECT 1 AS n"],
        header="CREATE VIEW {schema}.by_header AS SELECT n + 1 AS n FROM {schema}.by_hook",
        post_hooks=["CREATE VIEW {schema}.afterwards AS SELECT n + 1 AS n FROM {this}"],
        docs=Docs("It's a model", {"n": "A number"}),
        settings=DOUBLE_QUOTED_IDENTIFIER_SETTINGS,
    )
    model.build(schema)
    assert multiset(schema.relation("afterwards")) == multiset([(3,)])
    descriptions = multiset(read_docs(schema.relation("model")))
    assert descriptions == multiset([(None, "It's a model"), ("n", "A number")])
    assert spark.conf.get("spark.sql.ansi.doubleQuotedIdentifiers") == "false"


def test_non_placeholder_braces_are_preserved(schema):
    Model("model", """SELECT '{"a":{}}' AS json, 'aa' RLIKE 'a{2}' AS is_pair""").build(
        schema
    )
    assert multiset(schema.relation("model")) == multiset([('{"a":{}}', True)])


def test_failing_pre_hook_aborts_build(schema):
    model = Model(
        "model",
        "SELECT 1 AS n",
        pre_hooks=["DROP TABLE nowhere"],
        post_hooks=["CREATE VIEW {schema}.afterwards AS SELECT 1 AS n"],
    )
    with pytest.raises(AnalysisException, match="nowhere"):
        model.build(schema)
    assert relation_names(schema) == []


def test_select_hook_is_executed_eagerly(schema):
    with pytest.raises(PySparkException, match="too early"):
        Model(
            "model", "SELECT 1 AS n", pre_hooks=["SELECT raise_error('too early')"]
        ).build(schema)


def test_all_declared_checks_run_despite_failures(schema, data_dir):
    checks = [
        Unique("id"),
        NotNull("id"),
        AcceptedValues("state", ["lost", None]),
        Relationship("id", "counts", "count"),
        Relationship("state", "orders", "state"),
    ]
    project = Project([ORDERS], [replace(STAGED, checks=checks), COUNTS])
    project.run(schema, data_dir)
    assert multiset(project.test(schema, data_dir)) == multiset(
        [
            ("staged", "id", "unique", 1, 2, "fail"),
            ("staged", "id", "not_null", 1, 1, "fail"),
            ("staged", "state", "accepted_values", 1, 2, "fail"),
            ("staged", "id", "relationships", 0, 0, "pass"),
            ("staged", "state", "relationships", 0, 0, "pass"),
        ]
    )
    assert project.test(schema, data_dir, ["counts"]).count() == 0


def test_publishes_only_when_audit_passes(spark, table):
    replace_table(table, spark.range(1))
    audit = write_audit_publish(
        table, spark.range(3).union(spark.range(2)), [Unique("id")]
    )
    assert (audit.passed, audit.candidate_rows, audit.failures("unique")) == (
        False,
        5,
        2,
    )
    assert (table.read().count(), relation_names(table.schema)) == (1, [table.name])
    assert write_audit_publish(table, spark.range(3), [Unique("id")]).passed
    assert (table.read().count(), relation_names(table.schema)) == (3, [table.name])


def test_publish_preserves_layout_and_resolves_parent_tables_in_same_schema(
    frame, table
):
    df = frame([(1, 1)], "id int, part int")
    replace_table(table.schema.relation("parents"), df)
    replace_table(table, df, Docs("Things").applied_to(Layout.of(df, "part")))
    layout = table.layout()
    assert write_audit_publish(
        table, df, [Relationship("id", "parents", "id")], layout
    ).passed
    assert table.layout() == layout
