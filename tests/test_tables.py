"""Failed or interrupted writes never lose the existing table's data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, to_json, when

from martwright import Layout, Relation, Schema
from martwright.catalog.commits import recover_interrupted_write
from martwright.errors import MissingColumnsError
from martwright.functions.types import to_spark_schema
from martwright.plans.tables import (
    append_rows,
    overwrite_partitions,
    replace_table,
    replace_view,
    rewrite_rows,
    staged,
)
from tests.helpers import multiset, failing, data_files, relation_names

DAYS = [date(2024, 1, day) for day in range(1, 8)]


def test_replace_table_supports_self_referencing_query(spark, table):
    assert replace_table(table, spark.range(4)) == 4
    assert replace_table(table, table.read().agg(F.sum("id").alias("total"))) == 1
    assert (table.read().columns, multiset(table)) == (["total"], multiset([(6,)]))
    assert relation_names(table.schema) == [table.name]


def test_view_reflects_replaced_table(spark, table):
    view = table.sibling("_view")
    replace_table(table, spark.range(1))
    replace_view(view, f"SELECT * FROM {table}")
    replace_table(table, spark.range(3))
    assert view.read().count() == 3


@pytest.mark.parametrize("write", [replace_table, append_rows])
def test_failed_write_preserves_existing_rows_and_cleans_up(spark, table, write):
    replace_table(table, spark.range(2))
    with pytest.raises(PySparkException, match="broken"):
        write(table, failing(spark.range(10)))
    assert multiset(table) == multiset([(0,), (1,)])
    assert relation_names(table.schema) == [table.name]


def test_tables_and_views_can_replace_each_other(spark, table):
    replace_table(table, spark.range(2))
    with pytest.raises(AnalysisException):
        replace_view(table, "SELECT * FROM nowhere")
    assert (table.kind(), table.read().count()) == ("table", 2)
    for value in (1, 2):
        replace_view(table, f"SELECT {value} AS id")
        assert (table.kind(), multiset(table)) == ("view", multiset([(value,)]))
    replace_table(table, table.read())
    assert (table.kind(), relation_names(table.schema)) == ("table", [table.name])


def test_failed_rename_restores_original_table(spark, table, monkeypatch):
    replace_table(table, spark.range(2))
    original_relabel = Relation.relabel

    def fail_new_table_rename(self, *args):
        if self.name.endswith("_new"):
            raise OSError("storage is away")
        original_relabel(self, *args)

    monkeypatch.setattr(Relation, "relabel", fail_new_table_rename)
    with pytest.raises(OSError):
        replace_table(table, spark.range(5))
    assert (table.read().count(), relation_names(table.schema)) == (2, [table.name])


def test_original_table_is_retained_until_partition_repair_succeeds(
    frame, tmp_path, monkeypatch
):
    df = frame([(1, 1), (2, 2)], "n int, part int")
    table = (
        Schema(df.sparkSession, "spaced", str(tmp_path / "a b")).create().relation("t")
    )
    replace_table(table, df, Layout.of(df, "part"))
    original_repair = Relation.repair_partitions

    def fail_new_table_repair(self):
        if self == table:
            raise OSError("storage is away")
        original_repair(self)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Relation, "repair_partitions", fail_new_table_repair)
        replace_table(table, df, Layout.of(df, "part"))
    recover_interrupted_write(table)
    assert (multiset(table), relation_names(table.schema)) == (
        multiset(df),
        [table.name],
    )
    table.schema.drop()


@pytest.mark.parametrize(
    ("left_behind", "rows_afterwards"),
    [
        ({"": 1, "__tmp": 2, "__swap_new": 3}, 1),
        ({"__swap_old": 1, "__swap_new": 3}, 1),
        ({"__swap_old": 1, "": 3}, 3),
    ],
)
def test_recovers_from_interruption_at_each_swap_step(
    spark, table, left_behind, rows_afterwards
):
    for suffix, row_count in left_behind.items():
        spark.range(row_count).write.saveAsTable(str(table.sibling(suffix)))
    recover_interrupted_write(table)
    assert (table.read().count(), relation_names(table.schema)) == (
        rows_afterwards,
        [table.name],
    )


def test_append_resolves_columns_by_name_and_enforces_schema(frame, table):
    table.create(Layout(to_spark_schema({"code": "VARCHAR(2)", "n": "INT"})))
    append_rows(table, frame([("7", True, 12)], "N string, extra boolean, Code int"))
    with pytest.raises(MissingColumnsError, match="code"):
        append_rows(table, frame([(1,)], "n int"))
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        append_rows(table, frame([("abc", 1)], "code string, n int"))
    assert multiset(table) == multiset([("12", 7)])


def test_append_resolves_nested_fields_by_name(spark, table):
    def make_places_df(struct_args: str):
        return spark.sql(
            f"SELECT map('home', array(named_struct({struct_args}), NULL)) AS places"
        )

    replace_table(table, make_places_df("'lat', 1, 'lon', 2"))
    append_rows(table, make_places_df("'LON', '2', 'height', 3, 'lat', 1"))
    with pytest.raises(MissingColumnsError, match="lon"):
        append_rows(table, make_places_df("'lat', 1, 'lng', 2"))
    stored_df = table.read().select(to_json("places"))
    assert multiset(stored_df) == multiset([('{"home":[{"lat":1,"lon":2},null]}',)] * 2)


def test_staged_batch_is_evaluated_once_and_dropped(spark, table):
    with staged(table, spark.range(5).withColumn("at", current_timestamp())) as (
        batch_df,
        metrics,
    ):
        assert metrics == {"rows": 5}
        assert multiset(batch_df.select("at")) == multiset(batch_df.select("at"))
        assert relation_names(table.schema) == ["things__tmp"]
    assert relation_names(table.schema) == []


def test_rejects_partitioning_that_risks_data_loss(frame, table):
    df = frame([(1, ""), (2, None)], "n int, country string")
    with pytest.raises(ValueError, match="Cannot partition by country"):
        Layout.of(df, partition_by="country")
    replace_table(table, df)
    with pytest.raises(ValueError, match="no partitions"):
        overwrite_partitions(table, df.limit(1))
    assert multiset(table) == multiset(df)


@pytest.fixture
def daily(frame, table):
    df = frame(list(enumerate([None, *DAYS])), "n int, day date")
    replace_table(table, df, Layout.of(df, partition_by="day"))
    return table


def move_two_rows_to_the_second_day(table, run=None):
    should_move = col("n") < 2

    def update_day(df):
        return df.withColumn("day", when(should_move, DAYS[1]).otherwise(col("day")))

    def get_affected_rows(df):
        return df.filter(should_move).unionByName(update_day(df).filter(should_move))

    rewrite_rows(table, update_day, get_affected_rows, run)


EXPECTED_AFTER_MOVE = multiset(
    [(0, DAYS[1]), (1, DAYS[1]), *enumerate(DAYS[1:], start=2)]
)


def test_rewrites_only_affected_partitions_and_drops_empty_ones(spark, daily):
    files_before = data_files(daily)
    move_two_rows_to_the_second_day(daily)
    assert multiset(daily) == EXPECTED_AFTER_MOVE
    assert len(files_before & data_files(daily)) == 5
    assert spark.sql(f"SHOW PARTITIONS {daily}").count() == 6
    assert relation_names(daily.schema) == [daily.name]


def test_interrupted_partition_rewrite_is_rolled_back_before_next_write(
    frame, daily, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    rows_before = multiset(daily)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Relation, "drop_partitions", interrupt)
        move_two_rows_to_the_second_day(daily, run=4)
    append_rows(daily, frame([(99, DAYS[1])], "n int, day date"))
    assert multiset(daily) == rows_before + multiset([(99, DAYS[1])])
    assert not daily.layout().has_run(4)
    assert relation_names(daily.schema) == [daily.name]
