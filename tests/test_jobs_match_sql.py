"""Test that each job matches its reference SQL on sample, edge-case and empty tables.

Plans that a job returns, writes or checkpoints must not contain slow operators.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from martwright.catalog.scratch import scratch_scope
from martwright.jobs.registry import all_jobs, expected_sql
from martwright.operators.joins import BROADCAST_LIMIT_SETTING
from tests.helpers import assert_equals_sql, physical_plan
from tests.odd_tables import write_empty_tables, write_edge_case_tables

JOBS = all_jobs()
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", autouse=True)
def checked_plans(spark) -> Iterator[None]:
    """Check the physical plan for slow operators before each write or checkpoint runs."""

    def with_plan_check(method, get_df):
        def wrapper(instance, *args):
            _assert_no_slow_operators(
                get_df(instance)._jdf.queryExecution().executedPlan().toString()
            )
            return method(instance, *args)

        return wrapper

    df_cls = type(spark.range(0))
    writer_cls = DataFrameWriter
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            writer_cls,
            "insertInto",
            with_plan_check(writer_cls.insertInto, lambda writer: writer._df),
        )
        patch.setattr(
            df_cls, "checkpoint", with_plan_check(df_cls.checkpoint, lambda df: df)
        )
        yield


@pytest.fixture(scope="module")
def runs(
    spark, data_root, tmp_path_factory, request
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases in a thread pool, since jobs on small tables are mostly idle."""
    data_dirs = {
        "sample": data_root / "sf0.01",
        "dirty sample": data_root / "odd",
        "odd": tmp_path_factory.mktemp("odd"),
        "empty": tmp_path_factory.mktemp("empty"),
    }
    write_edge_case_tables(data_dirs["odd"])
    write_empty_tables(data_dirs["empty"])
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.originalname == test_job_equals_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (tables, name): pool.submit(
            _check,
            spark.newSession(),
            name,
            data_dirs[tables],
            force_salting=tables == "odd",
        )
        for tables, name in cases
        if tables != "dirty sample" or data_dirs[tables].is_dir()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "dirty sample", "odd", "empty"])
def test_job_equals_its_sql(runs, tables, name):
    if (tables, name) not in runs:
        pytest.skip("The test data has no folder named odd")
    runs[tables, name].result()


def _check(spark: SparkSession, name: str, folder: Path, force_salting: bool) -> None:
    if force_salting:
        spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    with scratch_scope():
        result_df = JOBS[name](spark, str(folder))
        _assert_no_slow_operators(physical_plan(result_df))
        if sql := expected_sql(JOBS[name]):
            assert_equals_sql(result_df, sql, folder)
        else:
            result_df.collect()


def _assert_no_slow_operators(plan: str) -> None:
    assert [operator for operator in SLOW_OPERATORS if operator in plan] == []
