"""The command line: build, test and document a project, or run one ready-made job."""

from __future__ import annotations

import argparse
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog.relations import Schema
from martwright.catalog.scratch import scratch_schema, scratch_scope
from martwright.jobs.registry import all_jobs
from martwright.plans.project import Project

_PROJECT_COMMANDS = ("run", "build", "test", "docs")
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a check failed."""
    options = _build_parser().parse_args(argv)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )

    job = subparsers.add_parser("job", help="run one ready-made job")
    job.add_argument("name", choices=sorted(all_jobs()), metavar="name")
    job.add_argument(
        "--output", help="a new folder for the result, instead of showing its start"
    )
    job.set_defaults(command=_run_job)

    project = subparsers.add_parser(
        "project", help="build, test and document a project's models"
    )
    project.add_argument("steps", nargs="+", choices=_PROJECT_COMMANDS)
    project.add_argument(
        "--project",
        default="martwright.warehouse.project:EVENT_WAREHOUSE",
        help="the project, as module:name (default: the event warehouse)",
    )
    project.add_argument(
        "--schema", help="where to build (default: a new scratch schema)"
    )
    project.add_argument(
        "--select", nargs="+", metavar="MODEL", help="only these and their inputs"
    )
    project.add_argument(
        "--full-refresh", action="store_true", help="rebuild incremental tables"
    )
    project.add_argument(
        "--retry", action="store_true", help="build only what is unfinished"
    )
    project.add_argument("--output", help="a new folder for the data dictionary")
    project.set_defaults(command=_run_project)

    for subparser in (job, project):
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the source tables"
        )
    return parser


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:36} {job.__doc__.splitlines()[0]}")
    return 0


def _run_job(options: argparse.Namespace) -> int:
    with scratch_scope():
        _write_or_show(
            all_jobs()[options.name](_get_spark_session(), options.data_dir),
            options.output,
        )
    return 0


def _run_project(options: argparse.Namespace) -> int:
    spark = _get_spark_session()
    project: Project = pkgutil.resolve_name(options.project)
    schema = (
        Schema(spark, options.schema)
        if options.schema
        else scratch_schema(spark, "project")
    )
    has_failed = False
    if "run" in options.steps:
        reports = project.run(
            schema, options.data_dir, options.select, full_refresh=options.full_refresh
        )
        for name, report in reports.items():
            print(f"{schema.name}.{name}: {report}")
    if "build" in options.steps:
        flags = {"full_refresh": options.full_refresh, "retry": options.retry}
        for result in project.build(
            schema, options.data_dir, options.select, **flags
        ).collect():
            detail = result.reason or f"{result.row_count} rows"
            print(f"{result.status}: {result.model}, {detail}")
            has_failed |= result.reason is not None
    if "test" in options.steps:
        for result in project.test(schema, options.data_dir, options.select).collect():
            check = f"{result.check_name}({result.model}.{result.column_name})"
            print(f"{result.status}: {check}, {result.failures} failures")
            has_failed |= result.status != "pass"
    if "docs" in options.steps:
        data_dictionary = project.docs(schema, options.select)
        _write_or_show(
            data_dictionary.orderBy("table_name", "column_index"), options.output
        )
    return int(has_failed)


def _get_spark_session() -> SparkSession:
    """Get or create a session configured by ``spark-submit`` or the Spark defaults."""
    return SparkSession.builder.appName("martwright").getOrCreate()


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir, mode="errorifexists")
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=40)
