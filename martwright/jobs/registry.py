"""Discovery of built-in jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import martwright.jobs

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job packages, keyed by name."""
    jobs = {}
    for package in pkgutil.iter_modules(martwright.jobs.__path__, "martwright.jobs."):
        if not package.ispkg:
            continue
        for module in pkgutil.iter_modules(
            import_module(package.name).__path__, f"{package.name}."
        ):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if function.__module__ == module.name and not name.startswith("_"):
                    jobs[name] = function
    return jobs


def expected_sql(job: Job) -> str | None:
    """Return the reference SQL for a job's expected result over the source tables, if any."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
