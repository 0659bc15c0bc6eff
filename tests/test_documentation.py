"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from martwright.jobs.registry import all_jobs
from tests.helpers import multiset

ROOT = Path(__file__).parents[1]


def test_docs_list_every_job_with_its_description():
    jobs_page = (ROOT / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented_jobs = dict(
        re.findall(r"^\| `(\w+)` \| (.*) \|$", jobs_page, re.MULTILINE)
    )
    assert documented_jobs == {
        name: job.__doc__.splitlines()[0] for name, job in all_jobs().items()
    }


def test_readme_example_runs_and_passes_checks(spark, data_root):
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    namespace = {"spark": spark, "data_dir": str(data_root / "sf0.001")}
    exec(re.search(r"```python\n(.*?)```", readme, re.DOTALL)[1], namespace)
    results_df = namespace["project"].test(
        namespace["analytics"], namespace["data_dir"]
    )
    assert multiset(results_df.select("status")) == multiset([("pass",)] * 2)
    namespace["analytics"].drop()
    namespace["analytics"].for_sources().drop()
