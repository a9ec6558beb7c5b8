"""Test that the README lists every job and that its example runs."""

import re
from pathlib import Path

from starweave.cli import discover_jobs
from starweave.sources.store import VersionedStore

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_every_job_is_listed():
    assert [name for name in discover_jobs() if f"`{name}`" not in README] == []


def test_example_runs(spark, odd_site, tmp_path):
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"spark": spark, "data_dir": odd_site, "out_dir": str(tmp_path)})
    assert VersionedStore(spark, str(tmp_path)).latest().label == "model"
