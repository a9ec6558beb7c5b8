"""Helpers for running jobs end to end in tests.

On small datasets, Spark query planning dominates job runtime, so all runs required by the selected
tests are executed concurrently before the first of those tests.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

# Lower the thresholds so a few hundred rows exercise the code paths meant for billions.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.starweave.hotKeyRows": "10",
    "spark.starweave.pairingLimit": "5",
    "spark.starweave.searchBroadcastBytes": "400",
    "spark.starweave.searchCellSize": "7",
}


@dataclass(frozen=True)
class Run:
    """The collected result and output directory of a job run on one dataset."""

    job: Callable
    site: str
    out_dir: str
    columns: list[str]
    rows: list[Row]


@dataclass(frozen=True)
class Written:
    """The query plan and row count of an intermediate table."""

    plan: str
    n_rows: int


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass(frozen=True)
class Order:
    """A job run requested by a test. The edge-case dataset ("odd") uses ``LARGE_DATA_CONF``."""

    job: Callable
    site_name: str
    options: tuple[tuple[str, object], ...]

    def __str__(self) -> str:
        return f"{self.job.__name__}-{self.site_name}"

    def carry_out(self, spark: SparkSession, data_dir: str, out_dir: str) -> Run:
        session = spark.newSession()
        options = dict(self.options)
        if self.site_name == "odd":
            for name, value in LARGE_DATA_CONF.items():
                session.conf.set(name, value)
        if "out_dir" in inspect.signature(self.job).parameters:
            options["out_dir"] = out_dir
        result = self.job(session, data_dir, **options)
        return Run(self.job, data_dir, out_dir, result.columns, result.collect())


def parametrize_runs(*jobs: Callable, on: Sequence[str] = ("sample", "odd"), **options):
    """Parametrize a test's ``run`` fixture over each combination of job and dataset."""
    requests = [
        Order(job, dataset, tuple(options.items())) for job in jobs for dataset in on
    ]
    return pytest.mark.parametrize("run", requests, indirect=True, ids=str)
