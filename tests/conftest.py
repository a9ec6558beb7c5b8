"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starweave.session import build_session
from starweave.sources import scratch
from tests import sites
from tests.runs import LARGE_DATA_CONF, Order, Run, Written, get_physical_plan

# Short jobs on tiny tables run fastest with the simplest JIT compiler and garbage collector.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=600m -Xms2g"
)
_MAX_CONCURRENT_RUNS = 8
_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Keep the working directory, and therefore this package, off the Python workers' sys.path.
    "spark.executorEnv.PYTHONSAFEPATH": "1",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": _JVM_OPTIONS,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("starweave-tests", "local[*]", _SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides the Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(params=["small", "large"])
def either_path(request, settings) -> None:
    """Run a test on both the small-data and large-data code paths."""
    if request.param == "large":
        settings(LARGE_DATA_CONF)


@pytest.fixture
def written(monkeypatch) -> list[Written]:
    """Record the physical plan and row count of each intermediate table a test writes."""
    tables, original_write = [], scratch.write_table

    def write_and_record(df, path):
        table = original_write(df, path)
        tables.append(Written(get_physical_plan(df), table.count()))
        return table

    monkeypatch.setattr(scratch, "write_table", write_and_record)
    return tables


@pytest.fixture(scope="session")
def sample_site() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit("set TEST_DATA_DIR to the folder that holds sf0.01", returncode=4)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_site(tmp_path_factory) -> str:
    return sites.write_dataset(
        tmp_path_factory.mktemp("odd"), **sites.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_site(tmp_path_factory) -> str:
    return sites.write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def finished_runs(request, spark, tmp_path_factory) -> dict[Order, Future[Run]]:
    tests = (test for test in request.session.items if hasattr(test, "callspec"))
    run_requests = dict.fromkeys(test.callspec.params.get("run") for test in tests)
    with ThreadPoolExecutor(_MAX_CONCURRENT_RUNS) as pool:
        return {
            run_request: pool.submit(
                run_request.carry_out,
                spark,
                request.getfixturevalue(f"{run_request.site_name}_site"),
                str(tmp_path_factory.mktemp("run")),
            )
            for run_request in filter(None, run_requests)
        }


@pytest.fixture
def run(request, finished_runs) -> Run:
    """Return one of the job runs that the test requested with ``parametrize_runs``."""
    return finished_runs[request.param].result()
