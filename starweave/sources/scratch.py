"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs, and has a
known size, which the join helpers check before broadcasting.
"""

from __future__ import annotations

import functools
import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starweave.sources import files

logger = logging.getLogger(__name__)

Arguments = ParamSpec("Arguments")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Paths of the intermediate tables materialized by this process. No other path is ever deleted.
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_TABLES: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary_tables", default=None
)
_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    context = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="starweave-"))
        return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory, grouped by application."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/starweave-{app_id}/{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given; otherwise log and return a new scratch path."""
    if not out_dir:
        out_dir = new_scratch_path(spark)
        logger.warning("no output folder was given; writing to %s", out_dir)
    return out_dir


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and return a DataFrame that reads from it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a durable copy."""
    path = new_scratch_path(rows.sparkSession)
    table = write_table(rows, path)
    _MATERIALIZED_PATHS[table] = path
    if (scoped_tables := _TEMPORARY_TABLES.get()) is not None:
        scoped_tables.append(table)
    return table


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    table = materialize(rows.observe(observation, *metric_cols))
    return table, observation.get


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by :func:`materialize`. Other DataFrames are ignored."""
    for table in tables:
        if path := _MATERIALIZED_PATHS.pop(table, None):
            file_system, hadoop_path = files.resolve_hadoop_path(
                table.sparkSession, path
            )
            file_system.delete(hadoop_path, True)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Drop the tables materialized in this block on exit; consume any results inside the block."""
    scoped_tables: list[DataFrame] = []
    token = _TEMPORARY_TABLES.set(scoped_tables)
    try:
        yield
    finally:
        _TEMPORARY_TABLES.reset(token)
        drop_materialized(*scoped_tables)


def frees_intermediates(
    step: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a step to drop its intermediate tables on exit, except those its result reads."""

    @functools.wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        outer_tables = _TEMPORARY_TABLES.get()
        with temporary_tables():
            result = step(*args, **kwargs)
            scoped_tables = _TEMPORARY_TABLES.get()
            for table in _find_scanned_tables(result, scoped_tables):
                scoped_tables.remove(table)
                if outer_tables is not None:
                    outer_tables.append(table)
        return result

    return wrapper


def _find_scanned_tables(result: DataFrame, tables: list[DataFrame]) -> list[DataFrame]:
    """Return the intermediate tables scanned by the query plan of ``result``, cached or not."""
    scanned_dirs = set()
    leaves = result._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while tables and leaves.hasNext():
        leaf = leaves.next()
        source = leaf.relation() if leaf.nodeName() == "LogicalRelation" else leaf
        if source.getClass().getSimpleName() == "HadoopFsRelation":
            root_paths = source.location().rootPaths().mkString("\n")
            scanned_dirs.update(
                root.rpartition("/")[2] for root in root_paths.splitlines()
            )
    return [
        table
        for table in tables
        if _MATERIALIZED_PATHS.get(table, "").rpartition("/")[2] in scanned_dirs
    ]
