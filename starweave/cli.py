"""Command-line interface: ``starweave JOB DATA_DIR [options]``, with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date
from types import ModuleType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from starweave.operators.model import Settings
from starweave.plans import (
    end_to_end,
    erasure,
    evaluation,
    experiments,
    loading,
    nightly,
    preparation,
    saved_unit,
    serving,
    similarity,
    structure,
    training,
)
from starweave.session import build_session
from starweave.sources.scratch import temporary_tables
from starweave.streaming import jobs as streams

Job = Callable[..., DataFrame]

_MODULES = (
    *(
        end_to_end,
        nightly,
        saved_unit,
        erasure,
        loading,
        preparation,
        structure,
        training,
    ),
    *(evaluation, experiments, serving, similarity, streams),
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the modules' public ``(spark, data_dir, ...) -> DataFrame`` functions by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
        and get_type_hints(job)["return"] is DataFrame
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' names, signatures and docstrings."""
    parser = argparse.ArgumentParser(
        "starweave", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of the input tables and exports"
        )
        subparser.add_argument(
            "--result", help="new Parquet folder for the result; else it is shown"
        )
        subparser.add_argument(
            "--log-level", default="WARN", help="of Spark (default: WARN)"
        )
        for option, default in _get_job_defaults(job).items():
            _add_option(subparser, option, get_type_hints(job)[option], default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, write or show its result, and clean up its intermediate tables."""
    arg_values = vars(args)

    def resolve_option(option: str, default: Any) -> Any:
        if isinstance(default, Settings):
            return replace(
                default,
                **{field.name: arg_values[field.name] for field in fields(default)},
            )
        return arg_values[option]

    options = {
        name: resolve_option(name, default)
        for name, default in _get_job_defaults(args.job).items()
    }
    with temporary_tables():
        result = args.job(spark, args.data_dir, **options)
        if args.result:
            result.write.parquet(args.result)
        else:
            result.show(truncate=False)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Entry point for the ``starweave`` command and ``spark-submit``."""
    args = build_parser(modules).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starweave").setLevel(logging.INFO)
    with build_session(f"starweave {args.job.__name__}") as spark:
        spark.sparkContext.setLogLevel(args.log_level)
        run(spark, args)


def _get_job_defaults(job: Job) -> dict[str, Any]:
    _, _, *options = inspect.signature(job).parameters.values()
    return {option.name: option.default for option in options}


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: Any, default: Any
) -> None:
    if hint is Settings:
        for field, field_hint in get_type_hints(Settings).items():
            _add_option(parser, field, field_hint, getattr(default, field))
        return
    if hint is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(hint) is Literal:
        kwargs = {"choices": get_args(hint)}
    else:
        arg_type, *_ = get_args(hint) or [hint]
        kwargs = {"type": date.fromisoformat if arg_type is date else arg_type}
    flag = f"--{name.replace('_', '-')}"
    parser.add_argument(flag, default=default, help="(default: %(default)s)", **kwargs)
