"""Command-line interface that exposes each job as a subcommand and its keyword-only arguments as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType, NoneType, UnionType

from pyspark.sql import DataFrame

from panelcast import plans, streaming
from panelcast.runtime import session_builder
from panelcast.sources.tables import write_table

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all forecasting jobs, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= get_module_jobs(importlib.import_module(module.name))
    return jobs


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``module`` that have the job signature ``(spark, data_dir)``."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and _is_job(job)
    }


def _is_job(function: Callable) -> bool:
    return not function.__name__.startswith("_") and inspect.getfullargspec(
        function
    ).args == ["spark", "data_dir"]


def _add_option(
    parser: argparse.ArgumentParser, name: str, option_type: type, default: object
) -> None:
    if isinstance(option_type, UnionType):
        (option_type,) = set(typing.get_args(option_type)) - {NoneType}
    if option_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(option_type) is list:
        kwargs = {"nargs": "+"}
    elif typing.get_origin(option_type) is tuple:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {"type": option_type}
    help_text = None if default is None else f"default: {json.dumps(default)}"
    parser.add_argument(
        f"--{name.replace('_', '-')}", default=default, help=help_text, **kwargs
    )


def build_parser(available: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Run one job on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (available or discover_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "'")
        command = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            # Expand a config dataclass into one option per field.
            owner, options = (
                (type(default), asdict(default))
                if is_dataclass(default)
                else (job, {option: default})
            )
            for field, value in options.items():
                _add_option(command, field, typing.get_type_hints(owner)[field], value)
    return parser


def _build_job_kwargs(job: Job, parsed_args: dict) -> dict:
    return {
        option: (
            replace(default, **{field: parsed_args[field] for field in asdict(default)})
            if is_dataclass(default)
            else parsed_args[option]
        )
        for option, default in (job.__kwdefaults__ or {}).items()
    }


def main(
    argv: Sequence[str] | None = None, available: Mapping[str, Job] | None = None
) -> None:
    """Parse ``argv`` and run the selected job from ``available``, which defaults to the forecasting jobs."""
    args = build_parser(available).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    result = args.job(spark, args.data_dir, **_build_job_kwargs(args.job, vars(args)))
    if args.save_result:
        write_table(result, args.save_result)
    else:
        result.show(truncate=False)
