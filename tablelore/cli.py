"""Command-line interface: ``python -m tablelore JOB DATA_DIR [options]``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from tablelore.errors import NotFound
from tablelore.plans import (
    catalog,
    describing,
    exchange,
    generation,
    ingestion,
    keys,
    learning,
    naming,
    patterns,
    profiling,
    search,
    store_health,
    warehouse,
)
from tablelore.session import build_session
from tablelore.sources.tables import Tables
from tablelore.streaming import jobs as streaming

_JOB_MODULES = (
    exchange,
    catalog,
    profiling,
    warehouse,
    naming,
    generation,
    describing,
    ingestion,
    store_health,
    search,
    patterns,
    keys,
    learning,
    streaming,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function taking ``spark`` and ``data_dir`` first."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        parser.add_argument(flag, action="store_true")
        return
    parser.add_argument(
        flag,
        type=annotation if annotation in (int, float) else str,
        nargs="+" if Sequence[str] in (annotation, *get_args(annotation)) else None,
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
    )


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablelore")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result there as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    """Run a job and return its exit code, which is 1 if a table or database is not found."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("save")
    spark = build_session(f"tablelore {job.__name__}")
    table = options.get("table")
    try:
        result = job(spark, **options)
        # Profiling jobs write a failure report for an unknown table instead of raising.
        if table is not None and not Tables(spark, options["data_dir"]).knows(table):
            raise NotFound(f"There is no table '{table}'")
    except NotFound as error:
        print(f"tablelore: {error}", file=sys.stderr)
        return 1
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(50, truncate=40)
    return 0
