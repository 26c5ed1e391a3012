"""Command-line interface: each job in :mod:`fitloom.plans` is a subcommand, with its parameters as options."""

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from fitloom import plans
from fitloom.session import build_session

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs() -> Jobs:
    """Return the jobs exported by the subpackages of :mod:`fitloom.plans`, keyed by name."""
    names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
        if info.ispkg
    )
    return {
        job: getattr(package, job)
        for package in map(importlib.import_module, names)
        for job in package.__all__
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the selected ``job``, its arguments and the output options."""
    parser = argparse.ArgumentParser(
        prog="fitloom", description="Run one Spark job, then show or save its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="rows to print unless it is saved",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs | None = None,
    settings: dict[str, str] | None = None,
) -> None:
    """Run the job named in ``argv``, chosen from ``jobs`` (default: all), with extra Spark config from ``settings``."""
    options = vars(build_parser(jobs).parse_args(argv))
    job, output_path, show_rows = (
        options.pop(name) for name in ("job", "save", "show")
    )
    result_df = job(build_session(settings=settings), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(show_rows)


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = next(
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is tuple:
        kwargs = {"type": get_args(param_type)[0], "nargs": "*"}
    elif get_origin(param_type) is Mapping:
        kwargs = {"type": json.loads, "metavar": "JSON"}
    else:
        kwargs = {"type": param_type}
    if parameter.default is parameter.empty:
        return kwargs | {"required": True}
    return kwargs | {"default": parameter.default, "help": "default: %(default)s"}
