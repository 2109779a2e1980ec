"""Command-line interface with one subcommand per job and options for its paths, counts and model settings."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tillroll import plans, streaming
from tillroll.session import build_session

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_INPUT_PARAMETERS = (["spark", "data_dir"], ["spark", "csv_dir"])
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "str | None": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "tuple[int, ...]": {
        "type": lambda text: tuple(map(int, text.split(","))),
        "metavar": "N,N",
    },
}


def find_jobs() -> JobRegistry:
    """Discover the jobs in all modules of ``plans`` and ``streaming``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs


def find_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the public functions defined in ``module`` that map a session and an input directory to a DataFrame."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and _is_job(func)
    }


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    has_input_params = list(signature.parameters)[:2] in _INPUT_PARAMETERS
    return (
        has_input_params
        and signature.return_annotation == "DataFrame"
        and not func.__name__.startswith("_")
    )


def build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, using their docstrings as help text.

    A dataclass config parameter gets one option per field, such as ``--forest-trees``.
    """
    parser = argparse.ArgumentParser(prog="tillroll", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            _add_option(
                subparser, parameter.name, parameter.annotation, parameter.default
            )
            for field in _get_config_fields(parameter):
                default = getattr(parameter.default, field.name)
                _add_option(
                    subparser, f"{parameter.name}_{field.name}", field.type, default
                )
        subparser.add_argument(
            "--result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Run the job named in ``argv``. ``jobs`` defaults to the result of :func:`find_jobs`."""
    options = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    for parameter in inspect.signature(job).parameters.values():
        option_to_field = {
            f"{parameter.name}_{field.name}": field.name
            for field in _get_config_fields(parameter)
        }
        if overrides := {
            field: options.pop(option)
            for option, field in option_to_field.items()
            if option in options
        }:
            options[parameter.name] = dataclasses.replace(
                parameter.default, **overrides
            )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show()


def _get_config_fields(parameter: inspect.Parameter) -> tuple[dataclasses.Field, ...]:
    return (
        dataclasses.fields(parameter.default)
        if dataclasses.is_dataclass(parameter.default)
        else ()
    )


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: str, default: object
) -> None:
    if annotation in _ARGPARSE_KWARGS_BY_TYPE:
        is_required = default is inspect.Parameter.empty
        parser.add_argument(
            "--" + name.replace("_", "-"),
            required=is_required,
            default=argparse.SUPPRESS,
            help=None if is_required or default is None else f"default: {default}",
            **_ARGPARSE_KWARGS_BY_TYPE[annotation],
        )
