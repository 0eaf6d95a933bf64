"""Command-line interface: ``python -m slotcast <job> <data_dir> [options]``.

Each job's keyword arguments are exposed as options; those without a default are required.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from slotcast.plans import (
    boosting_rounds,
    bucketing,
    calibration,
    chunks,
    classifiers,
    dictionaries,
    drift,
    evaluation,
    features,
    forecasts,
    hourly,
    importance,
    intake,
    linear_fits,
    population_models,
    populations,
    profiling,
    reconciliation,
    regressors,
    staged_classes,
    training_set,
    tuning,
)
from slotcast.session import create_spark_session
from slotcast.streaming import monitoring, scoring, tables

_JOB_MODULES = (
    *(
        intake,
        bucketing,
        training_set,
        hourly,
        populations,
        chunks,
        reconciliation,
        dictionaries,
        features,
    ),
    *(profiling, drift),
    *(
        population_models,
        classifiers,
        boosting_rounds,
        staged_classes,
        regressors,
        linear_fits,
        tuning,
    ),
    *(forecasts, importance, evaluation, calibration),
    *(tables, monitoring, scoring),
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose only required positional parameters are ``spark`` and ``data_dir``."""
    return {
        name: func
        for module in _JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and _is_job(func)
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="slotcast", description="Forecast placement impressions on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of the extracts")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result-dir",
            help="write the result to this new folder instead of showing its start",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    job_name = options.pop("job")
    result_dir = options.pop("result_dir")
    result_df = discover_jobs()[job_name](
        create_spark_session(f"slotcast {job_name}"), **options
    )
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()


def _is_job(func: Callable) -> bool:
    required_params = [
        name
        for name, parameter in inspect.signature(func).parameters.items()
        if parameter.kind is parameter.POSITIONAL_OR_KEYWORD
        and parameter.default is parameter.empty
    ]
    return required_params == ["spark", "data_dir"] and not func.__name__.startswith(
        "_"
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = (
            member for member in get_args(param_type) if member is not NoneType
        )
    if param_type is bool:
        type_kwargs = {"action": argparse.BooleanOptionalAction}
    elif get_origin(param_type) is Sequence:
        type_kwargs = {"nargs": "+", "type": get_args(param_type)[0]}
    else:
        type_kwargs = {"type": param_type}
    if parameter.default is parameter.empty:
        default_kwargs = {"required": True}
    else:
        default_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        "--" + parameter.name.replace("_", "-"), **type_kwargs, **default_kwargs
    )
