"""Command-line interface: `python -m heliomark <job> <input> [options]`.

Subcommands, options and help text are generated from the job signatures and docstrings.
"""

import argparse
import inspect
import logging
import re
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from heliomark.plans import (
    acquisition,
    analysis,
    classify,
    csv_ingest,
    features,
    labeling,
    maintenance,
    modeling,
    monitoring,
    scoring,
    steps,
)
from heliomark.schemas import SiteId
from heliomark.session import build_session
from heliomark.streaming import csv_arrivals, learning, meters, outlook

JOB_MODULES = (
    classify,
    acquisition,
    csv_ingest,
    maintenance,
    labeling,
    features,
    modeling,
    scoring,
    analysis,
    monitoring,
    meters,
    outlook,
    csv_arrivals,
    learning,
    steps,
)

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions in the job modules whose first parameter is `spark`."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _site_id(text: str) -> SiteId:
    return int(text) if re.fullmatch(r"0|-?[1-9]\d*", text) else text


def _argument_options(annotation: object) -> dict:
    if annotation == SiteId:
        return {"type": _site_id}
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _argument_options(type_args[0])
    if origin is typing.Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+"} | _argument_options(type_args[0])
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _PARSERS.get(annotation, annotation)}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="heliomark", description="Run one job on the fleet's data."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            options = _argument_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    help="default: %(default)s",
                    **options,
                )
        subparser.add_argument(
            "--save-to",
            help="write the result to this new Parquet folder instead of showing its top",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    save_to = arguments.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("heliomark").setLevel(logging.INFO)
    result = job(build_session(f"heliomark {job.__name__}"), **arguments)
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=False)
