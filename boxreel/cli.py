"""Command-line interface for running jobs. Arguments and help are generated from each job's signature and docstring."""

import argparse
import inspect
import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date
from types import ModuleType, NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from boxreel.plans import end_to_end, housekeeping
from boxreel.plans.ingest import access, exports, landing, staging, workbooks
from boxreel.plans.quality import keys, matching, parsing, profiles, reconciliation
from boxreel.plans.reviews import features, raters
from boxreel.plans.studies import (
    budget,
    credits,
    critic,
    forecasts,
    release,
    robustness,
    scores,
)
from boxreel.plans.warehouse import (
    archive,
    arranging,
    corrections,
    load,
    maintenance,
    natural_keys,
    orphans,
)
from boxreel.session import get_session
from boxreel.sources.store import Store
from boxreel.streaming import end_to_end as streamed_runs
from boxreel.streaming import loads, statistics

_MODULES = (
    workbooks,
    staging,
    landing,
    exports,
    access,
    parsing,
    keys,
    profiles,
    matching,
    reconciliation,
    load,
    natural_keys,
    maintenance,
    corrections,
    orphans,
    archive,
    arranging,
    scores,
    budget,
    critic,
    release,
    robustness,
    forecasts,
    credits,
    features,
    raters,
    end_to_end,
    loads,
    statistics,
    streamed_runs,
    housekeeping,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name. A job is a public function that takes a SparkSession first and returns a DataFrame."""

    def is_job(function: Callable) -> bool:
        annotations = function.__annotations__
        return (
            next(iter(annotations.values()), None) is SparkSession
            and annotations.get("return") is DataFrame
        )

    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_") and is_job(function)
    }


def _get_argument_converter(arg_type: Any) -> Callable[[str], Any]:
    """Return the argparse converter for a type. Sequences, mappings and dataclasses are parsed from JSON."""
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(get_args(arg_type)) - {NoneType}
    if is_dataclass(arg_type):
        return lambda text: arg_type(**json.loads(text))
    if get_origin(arg_type) in (Mapping, Sequence):
        return json.loads
    return date.fromisoformat if arg_type is date else arg_type


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    description = (
        "Data jobs on Spark. @FILE reads further arguments from a file, one per line."
    )
    parser = argparse.ArgumentParser(
        prog="boxreel", description=description, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = re.sub("[`]+", "", inspect.getdoc(job))
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            if parameter.default is parameter.empty:
                subparser.add_argument(
                    parameter.name, type=_get_argument_converter(parameter.annotation)
                )
            elif parameter.annotation is bool:
                subparser.add_argument(
                    option,
                    action=argparse.BooleanOptionalAction,
                    default=parameter.default,
                )
            else:
                help_text = (
                    None if parameter.default is None else "default: %(default)s"
                )
                subparser.add_argument(
                    option,
                    type=_get_argument_converter(parameter.annotation),
                    default=parameter.default,
                    help=help_text,
                )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="also store the result there, under the job's name",
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="result rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job_name, master, output_dir, num_rows = (
        options.pop(key) for key in ("job", "master", "save", "show")
    )
    spark = SparkSession.getActiveSession() or get_session(master)
    result_df = discover_jobs(modules)[job_name](spark, **options)
    if output_dir:
        result_df = (
            Store(spark, output_dir).publish({job_name: result_df}).read(job_name)
        )
    result_df.show(num_rows, truncate=60)
