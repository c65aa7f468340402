"""Command-line entry point: ``python -m scrimmage JOB --input DIR [--output DIR] [--set NAME=JSON ...]``."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from importlib import import_module
from typing import Any

from pyspark.sql import DataFrame

from scrimmage import plans
from scrimmage.session import build_session
from scrimmage.sources.output import Output
from scrimmage.streaming import replay


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job modules that take ``spark`` and ``input_dir`` and return a DataFrame."""
    modules = [
        import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: job
        for module in (*modules, replay)
        for name, job in inspect.getmembers(module, _is_job)
    }


def _is_job(member: Any) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "input_dir"]
        and signature.return_annotation is DataFrame
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="scrimmage", description="Fantasy football analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(discover_jobs().items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="folder of the raw tables"
        )
        subparser.add_argument(
            "--output",
            help="folder for the job's tables; a report is stored under the job's name",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=JSON",
            help="an option of the job",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
    return parser


def _parse_option(parameter: inspect.Parameter, raw_value: str) -> Any:
    """Parse a ``--set`` value. DataFrames are given as Parquet paths, and dataclasses as JSON field overrides."""
    if parameter.annotation in (DataFrame, DataFrame | None):
        return build_session().read.parquet(raw_value)
    if parameter.annotation in (str, str | None):
        return raw_value
    value = json.loads(raw_value)
    default = parameter.default
    if isinstance(default, tuple) and default and is_dataclass(default[0]):
        return [replace(default[0], **overrides) for overrides in value]
    return replace(default, **value) if is_dataclass(default) else value


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("scrimmage").setLevel(logging.INFO)

    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if (
            name not in parameters
            or parameters[name].kind != inspect.Parameter.KEYWORD_ONLY
        ):
            parser.error(f"{args.job} has no option {name}")
        options[name] = _parse_option(parameters[name], raw_value)

    spark = build_session()
    if "output_dir" in parameters:
        result_df = job(spark, args.input, args.output, **options)
    else:
        result_df = job(spark, args.input, **options)
        if args.output:
            result_df = Output(spark, args.output).write(args.job, result_df)
    result_df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
