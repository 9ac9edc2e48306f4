"""The command line: one command per job or report, with the parameters of its function.

spendlake full-refresh exports/ warehouse/
spendlake cost-by-project warehouse/ --min-cost 500
"""

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spendlake import exports, insights, integrity, models, plans, reports, streaming
from spendlake.plans.summaries import summarize_ledger
from spendlake.runtime.session import build_session
from spendlake.sources import Tables

COMMANDS: dict[str, Callable] = {
    name.replace("_", "-"): getattr(package, name)
    for package in (plans, reports, exports, integrity, insights, models, streaming)
    for name in package.__all__
    if inspect.isfunction(getattr(package, name))
}

_PATH_HELP = {
    "source": "a warehouse, or a folder with one <table>.parquet per table",
    "batch_dir": "the folder of the archived and staged tables",
    "star_dir": "a warehouse, or a folder with the four tables of the star",
    "landing_dir": "the folder in which billing exports arrive",
    "inbox_dir": "the folder in which Parquet files arrive",
    "warehouse_dir": "the warehouse, which the first load creates",
    "archive_dir": "the warehouse that holds the old invoices",
    "file_names": "names of loaded files, separated by commas",
    "output_dir": "the folder in which to keep the written tables",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    job = COMMANDS[options.command]
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("spendlake").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(options.spark_log_level)
    try:
        _output_result(job(spark, **_build_job_arguments(job, options)), options)
    except (AnalysisException, ValueError) as mistake:
        parser.exit(1, f"spendlake: {mistake}\n")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="spendlake",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "--spark-log-level", choices=["ERROR", "WARN", "INFO"], default="ERROR"
    )
    commands = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=RawDescriptionHelpFormatter,
        )
        _add_parameters(command, job)
        if inspect.signature(job).return_annotation is DataFrame:
            _add_result_options(command)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_parameters(command: ArgumentParser, job: Callable) -> None:
    """Required parameters go by position, and others by flag. Settings objects are spread out."""
    for parameter in _get_job_parameters(job):
        flag = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        meaning = _PATH_HELP.get(parameter.name)
        if default is parameter.empty:
            command.add_argument(parameter.name, help=meaning)
        elif is_dataclass(default):
            _add_parameters(command, type(default))
        elif default is False:
            command.add_argument(flag, action="store_true")
        else:
            text = meaning if default is None else f"default: {default}"
            read = _get_type_converter(parameter.annotation)
            command.add_argument(flag, type=read, default=default, help=text)


def _get_type_converter(annotation: type) -> Callable[[str], object]:
    """How to make a value of a type, or of the first type of a union, from text."""
    kind = next(iter(get_args(annotation)), annotation)

    def read(text: str) -> object:
        try:
            return date.fromisoformat(text) if kind is date else kind(text)
        except (ValueError, ArithmeticError):
            raise ArgumentTypeError(
                f"{text!r} is not a valid {kind.__name__.lower()}"
            ) from None

    return read


def _add_result_options(command: ArgumentParser) -> None:
    result = command.add_argument_group("result")
    result.add_argument(
        "--show", type=int, default=100, metavar="ROWS", help="default: 100"
    )
    result.add_argument(
        "--save", metavar="NEW_DIR", help="write all rows instead of showing some"
    )
    result.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )


def _build_job_arguments(job: Callable, options: Namespace) -> dict[str, object]:
    def value(parameter: inspect.Parameter) -> object:
        if is_dataclass(parameter.default):
            settings = type(parameter.default)
            return settings(**_build_job_arguments(settings, options))
        return getattr(options, parameter.name)

    return {parameter.name: value(parameter) for parameter in _get_job_parameters(job)}


def _output_result(
    result: DataFrame | Tables | StreamingQuery | list[str], options: Namespace
) -> None:
    match result:
        case DataFrame() if options.save:
            result.write.save(options.save, options.format, header=True, escape='"')
        case DataFrame():
            result.show(options.show, truncate=False)
        case Tables():
            summarize_ledger(result).show(truncate=False)
        case StreamingQuery():
            result.awaitTermination()
        case _:
            for line in result:
                print(line)
