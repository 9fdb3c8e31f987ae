"""Run a lagline job or report. Each is a subcommand whose options are the function's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from lagline import queries
from lagline.jobs.import_files import import_files
from lagline.operators.execution import materialize
from lagline.quality.declared import all_passed
from lagline.session import build_session

COMMANDS: dict[str, Callable] = {
    "import_files": import_files,
    **{name: getattr(queries, name) for name in queries.__all__},
}
RULES_FAILED = 3


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Return the `add_argument` options for a parameter, based on its type annotation."""
    arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.name == "warehouse_dir":
        return {
            "required": True,
            "help": "the folder in which tables and job state are kept",
        }
    return {
        "type": date.fromisoformat if arg_type is date else arg_type,
        "nargs": "+" if get_origin(parameter.annotation) is Sequence else None,
        "default": parameter.default,
        "help": None if parameter.default is None else "default: %(default)s",
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="lagline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.kind is not parameter.KEYWORD_ONLY:
                command.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_argparse_options(parameter)
                )
        command.add_argument(
            "--conf", action="append", default=[], help="Spark setting: KEY=VALUE"
        )
        if job is not import_files:
            command.add_argument(
                "--output", help="a new folder for the result; else it is shown"
            )
            command.add_argument(
                "--format", default="parquet", choices=("parquet", "csv", "json")
            )
    return parser


def _output_result(result: DataFrame, output: str | None, file_format: str) -> None:
    if output:
        result.write.options(header=True, escape='"').save(output, file_format)
    else:
        result.show(50, truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is `RULES_FAILED` if a quality check fails."""
    options = vars(build_parser().parse_args(argv))
    job = COMMANDS[options.pop("command")]
    output = options.pop("output", None)
    file_format = options.pop("format", None)
    spark_conf = dict(setting.split("=", 1) for setting in options.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lagline").setLevel(logging.INFO)

    result = job(build_session(settings=spark_conf), **options)
    if job in (queries.quality_report, queries.audit_built_models):
        report = materialize(result)
        _output_result(report, output, file_format)
        return 0 if all_passed(report) else RULES_FAILED
    if result is not None:
        _output_result(result, output, file_format)
    return 0
