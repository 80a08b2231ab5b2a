"""CLI entry point: ``python -m postlytics JOB INPUT_DIR [--output DIR]``. Also works with spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from postlytics.catalog import discover_jobs
from postlytics.sources.locations import Location
from postlytics.sources.schemas import SchemaError
from postlytics.sources.stored import StoredTable
from postlytics.streaming.runner import TriggerConfig


def build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="postlytics", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument("input_dir", help="folder with the input tables")
        command.add_argument(
            "--output", metavar="DIR", help="folder in which to store tables"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        if "pace" in inspect.signature(job).parameters:
            command.add_argument(
                "--files-per-batch",
                type=int,
                default=TriggerConfig.files_per_batch,
                metavar="N",
            )
            command.add_argument(
                "--poll-every",
                metavar="INTERVAL",
                help="keep running, as in '1 minute'",
            )
            command.add_argument(
                "--state-partitions",
                type=int,
                metavar="N",
                help="fixed at the first start",
            )
        for parameter in _get_job_parameters(job):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=next(iter(get_args(parameter.annotation)), parameter.annotation),
                nargs="+" if get_origin(parameter.annotation) is Sequence else None,
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        param
        for param in parameters
        if param.name not in ("spark", "input_dir", "output_dir", "pace")
    ]


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run one job. With ``--output``, save the result under the job's name unless it writes its own tables."""
    offered = offered or discover_jobs()
    parser = build_parser(offered)
    arguments = parser.parse_args(argv)
    job = offered[arguments.job]
    job_parameters = inspect.signature(job).parameters
    options = {
        param.name: getattr(arguments, param.name) for param in _get_job_parameters(job)
    }
    if "output_dir" in job_parameters:
        options["output_dir"] = arguments.output
    if "pace" in job_parameters:
        options["pace"] = TriggerConfig(
            arguments.files_per_batch, arguments.poll_every, arguments.state_partitions
        )

    builder = SparkSession.builder.appName(f"postlytics {arguments.job}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    try:
        result = job(spark, arguments.input_dir, **options)
    except SchemaError as error:
        parser.exit(1, f"{error}\n")
    if arguments.output and "output_dir" not in job_parameters:
        result = StoredTable(Location(spark, arguments.output) / arguments.job).replace(
            result
        )
    result.show(arguments.show, truncate=80)


if __name__ == "__main__":
    logging.basicConfig(format="%(message)s")
    logging.getLogger("postlytics").setLevel(logging.INFO)
    main()
