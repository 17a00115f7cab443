"""Command-line interface: one command per job, plus ``diff``, ``push``, ``pull`` and ``compact`` for any table."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from trailtally.functions.clock import instant
from trailtally.operators.keyed import snapshot_diff
from trailtally.plans.catalog import Job, discover_jobs
from trailtally.plans.streams import TriggerConfig
from trailtally.session import build_session
from trailtally.sources import sync
from trailtally.sources.readers import read_table
from trailtally.sources.store import open_table

FILE_FORMATS = ("parquet", "orc", "json", "csv")


class _ErrorReporter(logging.StreamHandler):
    """Log handler that prints and counts the errors jobs log when they continue after a failed report."""

    errors = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.errors += record.levelno >= logging.ERROR
        super().emit(record)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, then show its first rows or export the full result. Return 1 if any error was logged."""
    args = _build_parser().parse_args(argv)
    logger = logging.getLogger(__package__)
    reporter = _ErrorReporter()
    logger.addHandler(reporter)
    try:
        result = args.run(spark or build_session(args.master), args)
    finally:
        logger.removeHandler(reporter)
    if args.export is None:
        result.show(args.show, truncate=False)
    else:
        result.write.save(args.export, args.format, header=True)
    return 1 if reporter.errors else 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master, such as local[8]; leave out under spark-submit"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    common.add_argument(
        "--export",
        metavar="PATH",
        help="write the whole result to this new folder instead",
    )
    common.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="file format of the export",
    )

    parser = argparse.ArgumentParser(
        prog="trailtally", description="Customer event analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Job, doc_source: Job
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(doc_source)
        command = commands.add_parser(
            name, parents=[common], help=doc.partition("\n")[0], description=doc
        )
        command.set_defaults(run=handler)
        return command

    for name, job in discover_jobs().items():
        command = add_command(name, partial(_run_job, job), job)
        command.add_argument(
            "data_dir", help="folder that holds <table>.parquet for each input table"
        )
        for option in _get_job_options(job):
            _add_option(command, option)

    for name, handler in {"diff": _diff, "push": _push, "pull": _pull}.items():
        command = add_command(name, handler, handler)
        command.add_argument("source", help="path or catalog name of the working copy")
        command.add_argument(
            "target", help="path or catalog name of the stored snapshot"
        )
        command.add_argument("--key", nargs="+", required=True, metavar="COLUMN")
        if handler is not _diff:
            command.add_argument(
                "--into",
                required=True,
                metavar="PATH",
                help="stored table that gets the result",
            )
            command.add_argument(
                "--order-by",
                nargs="+",
                metavar="COLUMN",
                help="the greatest row of a key counts",
            )

    add_command("compact", _compact, _compact).add_argument(
        "path", help="folder of a table that a job stored"
    )
    return parser


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    option_type = (get_args(option.annotation) or (option.annotation,))[0]
    if option_type is TriggerConfig:
        command.add_argument(
            "--files-per-batch", type=int, help="default: all that have arrived"
        )
        command.add_argument(
            "--every", metavar="INTERVAL", help="keep running, such as every '1 minute'"
        )
    elif option.name == "as_of":
        command.add_argument(
            flag, type=instant, help="reporting clock in ISO 8601 (default: now)"
        )
    elif option_type is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=option.default
        )
    else:
        converter = {datetime: instant, date: date.fromisoformat}.get(
            option_type, option_type
        )
        command.add_argument(
            flag, type=converter, default=option.default, help="default: %(default)s"
        )


def _run_job(job: Job, spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_kwargs = {
        option.name: (
            TriggerConfig(args.files_per_batch, args.every)
            if option.annotation is TriggerConfig
            else getattr(args, option.name)
        )
        for option in _get_job_options(job)
    }
    return job(spark, args.data_dir, **job_kwargs)


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare the keys of two tables: in both, only in the source, or only in the target."""
    return snapshot_diff(
        read_table(spark, args.source), read_table(spark, args.target), args.key
    )


def _push(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the source rows into the target rows by key, and record the action."""
    return sync.push(
        read_table(spark, args.source),
        read_table(spark, args.target),
        args.key,
        args.into,
        args.order_by,
    )


def _pull(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the target rows into the source rows by key."""
    return sync.pull(
        read_table(spark, args.target),
        read_table(spark, args.source),
        args.key,
        args.into,
        args.order_by,
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact a stored table's incremental writes into one, and list the superseded folders."""
    table = open_table(spark, args.path)
    table.compact()
    return spark.createDataFrame(
        [(folder,) for folder in table.superseded_folders()], "superseded_folder string"
    )
