"""Command-line interface: ``python -m lapledger JOB --input FOLDER``."""

import argparse
import inspect
import logging
import typing
from collections.abc import Iterable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lapledger.jobs import JOBS, Job
from lapledger.plans.views import create_views
from lapledger.session import build_session
from lapledger.sources.files import Location
from lapledger.sources.jdbc import Database
from lapledger.streaming.feeds import Pacing


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    values: Sequence[tuple[str, str]],
    warehouse: str | None,
) -> DataFrame:
    """Run a SQL statement against the input tables, reports and warehouse tables."""
    create_views(spark, data_dir, warehouse)
    return spark.sql(statement, args=dict(values))


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Expose a job parameter as a CLI option if its type is supported."""
    name = parameter.name
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    default = parameter.default
    if default is None:
        arg_type = typing.get_args(arg_type)[0]
    if name == "output_dir":
        subparser.add_argument(
            "--output", dest=name, required=True, help="folder for stored tables"
        )
    elif default is parameter.empty:
        subparser.add_argument(flag, type=arg_type, required=True)
    elif arg_type in (int, float, str):
        subparser.add_argument(
            flag, type=arg_type, default=default, help="default: %(default)s"
        )
    elif arg_type is datetime:
        now = datetime.now(timezone.utc)
        subparser.add_argument(
            flag, type=_instant, default=now, help="ISO time; default: now"
        )
    elif arg_type is Database:
        subparser.add_argument(
            "--jdbc-url", dest=name, type=Database, help="default: embedded"
        )
    elif arg_type is Pacing:
        subparser.add_argument(
            "--every",
            dest=name,
            type=lambda interval: Pacing(interval=interval),
            default=default,
            metavar="INTERVAL",
            help="keep watching the feed, such as every '10 seconds'; default: stop when caught up",
        )


def _add_command(subparsers: argparse.Action, job: Job) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--input", dest="data_dir", required=True, help="folder of input tables"
    )
    subparser.add_argument(
        "--result", help="new folder for the result; default: show its first rows"
    )
    return subparser


def add_jobs(parser: argparse.ArgumentParser, jobs: Iterable[Job]) -> argparse.Action:
    """Add one subcommand per job, exposing the job's parameters as options."""
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        subparser = _add_command(subparsers, job)
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return subparsers


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job, plus ``sql``."""
    parser = argparse.ArgumentParser(
        "lapledger", description="Motorsport event data on Spark."
    )
    sql_parser = _add_command(add_jobs(parser, JOBS.values()), sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--warehouse", help="output folder to report on; gives stored_<name>"
    )
    sql_parser.add_argument(
        "--bind",
        dest="values",
        action="append",
        type=_assignment,
        default=[],
        metavar="NAME=VALUE",
        help="value for the marker :NAME",
    )
    return parser


def _run_job(spark: SparkSession, job: Job, result: str | None, **options) -> None:
    if result and Location(spark, result).exists():
        raise ValueError(f"{result} exists already. Name a new folder for the result.")
    result_df = job(spark, **options)
    if result:
        result_df.write.parquet(result)
    else:
        result_df.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the arguments, run the selected job, and write or display its result."""
    parser = parser or build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig()
    logging.getLogger("lapledger").setLevel(logging.INFO)
    try:
        _run_job(SparkSession.getActiveSession() or build_session(), **options)
    except (AnalysisException, ValueError) as exc:
        parser.exit(1, f"{parser.prog}: error: {exc}\n")
    except KeyboardInterrupt:
        parser.exit(130, "Stopped. Run the same command again to resume.\n")
