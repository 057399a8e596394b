"""Command-line interface: ``python -m volute <job> <data_dir> [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from volute.jobs import discover_jobs
from volute.session import build_session

MAX_DISPLAY_ROWS = 20


class Program(NamedTuple):
    """A CLI program and the jobs it exposes."""

    name: str
    description: str
    jobs: Mapping[str, Callable]


TELEMETRY = Program(
    "volute", "Failure detection on labelled pump telemetry.", discover_jobs()
)


def _get_job_defaults(job: Callable) -> dict[str, object]:
    """Return the defaults of a job's optional parameters. A named tuple default gets one CLI option per field."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }


def build_parser(program: Program = TELEMETRY) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog=program.name, description=program.description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job in program.jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job_name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--result",
            help="a new Parquet folder for the returned rows; otherwise some are shown",
        )
        for name, default in _get_job_defaults(job).items():
            for option, value in (
                default._asdict() if isinstance(default, tuple) else {name: default}
            ).items():
                flag = f"--{option.replace('_', '-')}"
                arg_type = str if value is None else type(value)
                subparser.add_argument(
                    flag, type=arg_type, default=value, help=f"default: {value}"
                )
    return parser


def build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict[str, object]:
    """Build the job's keyword arguments from the parsed CLI arguments."""
    return {
        name: (
            default._make(getattr(args, field) for field in default._fields)
            if isinstance(default, tuple)
            else getattr(args, name)
        )
        for name, default in _get_job_defaults(job).items()
    }


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    program: Program = TELEMETRY,
) -> None:
    """Run the job selected on the command line."""
    args = build_parser(program).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("volute").setLevel(logging.INFO)
    job = program.jobs[args.job]
    result_df = job(
        spark or build_session(), args.data_dir, **build_job_kwargs(job, args)
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
