"""CLI subcommands for jobs, with options and help derived from their signatures and docstrings."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from wardlens.catalog import Job, summary
from wardlens.runtime import build_session


class Option(NamedTuple):
    """A CLI flag added to every job that accepts the corresponding parameter."""

    flag: str
    parse: Callable[[str], object]
    help: str


OUTPUT_OPTION = Option(
    "--output", str, "folder for the job's tables; name it again to resume"
)


def build_job_parser(
    program: str, jobs: Mapping[str, Job], options: Mapping[str, Option]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job of the library."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        command = subparsers.add_parser(
            name, help=summary(job), description=inspect.getdoc(job)
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--data", dest="data_dir", required=True, help="folder of the tables"
        )
        command.add_argument(
            "--result", help="new folder for the result, instead of showing it"
        )
        for parameter, (flag, parse, help_text) in options.items():
            if parameter in inspect.signature(job).parameters:
                command.add_argument(
                    flag,
                    dest=parameter,
                    type=parse,
                    default=argparse.SUPPRESS,
                    help=help_text,
                )
    return parser


def run_job(args: argparse.Namespace) -> None:
    """Run the job selected through :func:`build_job_parser`, then write or show its result."""
    kwargs = dict(vars(args))
    job, data_dir, result_dir = map(kwargs.pop, ("job", "data_dir", "result"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wardlens").setLevel(logging.INFO)
    result_df = job(build_session(), data_dir, **kwargs)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show()
