"""Command-line interface: ``python -m graphweft JOB --data-dir DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from fractions import Fraction
from typing import get_args, get_origin

from graphweft.errors import GraphDataError
from graphweft.jobs.catalog import Job, discover_jobs
from graphweft.session import build_session

log = logging.getLogger("graphweft")

_OPTION_TYPES = (int, float, Fraction, str)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(
        prog="graphweft", description="Graph analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_job_options(subparser, job)
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result as a Parquet table"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one of ``jobs`` (default: the graph jobs). Return exit code 1 on ``GraphDataError``."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    save_dir = options.pop("save")
    show_rows = options.pop("show")
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(job_name)
    try:
        result = jobs[job_name](spark, **options)
    except GraphDataError as error:
        log.error("%s", error)
        return 1
    if save_dir:
        result.write.parquet(save_dir)
        result = spark.read.parquet(save_dir)
    if show_rows:
        result.show(show_rows)
    return 0


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        type_hint = parameter.annotation
        kwargs = {"required": True}
        if parameter.default is not parameter.empty:
            kwargs = {
                "default": parameter.default,
                "help": f"default: {parameter.default}",
            }
        if type_hint is bool:
            kwargs["action"] = argparse.BooleanOptionalAction
        elif get_origin(type_hint) is Sequence:
            kwargs["nargs"] = "+"
        else:
            accepted_types = get_args(type_hint) or (type_hint,)
            kwargs["type"] = next(
                type_ for type_ in _OPTION_TYPES if type_ in accepted_types
            )
        subparser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)
