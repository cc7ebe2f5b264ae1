"""Command-line interface: ``python -m tillwork JOB SOURCE [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from typing import get_args

from tillwork.registry import Job, all_jobs
from tillwork.session import get_session


def day(text: str) -> date:
    """Parse a yyyy-mm-dd date or the keyword ``today``."""
    return date.today() if text == "today" else date.fromisoformat(text)


def number(text: str) -> Decimal:
    """Parse an exact decimal number."""
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    converter = {date: day, Decimal: number}.get(param_type, param_type)
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, type=converter)
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    else:
        parser.add_argument(
            flag, type=converter, default=parameter.default, help="default: %(default)s"
        )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, defaulting to the registered jobs."""
    parser = argparse.ArgumentParser(
        prog="tillwork", description="Run a data job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the returned rows to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=20,
            help="rows to print (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run a job, optionally save its result as Parquet, and print the first rows."""
    jobs = jobs or all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillwork").setLevel(logging.INFO)
    spark = get_session()
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.schema(result_df.schema).parquet(output_path)
    result_df.show(num_rows)
