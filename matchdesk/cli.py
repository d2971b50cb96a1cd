"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from matchdesk.plans import (
    diagnostics,
    learning,
    loading,
    maintenance,
    rankings,
    reports,
    scores,
    statistics,
    streams,
)
from matchdesk.session import build_session

Job = Callable[..., DataFrame]


def iter_jobs() -> Iterator[Job]:
    """Yield every public function defined in the job modules."""
    for module in (
        loading,
        statistics,
        scores,
        rankings,
        maintenance,
        streams,
        diagnostics,
        reports,
        learning,
    ):
        for name, member in vars(module).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.__name__
                and not name.startswith("_")
            ):
                yield member


def build_arg_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="matchdesk", description="Match customers with sales agents on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in iter_jobs():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master; by default the one that spark-submit chose"
        )
        subparser.add_argument(
            "--output",
            help="write the result as Parquet to this new folder, and print nothing",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="how many result rows to print (default: 20)",
        )
        for name, default in _get_job_parameters(job).items():
            if is_dataclass(default):
                for field, value in asdict(default).items():
                    _add_option(subparser, f"{name}_{field}", value)
            else:
                _add_option(subparser, name, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_arg_parser().parse_args(argv)
    job_kwargs = {
        name: (
            replace(
                default,
                **{
                    field: getattr(args, f"{name}_{field}") for field in asdict(default)
                },
            )
            if is_dataclass(default)
            else getattr(args, name)
        )
        for name, default in _get_job_parameters(args.job).items()
    }
    result_df = args.job(build_session(args.master), args.data_dir, **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show)


def _get_job_parameters(job: Job) -> dict[str, Any]:
    """Map a job's parameters to their defaults, skipping the session and the data directory."""
    return {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add an option, inferring its type from the default value."""
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, date):
        kwargs = {"type": type(default).fromisoformat}
    else:
        kwargs = {"type": str if default is None else type(default)}
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )
