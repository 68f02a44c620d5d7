"""Command-line interface with one subcommand per job and one flag per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields

from boardwatch.catalog import JOBS, Job
from boardwatch.options import RunOptions
from boardwatch.session import build_session
from boardwatch.sinks.tables import publish

_RUN_FLAGS = {option.name: option.metadata for option in fields(RunOptions)}

# Help text for job-specific parameters that have no default to display.
_PARAMETER_HELP = {
    "training_csv": "CSV file or folder to train on in place of the table training_games",
    "model": "a `model` folder of another job, to score with in place of a newly trained one",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="boardwatch", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", default=".", help="folder with the tables as NAME.parquet"
        )
        subparser.add_argument(
            "--output", help="store the result here instead of showing its start"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_job_flags(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("boardwatch").setLevel(logging.INFO)

    job = JOBS[args["job"]]
    args["options"] = RunOptions(**{name: args.get(name) for name in _RUN_FLAGS})
    job_kwargs = {
        parameter.name: args[parameter.name] for parameter in _get_job_parameters(job)
    }
    spark_conf = dict(pair.split("=", 1) for pair in args["conf"])
    result_df = job(
        build_session(args["master"], spark_conf), args["data"], **job_kwargs
    )
    if args["output"]:
        publish(result_df, args["output"])
    else:
        result_df.orderBy(*result_df.columns).show(truncate=60)


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    """Return the job's parameters, excluding the leading session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _add_job_flags(subparser: argparse.ArgumentParser, job: Job) -> None:
    def add_flag(name: str, **kwargs) -> None:
        subparser.add_argument(f"--{name.replace('_', '-')}", **kwargs)

    is_streaming = job.__module__.startswith("boardwatch.streaming.")
    for parameter in _get_job_parameters(job):
        default = parameter.default
        if parameter.name == "options":
            for name in _RUN_FLAGS if is_streaming else ["target"]:
                add_flag(name, **_RUN_FLAGS[name])
        elif default is None:
            add_flag(parameter.name, help=_PARAMETER_HELP[parameter.name])
        elif isinstance(default, tuple):
            add_flag(
                parameter.name,
                nargs="+",
                default=default,
                help=f"default: {' '.join(default)}",
            )
        else:
            add_flag(
                parameter.name,
                type=type(default),
                default=default,
                help=f"default: {default}",
            )
