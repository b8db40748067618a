"""Command-line interface: ``python -m accrete JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import typing
from collections.abc import Mapping, Sequence
from datetime import date

from accrete import views
from accrete.jobs import Job, all_jobs
from accrete.plans.activity_lookups import look_up_user
from accrete.plans.activity_upkeep import rewind
from accrete.plans.box_scores import merge_facts
from accrete.plans.traffic import compact_events
from accrete.session import build_session, local_session

# Maintenance and query commands for an existing warehouse, exposed alongside the registered jobs.
_COMMANDS = (compact_events, look_up_user, merge_facts, rewind, views.sql)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(all_jobs() | {command.__name__: command for command in _COMMANDS}, argv)


def run_command(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job from ``jobs``."""
    options = vars(_build_parser(jobs).parse_args(argv))
    job, output_path, cores = (options.pop(name) for name in ("job", "output", "local"))
    result_df = job(local_session(cores) if cores else build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "accrete", description="Run a job on a folder of raw inputs."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--output", help="a new folder for the result; without it, a preview"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an argument per job parameter after the session. Numbers and lists are parsed as JSON."""
    hints = typing.get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.items()
    for name, parameter in parameters:
        flag = f"--{name.replace('_', '-')}"
        types = {hints[name], *typing.get_args(hints[name])}
        if parameter.default is parameter.empty:
            parser.add_argument(name)
        elif bool in types:
            parser.add_argument(flag, action="store_true")
        else:
            parse = (
                date.fromisoformat
                if date in types
                else str if str in types else json.loads
            )
            parser.add_argument(
                flag, type=parse, default=parameter.default, help="default: %(default)s"
            )
