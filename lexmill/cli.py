"""Command-line interface. Each job in ``lexmill.plans`` is a subcommand with the same arguments."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

import lexmill
from lexmill.plans import (
    cases,
    corpus,
    entities,
    learning,
    payloads,
    search,
    stages,
    streams,
)
from lexmill.session import get_session
from lexmill.sources.filesystem import require_new_path
from lexmill.sources.sinks import write_table

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the plan modules, keyed by command name."""
    return {
        name.replace("_", "-"): job
        for module in (
            corpus,
            payloads,
            cases,
            entities,
            search,
            learning,
            streams,
            stages,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _argument_options(annotation: type) -> dict:
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if annotation is date:
        return {"type": date.fromisoformat}
    return {"type": get_args(annotation)[0] if get_args(annotation) else annotation}


def _add_arguments(command: argparse.ArgumentParser, job: Job) -> None:
    annotations = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        options = _argument_options(annotations[parameter.name])
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = "default: %(default)s" if parameter.default else None
            command.add_argument(
                flag, default=parameter.default, help=help_text, **options
            )


def build_parser(
    jobs: Mapping[str, Job] | None = None, package: ModuleType = lexmill
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. ``jobs`` defaults to ``discover_jobs()``."""
    summary = inspect.getdoc(package).split("\n\n")[0]
    parser = argparse.ArgumentParser(prog=package.__name__, description=summary)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        _add_arguments(command, job)
        command.add_argument(
            "--save", help="a new folder for the result; else some rows are shown"
        )
        command.set_defaults(job=job)
    return parser


def _run_job(job: Job, save: str | None, **job_kwargs: object) -> None:
    spark = get_session(f"lexmill {job.__name__}")
    if save is None:
        job(spark, **job_kwargs).show(truncate=60)
    else:
        require_new_path(spark, save)
        write_table(job(spark, **job_kwargs), save)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = parser or build_parser()
    try:
        _run_job(**vars(parser.parse_args(argv)))
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"lexmill: {error}\n")
