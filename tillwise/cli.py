"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType
from typing import get_args, get_origin

from tillwise.jobs import Job, discover_jobs
from tillwise.session import start_session

_REQUIRED = inspect.Parameter.empty


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one of ``jobs`` (default: the shop jobs) and save its result or print the first rows."""
    options = vars(_build_parser(jobs or discover_jobs()).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)

    job = options["job"]
    job_kwargs = {
        param.name: _resolve_argument(param, options)
        for param in _get_job_parameters(job)
    }
    result_df = job(start_session(), **job_kwargs)
    if options["save"]:
        result_df.write.parquet(options["save"])
    else:
        result_df.show(truncate=60)


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwise", description="Sales and retention analytics."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for param in _get_job_parameters(job):
            _add_parameter(subparser, param)
        subparser.add_argument(
            "--save", metavar="NEW_FOLDER", help="write the result as Parquet"
        )
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]


def _add_parameter(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    name, annotation = param.name, param.annotation
    if name == "data_dir":
        parser.add_argument(name, help="the folder of the input tables")
    elif name == "output_dir":
        # The library defaults to a temporary directory, which is unsuitable for scheduled runs.
        _add_option(parser, name, annotation, _REQUIRED)
    elif annotation is bool:
        parser.add_argument(f"--{name.replace('_', '-')}", action="store_true")
    elif dataclasses.is_dataclass(annotation):
        for field in dataclasses.fields(annotation):
            _add_option(
                parser, field.name, field.type, getattr(param.default, field.name)
            )
    else:
        _add_option(parser, name, annotation, param.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    value_type = next(
        (arg for arg in get_args(annotation) if arg is not NoneType), annotation
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=date.fromisoformat if value_type is date else value_type,
        nargs="+" if get_origin(annotation) is Sequence else None,
        required=default is _REQUIRED,
        default=default,
        help=None if default in (_REQUIRED, None) else "default: %(default)s",
    )


def _resolve_argument(param: inspect.Parameter, options: dict) -> object:
    annotation = param.annotation
    if dataclasses.is_dataclass(annotation):
        return annotation(
            **{
                field.name: options[field.name]
                for field in dataclasses.fields(annotation)
            }
        )
    return options[param.name]
