"""Command-line interface: `channelmill <job> --data-dir DIR [options]`, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from channelmill.jobs import AREAS, TOOLS
from channelmill.model import RunRejectedError
from channelmill.session import build_session

Areas = Mapping[str, Sequence[Callable]]

COMMAND_AREAS = {**AREAS, "tools": TOOLS}

_OPTION_HELP = {
    "data_dir": "the folder of the input tables",
    "lake_dir": "the folder of the stored tables; a job without it keeps nothing",
    "workflow": "the id of the one run to work on",
    "input_dir": "the folder that holds the runs' landed files",
    "processed_dir": "a folder that also gets the processed tables, as plain Parquet",
    "report_dir": "a folder for the quality reports, in place of the lake's",
    "lateness": "give up on rows later than this, such as '7 days', which bounds the stream's state",
}


def get_commands(areas: Areas = COMMAND_AREAS) -> dict[str, Callable]:
    return {job.__name__: job for jobs in areas.values() for job in jobs}


def _format_job_list(areas: Areas) -> str:
    lines = []
    for area, jobs in areas.items():
        lines += [
            "",
            f"{area}:",
            *(
                f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
        ]
    return "\n".join(lines)


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job, eval_str=True).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            **(
                {"action": argparse.BooleanOptionalAction}
                if value_type is bool
                else {"type": value_type}
            ),
            required=required,
            default=None if required else parameter.default,
            help=_OPTION_HELP.get(
                parameter.name, None if required else "default: %(default)s"
            ),
        )
    parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, its first rows are shown",
    )


def build_parser(areas: Areas = COMMAND_AREAS) -> argparse.ArgumentParser:
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "channelmill", epilog=_format_job_list(areas), formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        dest="job", metavar="job", required=True, help="one of the jobs below"
    )
    for name, job in get_commands(areas).items():
        _add_options(
            subparsers.add_parser(
                name, description=inspect.getdoc(job), formatter_class=formatter
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, areas: Areas = COMMAND_AREAS) -> int:
    """Run a job and return its exit code, which is 1 if a single run was requested and it was rejected."""
    options = vars(build_parser(areas).parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("channelmill").setLevel(logging.INFO)
    try:
        result_df = get_commands(areas)[job_name](build_session(job_name), **options)
    except RunRejectedError as error:
        print(error, file=sys.stderr)
        return 1
    if output_dir is None:
        result_df.show(truncate=40)
    else:
        result_df.write.parquet(output_dir)
    return 0
