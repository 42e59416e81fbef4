"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Mapping, Sequence
from functools import partial
from types import UnionType
from typing import Any, get_args, get_origin

from cohortlens.catalog import JOBS, Job
from cohortlens.runtime import build_session
from cohortlens.sources.tables import SINGLE_LINE_CSV

DESCRIPTION = "Early-warning analytics for student cohorts."


def _from_json(kind: Any, value: Any) -> Any:
    if get_origin(kind) is UnionType and value is not None:
        return _from_json(get_args(kind)[0], value)
    if dataclasses.is_dataclass(kind):
        return kind(**value)
    if get_origin(kind) is Sequence:
        return [_from_json(get_args(kind)[0], item) for item in value]
    return value


def _parse_option(kind: Any, text: str) -> Any:
    """Return string options unchanged and parse all others as JSON, deserializing objects into config dataclasses."""
    if kind in (str, str | None):
        return text
    try:
        return _from_json(kind, json.loads(text))
    except (TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument("data_dir", help="the folder of input tables")
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to this new folder",
    )
    subparser.add_argument(
        "--single-line-csv",
        action="store_true",
        help="no input CSV has a line break inside a cell",
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        default = json.dumps(parameter.default, default=dataclasses.asdict)
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=partial(_parse_option, parameter.annotation),
            default=argparse.SUPPRESS,
            help=None if parameter.default is None else f"default: {default}",
        )


def build_parser(
    jobs: Mapping[str, Job] = JOBS, description: str = DESCRIPTION
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortlens", description=description)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            ),
            job,
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] = JOBS,
    description: str = DESCRIPTION,
) -> None:
    options = vars(build_parser(jobs, description).parse_args(argv))
    job_name, show_rows, save_path = (
        options.pop(option) for option in ("job", "show", "save")
    )
    spark = build_session(
        f"cohortlens {job_name}",
        {SINGLE_LINE_CSV: "true"} if options.pop("single_line_csv") else {},
    )
    result_df = jobs[job_name](spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.schema(result_df.schema).parquet(save_path)
    if show_rows:
        result_df.show(show_rows, truncate=40)
