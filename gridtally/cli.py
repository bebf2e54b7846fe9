"""Command-line interface: ``python -m gridtally JOB INPUT_DIR [--output-dir DIR] [options]``.

Each job's options are derived from its keyword arguments, and its help text from its docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from gridtally.catalog import JOBS
from gridtally.errors import CheckFailedError, NoTrainingDataError, InvalidModelError
from gridtally.session import build_session

log = logging.getLogger("gridtally")

Jobs = Mapping[str, Callable[..., DataFrame]]

# Option parsers by type annotation. Parameters of unsupported types are only available from Python.
_OPTION_TYPES = {"str": str, "int": int, "float": float, "date": date.fromisoformat}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("gridtally", description="Run one job on Spark")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("input_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the result to this new folder"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            type_name = param.annotation.removesuffix(" | None")
            default_kwargs = {"default": param.default, "help": "default: %(default)s"}
            if param.default is param.empty:
                subparser.add_argument(param.name)
            elif type_name == "bool":
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, **default_kwargs
                )
            elif type_name in _OPTION_TYPES:
                subparser.add_argument(
                    flag, type=_OPTION_TYPES[type_name], **default_kwargs
                )
            elif (
                item_type := type_name.removeprefix("Sequence[").removesuffix("]")
            ) in _OPTION_TYPES:
                subparser.add_argument(
                    flag, type=_OPTION_TYPES[item_type], nargs="+", **default_kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> int:
    """Run one job, print the first rows of its result and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    num_rows = options.pop("show")
    save_dir = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = jobs[job_name](spark, options.pop("input_dir"), **options)
    except (
        CheckFailedError,
        NoTrainingDataError,
        InvalidModelError,
        FileNotFoundError,
    ) as error:
        log.error("%s stopped: %s", job_name, error)
        return 1
    if save_dir:
        result_df.write.parquet(save_dir)
        result_df = spark.read.parquet(save_dir)
    result_df.show(num_rows, truncate=40)
    has_stages = {"stage", "status"} <= set(result_df.columns)
    return int(has_stages and not result_df.filter("status = 'failed'").isEmpty())
