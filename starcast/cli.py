"""Command-line interface: `python -m starcast <job> [options]`.

Each entry point is exposed as a job, with its parameters as options and its docstring as help text.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from starcast.incremental import queries as incremental
from starcast.learning import queries as learning
from starcast.olap import queries as olap
from starcast.plans import queries as loads
from starcast.quality import queries as quality
from starcast.session import build_session
from starcast.social import queries as social
from starcast.sources import landing
from starcast.streaming import queries as streaming

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = discover_jobs(
    landing, loads, quality, olap, incremental, streaming, social, learning
)


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, then write its result to `--output` or show its first rows."""
    options = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)

    spark = SparkSession.getActiveSession() or build_session(options.master)
    job = jobs[options.job]
    result = job(
        spark,
        **{
            param.name: getattr(options, param.name)
            for param in _get_job_parameters(job)
        },
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=40)


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, help="rows to show without --output"
    )

    parser = argparse.ArgumentParser(
        prog="starcast", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.splitlines()[0],
            description=description,
        )
        for param in _get_job_parameters(job):
            _add_option(job_parser, param)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.name != "spark"
    ]


def _add_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    # The value type is the first type argument in `str | None`, `Sequence[str]` and `tuple[int, int]`.
    types = get_args(param.annotation) or (param.annotation,)
    is_required = param.default is param.empty
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        type=date.fromisoformat if types[0] is date else types[0],
        nargs={Sequence: "+", tuple: len(types)}.get(get_origin(param.annotation)),
        required=is_required,
        default=None if is_required else param.default,
        help=None if is_required else "default: %(default)s",
    )
