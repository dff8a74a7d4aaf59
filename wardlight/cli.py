"""Command-line interface that exposes jobs as subcommands and keyword arguments as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from wardlight.plans import (
    clusters,
    graphs,
    intake,
    mortality,
    phenotypes,
    profiles,
    risk,
    seizures,
    streams,
    visits,
)
from wardlight.session import build_session
from wardlight.sources.artifacts import save_artifact
from wardlight.support.scratch import tidy_scratch

JOB_MODULES = (
    intake,
    profiles,
    mortality,
    risk,
    phenotypes,
    clusters,
    graphs,
    visits,
    seizures,
    streams,
)

_OPTION_TYPES = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    Sequence[float]: {"type": float, "nargs": "+"},
    Sequence[str]: {"nargs": "+"},
}


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions in `JOB_MODULES` taking `(spark, source, ...)`, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "source"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="wardlight", description="Run a health-record job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("source", help="the folder that holds the input tables")
        subparser.add_argument(
            "output", help="the folder for `result` and all else the job writes"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY and param.annotation in _OPTION_TYPES:
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=required,
                    default=argparse.SUPPRESS,
                    help=None if required else f"default: {param.default}",
                    **_OPTION_TYPES[param.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and save its result as a Parquet table."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    output = options.pop("output")
    if "output" in inspect.signature(job).parameters:
        options["output"] = output
    spark = build_session()
    with tidy_scratch(spark):
        save_artifact(job(spark, **options), f"{output}/result")
