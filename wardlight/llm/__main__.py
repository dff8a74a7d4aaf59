"""Run a corpus job from the command line and save its result."""

import argparse
import inspect
from collections.abc import Sequence

from wardlight.llm import jobs
from wardlight.session import build_session
from wardlight.sources.artifacts import save_artifact
from wardlight.support.scratch import tidy_scratch

JOBS = (
    jobs.secret_findings,
    jobs.personal_data_findings,
    jobs.predicted_languages,
    jobs.exact_copies,
    jobs.near_copies,
    jobs.language_model_scores,
    jobs.similar_documents,
    jobs.temperature_mix,
    jobs.token_round_trip,
    jobs.archive_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and save its output as the Parquet table `result`."""
    parser = argparse.ArgumentParser(
        prog="wardlight.llm", description="Run a corpus job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("folder", help="the folder that holds the input tables")
        subparser.add_argument(
            "output", help="the folder for `result` and all else the job writes"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    has_output_param = "output" in inspect.signature(args.job).parameters
    options = {"output": f"{args.output}/archives"} if has_output_param else {}
    spark = build_session()
    with tidy_scratch(spark):
        save_artifact(args.job(spark, args.folder, **options), f"{args.output}/result")


if __name__ == "__main__":
    main()
