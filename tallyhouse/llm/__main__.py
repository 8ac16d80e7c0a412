"""Run one corpus job from the command line."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.document_quality,
    jobs.near_duplicate_classes,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.stored_tokens,
    jobs.archived_pages,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="the folder that holds documents.parquet and its companions",
        )
        subparser.add_argument("output", help="a new folder for the result as Parquet")
        if job in (jobs.stored_tokens, jobs.archived_pages):
            subparser.add_argument(
                "--folder", help="a new folder in which to keep the files"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    job(build_session(), **options).write.parquet(output)


if __name__ == "__main__":
    main()
