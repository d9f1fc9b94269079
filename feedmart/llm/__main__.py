"""The command line of the corpus jobs: ``python -m feedmart.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from feedmart.llm import queries
from feedmart.session import build_session

JOBS = (
    queries.page_texts,
    queries.document_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.duplicate_classes,
    queries.benchmark_overlap,
    queries.license_scan,
    queries.secret_scan,
    queries.pseudonymized_texts,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a data directory and write the full result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="feedmart.llm", description="Prepare training text."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument("data_dir", help="a folder of <table>.parquet")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
