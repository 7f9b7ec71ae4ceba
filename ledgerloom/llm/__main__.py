"""Run a corpus processing job on a directory of input tables."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from ledgerloom.llm import jobs
from ledgerloom.session import start_session

JOBS = (
    jobs.quality_report,
    jobs.language_report,
    jobs.toxicity_scores,
    jobs.license_report,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.source_mix,
    jobs.packed_pieces,
    jobs.chat_threads,
    jobs.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables",
            default=".",
            help="folder of input tables (default: the working folder)",
        )
        subparser.add_argument(
            "--out",
            help="a new folder for the result, as Parquet; without it, a few rows are shown",
        )
    args = parser.parse_args(argv)
    result_df = args.job(start_session(), args.tables)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
