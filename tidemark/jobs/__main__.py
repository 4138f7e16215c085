"""`python -m tidemark.jobs`: list the jobs, or run one and print or save its result."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidemark.jobs import all_jobs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark.jobs")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in all_jobs().items():
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("data_dir", help="the folder that holds the tables")
        command.add_argument(
            "--output", help="a new folder for the result; else its top is shown"
        )
        command.set_defaults(job=job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    result_df = args.job(
        SparkSession.builder.appName("tidemark").getOrCreate(), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
