"""Command-line interface to run a corpus job on its source table and write the result to Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lapledger.llm.jobs import JOBS
from lapledger.runtime import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m lapledger.llm",
        epilog="\n".join(f"{name}: {job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=list(jobs), metavar="JOB")
    parser.add_argument(
        "--source", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument(
        "--result", required=True, help="a new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    arguments = parser.parse_args(argv)
    jobs[arguments.job](
        build_session(arguments.master), arguments.source
    ).write.parquet(arguments.result)


if __name__ == "__main__":
    main()
