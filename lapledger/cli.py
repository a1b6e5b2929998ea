"""Command-line interface to list jobs, run a job, print its SQL, or import CSV files."""

from __future__ import annotations

import argparse
import dataclasses
import json
import logging
import sys
from collections.abc import Sequence

from lapledger.catalog import all_jobs, get_job_options, get_job_summary
from lapledger.crosscheck import build_sql_statement, statement_files
from lapledger.operators.checks import DataQualityError
from lapledger.runtime import build_session
from lapledger.sources.csv_import import append_csv
from lapledger.sources.tables import SOURCE_SCHEMAS, SourceFolder


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 if a data quality check fails."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lapledger").setLevel(logging.INFO)
    try:
        arguments.command(arguments, parser)
    except DataQualityError as error:
        print(f"lapledger: {error}", file=sys.stderr)
        return 1
    return 0


def _list_jobs(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    width = max(map(len, all_jobs()))
    for name, job in all_jobs().items():
        print(f"{name:{width}}  {get_job_summary(job)}")


def _run(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    job = all_jobs().get(arguments.job)
    if job is None:
        parser.error(f"there is no job {arguments.job}; see 'lapledger list'")
    options = dict(arguments.option) | (
        {"output_dir": arguments.output} if arguments.output else {}
    )
    defaults = get_job_options(job)
    if unknown := [name for name in options if name not in defaults]:
        parser.error(
            f"{arguments.job} takes no {', '.join(unknown)}; it takes {', '.join(defaults) or 'nothing'}"
        )
    for name, value in options.items():
        if dataclasses.is_dataclass(defaults[name]):
            options[name] = dataclasses.replace(defaults[name], **value)
    result = job(build_session(arguments.master), arguments.source, **options)
    if arguments.result:
        result.write.parquet(arguments.result)
    else:
        result.show(arguments.show, truncate=False)


def _print_sql(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    if arguments.job not in statement_files():
        parser.error(f"there is no SQL statement for {arguments.job}")
    print(build_sql_statement(arguments.job))


def _import_csv(arguments: argparse.Namespace, parser: argparse.ArgumentParser) -> None:
    tables = SourceFolder(build_session(arguments.master), arguments.source)
    append_csv(tables, arguments.table, arguments.files, dict(arguments.constant))


def _parse_assignment(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lapledger", description="Motor-racing results, from raw files to a model."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--source", required=True, help="the folder of the source tables"
    )
    spark_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser("run", parents=[spark_parser], help="run a job")
    run_parser.add_argument("job")
    run_parser.add_argument(
        "--output", help="the folder for the tables and reports that the job stores"
    )
    run_parser.add_argument(
        "--result",
        help="write the job's result to this new Parquet folder instead of showing it",
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of the result to show",
    )
    run_parser.add_argument(
        "--option",
        help="a keyword argument of the job, such as strict=true",
        **assignment_kwargs,
    )
    run_parser.set_defaults(command=_run)

    sql_parser = subparsers.add_parser(
        "sql", help="print a DuckDB statement that gives the result of a job"
    )
    sql_parser.add_argument("job")
    sql_parser.set_defaults(command=_print_sql)

    import_parser = subparsers.add_parser(
        "import", parents=[spark_parser], help="append CSV files to a source table"
    )
    import_parser.add_argument("table", choices=list(SOURCE_SCHEMAS), metavar="TABLE")
    import_parser.add_argument("files", help="a CSV file, a folder or a pattern")
    import_parser.add_argument(
        "--constant",
        help="a column that the files lack, such as series_id=1",
        **assignment_kwargs,
    )
    import_parser.set_defaults(command=_import_csv)
    return parser
