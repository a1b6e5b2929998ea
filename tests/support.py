"""Shared test helpers."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from itertools import starmap
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.crosscheck import build_sql_statement
from lapledger.sources.tables import SOURCE_SCHEMAS, create_inline_table

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    names = StructType.fromDDL(schema).names
    return create_inline_table(
        spark, (dict(zip(names, row, strict=True)) for row in rows), schema
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows as tuples, nulls first, rounding floats in the sort key so tiny differences do not affect order."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        )

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting a subset of columns."""
    return sort_rows((frame.select(*columns) if columns else frame).collect())


def connect_duckdb(source_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        path = Path(source_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_expected_rows(
    source_dir: Path, query_name: str, *columns: str
) -> list[tuple]:
    """Run the named reference query in DuckDB and return its rows as sorted tuples."""
    with connect_duckdb(source_dir) as connection:
        return sort_rows(
            connection.sql(
                f"SELECT {', '.join(columns) or '*'} FROM ({build_sql_statement(query_name)})"
            ).fetchall()
        )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two sorted lists of rows are equal within floating-point tolerance."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    mismatches = [
        pair
        for pair in zip(actual, expected)
        if not all(starmap(values_match, zip(*pair, strict=True)))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first, as (actual, expected): {mismatches[0]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_reference_sql(
    actual_df: DataFrame, source_dir: Path, query_name: str
) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the named reference query."""
    with connect_duckdb(source_dir) as connection:
        expected = connection.sql(build_sql_statement(query_name))
        types = [
            _SPARK_TYPES.get(str(data_type), str(data_type).lower())
            for data_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, types)), (
            actual_df.dtypes,
            list(zip(expected.columns, types)),
        )
        assert_same_rows(rows_of(actual_df), sort_rows(expected.fetchall()))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[str], Column | dict],
    inputs: Iterable[str | None],
) -> dict:
    """Map each input string to the column function's output. Multi-column outputs are returned as tuples."""
    result = function("text")
    output_col = F.struct(*result.values()) if isinstance(result, dict) else result
    return dict(
        table(spark, "text string", zip(inputs)).select("text", output_col).collect()
    )


def read_stored_rows(spark: SparkSession, path: str, *columns: str) -> list[tuple]:
    """Read a Parquet table and return its rows as sorted tuples."""
    return rows_of(spark.read.parquet(path), *columns)


def list_data_files(path: str) -> set[Path]:
    """Recursively list the part files in a directory. Their names change whenever Spark rewrites them."""
    return set(Path(path).rglob("part-*"))


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    with redirect_stdout(io.StringIO()) as buffer:
        frame.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]
