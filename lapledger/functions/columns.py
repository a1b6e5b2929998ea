"""Helpers for column references and null checks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name with backticks so it resolves even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    return reduce(and_, map(F.isnotnull, columns))


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return ~all_not_null(*columns)


def prevent_filter_pushdown(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the expression, but cannot push it below a generator.
    """
    return F.explode_outer(F.array(expr))
