"""Data quality checks that fail the job on a violation."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.operators.joins import count_keys_by_side

# Column names left behind by a saved index or by a join of two tables with a column in common.
LEFTOVER_COLUMN_PATTERN = r"Unnamed|_[xy]$"

_MAX_ERROR_EXAMPLES = 5


class DataQualityError(ValueError):
    """Raised when the data violates a constraint that the job depends on."""


def with_row_assertion(df: DataFrame, condition: Column, message: str) -> DataFrame:
    """Return the same rows with a lazy assertion that fails on the first row where ``condition`` is not true.

    This aborts a write before it commits and needs no extra scan. It is implemented as a filter, because an
    error raised from a column would never fire once Catalyst prunes that column.
    """
    return df.filter(F.assert_true(condition, message).isNull())


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Fail with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail if any key occurs more than once."""
    duplicate_keys = df.groupBy(*keys).count().filter(F.col("count") > 1)
    require_no_violations(duplicate_keys, f"Values of {', '.join(keys)} are repeated")


def require_same_count(before: DataFrame, after: DataFrame, message: str) -> None:
    """Fail unless both DataFrames have the same row count."""
    counts = count_keys_by_side([], before=before, after=after).first()
    if counts.before != counts.after:
        raise DataQualityError(
            f"{message}: {counts.before} rows before, {counts.after} after"
        )


def require_schema(
    table_name: str, actual: StructType, expected: StructType, exact: bool = True
) -> None:
    """Fail unless all expected columns are present with the expected types.

    With ``exact``, also fail on extra columns or a different column order.
    """
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if exact and not errors and actual.names != expected.names:
        errors.append(f"the columns should be {expected.names} but are {actual.names}")
    if errors:
        raise DataQualityError(
            f"Table {table_name} does not match its schema: {'; '.join(errors)}"
        )


def require_no_leftover_columns(
    table_name: str, df: DataFrame, forbidden: Collection[str] = ()
) -> None:
    """Fail if ``df`` has a leftover index or join column, or one of the ``forbidden`` columns."""
    unexpected_columns = [
        column
        for column in df.columns
        if column in forbidden or re.search(LEFTOVER_COLUMN_PATTERN, column)
    ]
    if unexpected_columns:
        raise DataQualityError(
            f"Table {table_name} must not have the columns {unexpected_columns}"
        )
