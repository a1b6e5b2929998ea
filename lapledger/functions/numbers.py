"""Numeric string parsing and race position helpers.

Strings are validated against a regex before casting. A plain cast would accept values such as ``1d``
or ``NaN``, and incurs exception overhead for every value it rejects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions.columns import as_column
from lapledger.functions.text import spelled
from lapledger.rules import UNPLACED_POSITION


def is_digits(text: Column | str) -> Column:
    """Check whether the text consists only of the digits 0 to 9."""
    return as_column(text).rlike(r"^[0-9]+\z")


def whole_number(text: Column | str, data_type: str = "int") -> Column:
    """Parse an integer such as ``12`` or ``12.0``; return null for invalid input."""
    return spelled(text, r"([+-]?[0-9]+)(?:\.0*)?").try_cast(data_type)


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal number as a double; return null for invalid input."""
    return spelled(
        text, r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    ).cast("double")


def position_or_unplaced(
    position: Column | str, unplaced: int = UNPLACED_POSITION
) -> Column:
    """Fill null finishing positions with the ``unplaced`` sentinel so those cars rank last."""
    return F.coalesce(position, F.lit(unplaced))


def position_from_text(
    position_text: Column | str, unplaced: int = UNPLACED_POSITION
) -> Column:
    """Parse a finishing position, mapping values such as ``NC``, ``DQ`` and null to ``unplaced``."""
    return position_or_unplaced(whole_number(position_text), unplaced)


def grid_delta(
    grid: Column | str = "grid", quali_position: Column | str = "quali_position"
) -> Column:
    """Return the positions lost between qualifying and the starting grid, which indicates grid penalties."""
    return as_column(grid) - as_column(quali_position)


def settled(total: Column) -> Column:
    """Round a floating-point sum to 8 decimal places so equal totals tie regardless of summation order."""
    return F.round(total, 8)
