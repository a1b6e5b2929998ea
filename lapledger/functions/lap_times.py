"""Lap time parsing and participation flags for the three qualifying segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions.text import NULL_MARKER, null_if_marker, spelled

SEGMENTS = ("q1", "q2", "q3")
SEGMENT_COLUMNS = (
    "participated_q2",
    "participated_q3",
    "q1_time_sec",
    "q2_time_sec",
    "q3_time_sec",
)


def parse_lap_seconds(text: Column | str, strict: bool = False) -> Column:
    """Parse an ``m:s`` or ``h:m:s`` time into seconds. Return null for other formats, including bare seconds.

    A typo such as ``1:27340`` is parsed as written by default, and becomes null if ``strict`` is set.
    """
    hours, minutes, seconds = _split_time_fields(text)
    total_seconds = hours * 3600 + minutes * 60 + seconds
    return F.when(seconds < 60, total_seconds) if strict else total_seconds


def is_suspect_time(text: Column | str) -> Column:
    """Check whether the text parses as a time but has a seconds field of 60 or more."""
    *_, seconds = _split_time_fields(text)
    return F.coalesce(seconds >= 60, F.lit(False))


def participation_flag(text: Column | str) -> Column:
    """Return 1 if the segment has a value, else 0. ``DNF`` and ``DNS`` count because the car reached the segment."""
    return null_if_marker(text, ("", NULL_MARKER)).isNotNull().cast("int")


def decode_segments(strict: bool = False) -> dict[str, Column]:
    """Derive participation flags and lap times from columns ``q1`` to ``q3``, for use with ``withColumns``."""
    flags = {
        f"participated_{segment}": participation_flag(segment)
        for segment in SEGMENTS[1:]
    }
    return flags | {
        f"{segment}_time_sec": parse_lap_seconds(segment, strict)
        for segment in SEGMENTS
    }


def _split_time_fields(text: Column | str) -> list[Column]:
    """Split a time into hours, minutes and seconds, indexing from the right because hours are optional."""
    padded_time = F.concat(
        F.lit("0:"), spelled(text, r"((?:[0-9]+:){1,2}[0-9]+(?:\.[0-9]+)?)")
    )
    return [
        F.substring_index(F.substring_index(padded_time, ":", -index), ":", 1).cast(
            "double"
        )
        for index in (3, 2, 1)
    ]
