"""Parse the result column, which mixes total times, time gaps, laps behind and retirements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions.columns import as_column
from lapledger.functions.text import regexp_extract_or_null, spelled, trimmed

OUTCOME_COLUMNS = ("finished", "dnf", "laps_down", "time_gap_sec")

_SECONDS_PATTERN = r"[0-9]+(?:\.[0-9]+)?"


def decode_outcome(
    outcome: Column | str, minute_gaps: bool = False
) -> dict[str, Column]:
    """Derive ``finished``, ``dnf``, ``laps_down`` and ``time_gap_sec``, for use with ``withColumns``.

    The first matching rule applies:

    * text containing a colon is a total time, so the car is on the lead lap with a gap of 0;
    * text containing ``lap`` is a lapped finisher, whose gap in seconds is unknown;
    * text starting with ``+`` is a gap in seconds, with an optional ``s`` suffix;
    * anything else, including null, is a retirement.

    The first rule also matches gaps of a minute or more, such as ``+1:04.950``. Set
    ``minute_gaps`` to parse those as gaps instead (64.95 seconds in this example).
    """
    has_colon = as_column(outcome).contains(":")
    is_lapped = F.lower(outcome).contains("lap")
    is_gap = trimmed(outcome).startswith("+")
    finished = F.when(is_gap | has_colon | is_lapped, 1).otherwise(0)
    gap = F.when(has_colon, 0.0).otherwise(
        spelled(outcome, rf"\+({_SECONDS_PATTERN})[sS]?").cast("double")
    )
    if minute_gaps:
        gap_parts = F.split(
            spelled(outcome, rf"\+([0-9]+:{_SECONDS_PATTERN})[sS]?"), ":"
        ).cast("array<double>")
        gap = F.coalesce(gap_parts[0] * 60 + gap_parts[1], gap)
    return {
        "finished": finished,
        "dnf": 1 - finished,
        "laps_down": F.when(has_colon, 0)
        .when(is_lapped, regexp_extract_or_null(outcome, "[0-9]+").try_cast("int"))
        .when(is_gap, 0),
        "time_gap_sec": gap,
    }
