"""Schema definitions for the standard tables."""

from __future__ import annotations

from pyspark.sql.types import StructType

from lapledger.functions.lap_times import SEGMENT_COLUMNS
from lapledger.functions.outcomes import OUTCOME_COLUMNS
from lapledger.rules import ENTRY_KEY

# Columns that must be non-null for a row to be usable.
CRITICAL_COLUMNS = (*ENTRY_KEY, "team", "track")

# Non-key columns of the result and qualifying tables.
RESULT_VALUE_COLUMNS = ("team", "track", "position_text", "grid", *OUTCOME_COLUMNS)
QUALIFYING_VALUE_COLUMNS = ("team", "track", "position_text", *SEGMENT_COLUMNS)

_KEYS_DDL = (
    "series_id bigint, season int, row_ord bigint, race_id bigint, driver_id bigint"
)
_ENTRY_DDL = f"{_KEYS_DDL}, team string, track string, position_text string"
_SEGMENTS_DDL = "participated_q2 int, participated_q3 int, q1_time_sec double, q2_time_sec double, q3_time_sec double"
_RESULTS_DDL = (
    f"{_ENTRY_DDL}, grid int, finished int, dnf int, laps_down int, time_gap_sec double"
)
_QUALIFYING_DDL = f"{_ENTRY_DDL}, {_SEGMENTS_DDL}"

# Seasons backfilled from the keyed source have that source's row id instead of a row_ord.
_SESSION_SCHEMAS = {
    "race_results": _RESULTS_DDL,
    "sprint_results": f"{_RESULTS_DDL}, result_id bigint, driver_name string",
    "race_qualifying": f"{_QUALIFYING_DDL}, qualify_id bigint",
    "sprint_qualifying": _QUALIFYING_DDL,
}

_WEATHER_DDL = "rain int, sunny int"
_QUALIFYING_FEATURES_DDL = f"quali_position int, {_SEGMENTS_DDL}"
_TABLE_SCHEMAS = {
    **{
        name: f"{columns}, {_WEATHER_DDL}" for name, columns in _SESSION_SCHEMAS.items()
    },
    "rosters": "series_id bigint, season int, line_no bigint, driver_id bigint, driver_name string, team string",
    "race_weather": f"race_id bigint, series_id bigint, season int, race_name string, {_WEATHER_DDL}, null_samples int",
    "training": f"{_RESULTS_DDL}, {_WEATHER_DDL}, {_QUALIFYING_FEATURES_DDL}",
    "model": f"{_KEYS_DDL}, finish_position int, team string, track string, grid int, {_WEATHER_DDL}, {_QUALIFYING_FEATURES_DDL}",
}


def get_session_schema(name: str) -> StructType:
    """Return the schema shared by all seasons of a session table, without the weather columns."""
    return StructType.fromDDL(_SESSION_SCHEMAS[name])


def get_table_schema(name: str) -> StructType:
    """Return the schema of a table in the final dataset, where session tables include the weather columns."""
    return StructType.fromDDL(_TABLE_SCHEMAS[name])
