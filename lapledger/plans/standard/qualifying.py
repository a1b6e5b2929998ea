"""The standard qualifying tables for races and sprints."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.lap_times import SEGMENTS, decode_segments
from lapledger.operators.dedupe import keep_first_per_key, latest
from lapledger.operators.joins import anti_join, lookup
from lapledger.operators.race_ids import (
    RaceIdAssignment,
    assign_by_fixed_blocks,
    assign_by_runs,
)
from lapledger.operators.sequence import label_runs
from lapledger.plans.cleaning.keyed import get_race_seasons
from lapledger.plans.cleaning.named import build_complete_race_sheets
from lapledger.plans.identity.rosters import with_roster_team
from lapledger.plans.standard.dimensions import Dimensions
from lapledger.plans.standard.schemas import QUALIFYING_VALUE_COLUMNS
from lapledger.plans.standard.storing import store_standard_table
from lapledger.plans.weather.flags import get_weather_columns, with_weather
from lapledger.rules import ENTRY_KEY, FIRST_SEASON, RACE, ROW_KEY, SEASON_KEY, SPRINT
from lapledger.runtime import materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import (
    SourceFolder,
    Tables,
    select_raw_lines,
    filter_by_session,
    deduplicate_sheet_lines,
)


def standardize_qualifying_sheets(
    dimensions: Dimensions, session_type: str, weather: DataFrame | None = None
) -> RaceIdAssignment:
    """Conform the race or sprint qualifying sheets to the standard schema.

    Qualifying often has fewer cars than the race, so race boundaries are detected from track changes.
    """
    named = filter_by_session(dimensions.tables["named_qualifying"], session_type)
    lines = select_raw_lines(named, "track", "position_text", "driver_name", *SEGMENTS)
    calendar_attr = "calendar" if session_type == RACE else "sprints"
    runs = label_runs(lines, SEASON_KEY, "line_no", "track", distinct=True)
    sheets = dimensions.materialize_with(runs, calendar_attr, "teams")
    join_dimensions = partial(dimensions.identify, weather=weather)
    rows, mismatched_sheets = assign_by_runs(
        sheets, getattr(dimensions, calendar_attr), attach=join_dimensions
    )
    decoded = rows.withColumns(decode_segments())
    return RaceIdAssignment(
        decoded.select(
            *ROW_KEY,
            *ENTRY_KEY,
            *QUALIFYING_VALUE_COLUMNS,
            *get_weather_columns(weather),
        ),
        mismatched_sheets,
    )


def find_races_without_sheet(tables: Tables) -> DataFrame:
    """Return the races in seasons that have no race qualifying in the named source."""
    races = get_race_seasons(tables).filter(F.col("season") >= FIRST_SEASON)
    return anti_join(
        races, filter_by_session(tables["named_qualifying"], RACE), SEASON_KEY
    )


def get_keyed_qualifying(tables: Tables, races: DataFrame) -> DataFrame:
    """Join keyed qualifying to the given races and decode the lap times."""
    rows = tables["keyed_qualifying"].join(races, "race_id")
    return rows.withColumns(
        {"position_text": F.col("quali_pos").cast("string"), **decode_segments()}
    )


def backfilled_race_qualifying(
    dimensions: Dimensions, weather: DataFrame | None = None
) -> DataFrame:
    """Return keyed qualifying in the standard schema for seasons that have no qualifying sheet."""
    races = dimensions.materialize_with(
        find_races_without_sheet(dimensions.tables), "tracks", "teams"
    )
    races = with_weather(lookup(races, dimensions.tracks, ["race_id"]), weather)
    rows = with_roster_team(
        get_keyed_qualifying(dimensions.tables, races), dimensions.teams
    )
    return rows.select(
        "qualify_id",
        *SEASON_KEY,
        *ENTRY_KEY,
        *QUALIFYING_VALUE_COLUMNS,
        *get_weather_columns(weather),
    )


def build_race_qualifying(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the qualifying sheets of the main races in the standard schema."""
    qualifying, mismatched_sheets = standardize_qualifying_sheets(
        Dimensions(SourceFolder(spark, source_dir)), RACE
    )
    output = OutputFolder(spark, output_dir)
    return store_standard_table(
        output,
        "sheet_race_qualifying",
        qualifying,
        strict,
        misfit_sheets=mismatched_sheets,
    )


def build_sprint_qualifying(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the sprint qualifying sheets in the standard schema, with race ids from the keyed sprints."""
    qualifying, mismatched_sheets = standardize_qualifying_sheets(
        Dimensions(SourceFolder(spark, source_dir)), SPRINT
    )
    output = OutputFolder(spark, output_dir)
    return store_standard_table(
        output,
        "sheet_sprint_qualifying",
        qualifying,
        strict,
        misfit_sheets=mismatched_sheets,
    )


def backfill_race_qualifying(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the qualifying seasons missing from the named source, backfilled from the keyed source.

    Races with no qualifying in either source are reported.
    """
    tables = SourceFolder(spark, source_dir)
    return store_standard_table(
        OutputFolder(spark, output_dir),
        "backfilled_race_qualifying",
        backfilled_race_qualifying(Dimensions(tables)),
        strict,
        uncovered_races=anti_join(
            find_races_without_sheet(tables), tables["keyed_qualifying"], ["race_id"]
        ),
    )


def rekey_qualifying_by_track(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign race ids to qualifying lines by season and track, as a fallback when line order is unreliable.

    A track used twice in a season maps to its later race. Tracks with no matching race are reported.
    """
    tables = SourceFolder(spark, source_dir)
    dimensions = Dimensions(tables)
    track_key = [*SEASON_KEY, "track"]
    sheets = dimensions.materialize_with(
        build_complete_race_sheets(tables).select(*ROW_KEY, "track"), "calendar"
    )
    results = assign_by_fixed_blocks(sheets, dimensions.calendar).rows.filter(
        all_not_null("race_id")
    )
    race_by_track = latest(
        keep_first_per_key(results, ["race_id"], "row_ord"), track_key, "row_ord"
    ).drop("row_ord")
    lines = deduplicate_sheet_lines(
        filter_by_session(tables["named_qualifying"], RACE), "track"
    ).drop("session_type")
    rekeyed = materialize(lookup(lines, race_by_track, track_key))
    unmatched = rekeyed.filter(F.isnull("race_id") & all_not_null("track"))
    unmatched = unmatched.groupBy(*track_key).agg(F.count("*").alias("line_count"))
    OutputFolder(spark, output_dir).report(unknown_qualifying_tracks=unmatched)
    return rekeyed
