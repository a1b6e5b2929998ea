"""The standard race and sprint results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.outcomes import decode_outcome
from lapledger.functions.text import full_name
from lapledger.operators.checks import with_row_assertion
from lapledger.operators.dedupe import latest
from lapledger.operators.joins import anti_join, lookup
from lapledger.operators.race_ids import (
    RaceIdAssignment,
    assign_by_fixed_blocks,
    assign_by_sized_blocks,
)
from lapledger.operators.sequence import number_rows
from lapledger.plans.cleaning.keyed import get_race_seasons, get_valid_sprint_results
from lapledger.plans.cleaning.named import build_complete_race_sheets
from lapledger.plans.identity.rosters import with_roster_team
from lapledger.plans.standard.dimensions import ENTRANT_KEY, Dimensions
from lapledger.plans.standard.schemas import RESULT_VALUE_COLUMNS
from lapledger.plans.standard.storing import store_standard_table
from lapledger.plans.weather.flags import get_weather_columns
from lapledger.rules import ENTRY_KEY, FIELD_SIZE, ROW_KEY, SEASON_KEY, SPRINT
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import (
    SourceFolder,
    get_corrections,
    filter_by_session,
    deduplicate_sheet_lines,
)

SHEET_RACE_RESULTS = "sheet_race_results"


def standardize_results(
    sheet_rows: DataFrame, entrants: DataFrame, *extra_columns: str
) -> DataFrame:
    """Conform sheet rows with assigned race ids to the standard schema, retaining ``extra_columns``."""
    decoded = lookup(sheet_rows, entrants, ENTRANT_KEY).withColumns(
        decode_outcome("outcome")
    )
    return decoded.select(*ROW_KEY, *extra_columns, *ENTRY_KEY, *RESULT_VALUE_COLUMNS)


def standardize_race_sheets(
    dimensions: Dimensions, weather: DataFrame | None = None
) -> RaceIdAssignment:
    """Conform the completed race sheets to the standard schema, assigning one race per ``FIELD_SIZE`` lines."""
    sheets = dimensions.materialize_with(
        build_complete_race_sheets(dimensions.tables), "calendar", "teams"
    )
    join_dimensions = partial(dimensions.identify, weather=weather)
    rows, mismatched_sheets = assign_by_fixed_blocks(
        sheets, dimensions.calendar, attach=join_dimensions
    )
    decoded = rows.withColumns(decode_outcome("outcome"))
    return RaceIdAssignment(
        decoded.select(
            *ROW_KEY, *ENTRY_KEY, *RESULT_VALUE_COLUMNS, *get_weather_columns(weather)
        ),
        mismatched_sheets,
    )


def standardize_sprint_sheets(dimensions: Dimensions) -> RaceIdAssignment:
    """Conform the sprint sheets to the standard schema. A correction can override a sprint's block size."""
    named = filter_by_session(dimensions.tables["named_results"], SPRINT)
    lines = deduplicate_sheet_lines(
        named, "track", "position_text", "driver_name", "grid", "outcome"
    )
    sheets = dimensions.materialize_with(
        number_rows(lines, SEASON_KEY, "line_no"), "sprints", "teams"
    )
    size_overrides = get_corrections(
        dimensions.tables, "block_size", "race_id", "block_size"
    ).filter(F.col("block_size") > 0)
    blocks = lookup(
        dimensions.sprints,
        latest(size_overrides, ["race_id"], "correction_id"),
        ["race_id"],
    )
    rows, mismatched_sheets = assign_by_sized_blocks(
        sheets, blocks.fillna({"block_size": FIELD_SIZE})
    )
    return RaceIdAssignment(
        standardize_results(rows, dimensions.entrants(sheets)), mismatched_sheets
    )


def backfilled_sprint_results(dimensions: Dimensions) -> DataFrame:
    """Return keyed sprint results in the standard schema for seasons that have no sprint sheet."""
    tables = dimensions.tables
    races = anti_join(
        get_race_seasons(tables),
        filter_by_session(tables["named_results"], SPRINT),
        SEASON_KEY,
    )
    races = dimensions.materialize_with(races, "tracks", "teams")
    driver_names = tables["drivers"].select(
        "driver_id", full_name().alias("driver_name")
    )
    rows = (
        get_valid_sprint_results(tables)
        .withColumns(
            {
                "position_text": F.col("position_order").cast("string"),
                **decode_outcome("time_text"),
            }
        )
        .join(lookup(races, dimensions.tracks, ["race_id"]), "race_id")
        .join(driver_names, "driver_id", "left")
    )
    rows = with_roster_team(rows, dimensions.teams)
    return rows.select(
        "result_id", *SEASON_KEY, *ENTRY_KEY, "driver_name", *RESULT_VALUE_COLUMNS
    )


def build_race_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the race sheets as the standard result table, with race, driver, team and decoded outcome.

    Rows that cannot be fully resolved are kept with nulls and reported. With ``strict`` they fail the job.
    Only the seasons present in the sheets are overwritten and returned.
    """
    results, mismatched_sheets = standardize_race_sheets(
        Dimensions(SourceFolder(spark, source_dir))
    )
    results = with_row_assertion(
        results,
        F.col("finished") + F.col("dnf") == 1,
        "A car must either finish or retire",
    )
    output = OutputFolder(spark, output_dir)
    return store_standard_table(
        output,
        SHEET_RACE_RESULTS,
        results,
        strict,
        whole=False,
        misfit_sheets=mismatched_sheets,
    )


def build_sprint_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the sprint sheets in the standard result schema, with race ids from the keyed sprints."""
    results, mismatched_sheets = standardize_sprint_sheets(
        Dimensions(SourceFolder(spark, source_dir))
    )
    output = OutputFolder(spark, output_dir)
    return store_standard_table(
        output, "sheet_sprint_results", results, strict, misfit_sheets=mismatched_sheets
    )


def backfill_sprint_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Write the sprint seasons missing from the named source, backfilled from the keyed source."""
    results = backfilled_sprint_results(Dimensions(SourceFolder(spark, source_dir)))
    return store_standard_table(
        OutputFolder(spark, output_dir), "backfilled_sprint_results", results, strict
    )
