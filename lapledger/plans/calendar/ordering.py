"""Sort and number races in calendar order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.checks import require_no_violations
from lapledger.operators.joins import semi_join
from lapledger.operators.ranking import with_row_numbers
from lapledger.operators.sequence import number_rows, with_trailing_totals
from lapledger.rules import FIRST_SEASON, SEASON_KEY, SPRINT
from lapledger.runtime import materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, Tables, filter_by_session

# Neither race ids nor dates reliably follow calendar order; the id is only a tiebreaker.
RACE_ORDER_COLUMNS = ("season", "round_no", "race_id")


def with_season_ordinal(races: DataFrame) -> DataFrame:
    """Add ``season_ord``, the zero-based index of each race within its season, in calendar order."""
    return with_row_numbers(races, SEASON_KEY, season_ord=RACE_ORDER_COLUMNS)


def with_race_ordinal(races: DataFrame) -> DataFrame:
    """Add ``race_ord``, the zero-based index of each race within its series, across all seasons."""
    return with_row_numbers(races, ["series_id"], race_ord=RACE_ORDER_COLUMNS)


def build_sprint_calendar(tables: Tables) -> DataFrame:
    """Return the races that have sprint results in the keyed source, with ``season_ord`` ordered by race id."""
    sprint_results = filter_by_session(tables["keyed_results"], SPRINT)
    sprints = semi_join(
        tables["races"].select("race_id", *SEASON_KEY), sprint_results, ["race_id"]
    )
    return number_rows(sprints, SEASON_KEY, "race_id", "season_ord")


def with_previous_round(races: DataFrame, order_column: str) -> DataFrame:
    """Add ``previous_round`` per season, ordered by ``order_column``, and flag round decreases as ``steps_back``."""
    lagged = with_trailing_totals(
        races, SEASON_KEY, order_column, 1, {"previous_round": F.col("round_no")}
    )
    previous_round = F.col("previous_round").cast("int")
    is_out_of_order = F.coalesce(F.col("round_no") < previous_round, F.lit(False))
    return lagged.withColumns(
        {"previous_round": previous_round, "steps_back": is_out_of_order}
    )


def sort_calendar(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the sorted calendar with global and per-season ordinals."""
    races = SourceFolder(spark, source_dir)["races"].filter(
        F.col("season") >= FIRST_SEASON
    )
    races = with_row_numbers(
        races.select("race_id", *SEASON_KEY, "round_no"),
        [],
        calendar_ord=["series_id", *RACE_ORDER_COLUMNS],
    )
    calendar = materialize(number_rows(races, SEASON_KEY, "calendar_ord", "season_ord"))
    out_of_order = with_previous_round(calendar, "season_ord").filter("steps_back")
    require_no_violations(out_of_order, "Round numbers decrease within a season")
    return OutputFolder(spark, output_dir).write(
        "calendar", calendar.orderBy("calendar_ord")
    )


def calendar_order_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all races in seasons where race id order differs from round order."""
    races = SourceFolder(spark, source_dir)["races"].select(
        "race_id", *SEASON_KEY, "round_no"
    )
    races = with_previous_round(races, "race_id")
    return semi_join(races, races.filter("steps_back"), SEASON_KEY)
