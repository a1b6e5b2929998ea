"""Race entries: keyed results after resolving late-arriving duplicates and amendments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.numbers import grid_delta, position_or_unplaced
from lapledger.operators.dedupe import latest
from lapledger.operators.joins import lookup
from lapledger.plans.calendar.ordering import with_race_ordinal
from lapledger.rules import ENTRY_KEY, RACE, SEASON_KEY
from lapledger.sources.tables import SourceFolder, Tables, filter_by_session


def select_race_columns(tables: Tables) -> DataFrame:
    """Select the race calendar columns that are joined onto entries."""
    return tables["races"].select("race_id", *SEASON_KEY, "round_no", "circuit_id")


def numbered_races(tables: Tables) -> DataFrame:
    """Return :func:`select_race_columns` with ``race_ord`` added, for lookback features within a series."""
    return with_race_ordinal(select_race_columns(tables))


def get_latest_race_results(keyed_results: DataFrame) -> DataFrame:
    """Return the latest result per driver and main race, with a non-null ``finish_position``."""
    results = latest(filter_by_session(keyed_results, RACE), ENTRY_KEY, "result_id")
    return results.withColumn("finish_position", position_or_unplaced("finish_pos"))


def race_entries(
    tables: Tables, races: DataFrame | None = None, qualifying: bool = False
) -> DataFrame:
    """Inner join the latest main race results to ``races``, which defaults to the full calendar.

    If ``qualifying`` is true, add ``quali_position`` from each entry's latest qualifying row, if any.
    """
    entries = get_latest_race_results(tables["keyed_results"])
    if qualifying:
        # Both sides were just aggregated by the entry key, so this join needs no extra shuffle.
        positions = tables["keyed_qualifying"].select(
            "qualify_id", *ENTRY_KEY, "quali_pos"
        )
        positions = positions.withColumnRenamed("quali_pos", "quali_position")
        entries = entries.join(
            latest(positions, ENTRY_KEY, "qualify_id"), list(ENTRY_KEY), "left"
        )
    return lookup(
        entries,
        select_race_columns(tables) if races is None else races,
        ["race_id"],
        "inner",
    )


def weekend_entries(tables: Tables, races: DataFrame | None = None) -> DataFrame:
    """Like :func:`race_entries`, but include sprints, which score points and have a null ``finish_position``."""
    entries = latest(tables["keyed_results"], [*ENTRY_KEY, "session_type"], "result_id")
    finish_position = F.when(
        F.col("session_type") == RACE, position_or_unplaced("finish_pos")
    )
    entries = entries.withColumn("finish_position", finish_position)
    return lookup(
        entries,
        select_race_columns(tables) if races is None else races,
        ["race_id"],
        "inner",
    )


def qualify_start_finish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the qualifying, grid and finish positions per driver and race, with the grid penalty."""
    entries = race_entries(SourceFolder(spark, source_dir), qualifying=True)
    positions = entries.select(
        *ENTRY_KEY, "season", "quali_position", "grid", "finish_position"
    )
    return positions.withColumn("grid_delta", grid_delta())
