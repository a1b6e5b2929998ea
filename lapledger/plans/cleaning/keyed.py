"""Clean the tables of the keyed source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.lap_times import SEGMENTS
from lapledger.functions.text import null_if_marker
from lapledger.operators.conform import update_where
from lapledger.operators.joins import count_keys_by_side, semi_join, anti_join, lookup
from lapledger.operators.sequence import with_preceding_totals
from lapledger.rules import (
    ENTRY_KEY,
    FIRST_SEASON,
    NEW_SEASON,
    RACE,
    SEASON_KEY,
    SPRINT,
)
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import (
    SourceFolder,
    Tables,
    get_corrections,
    filter_by_session,
)


def get_race_seasons(tables: Tables) -> DataFrame:
    """Return the series and season of each race, which the keyed fact tables do not include."""
    return tables["races"].select("race_id", *SEASON_KEY)


def get_valid_sprint_results(tables: Tables) -> DataFrame:
    """Return the keyed sprint results not withdrawn by a correction. Positions are not reranked."""
    withdrawn = get_corrections(tables, "withdraw", "result_id")
    return anti_join(
        filter_by_session(tables["keyed_results"], SPRINT), withdrawn, ["result_id"]
    )


def prune_keyed_source(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    first_season: int = FIRST_SEASON - 1,
    last_season: int = NEW_SEASON,
) -> DataFrame:
    """Write the races in the given season range, their results, and the drivers who raced in them.

    Returns those drivers with their result counts.
    """
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    races = tables["races"].filter(F.col("season").between(first_season, last_season))
    races = races.select("race_id", *SEASON_KEY, "round_no", "circuit_id", "race_name")
    results = (
        filter_by_session(tables["keyed_results"], RACE)
        .join(races, "race_id", "left_semi")
        .withColumns(
            {name: null_if_marker(name) for name in ("time_text", "fastest_lap_time")}
        )
        .select(
            "result_id",
            *ENTRY_KEY,
            "constructor_id",
            "finish_pos",
            "time_text",
            "total_ms",
            "fastest_lap_time",
            "fastest_lap_speed",
        )
    )
    _, results = run_concurrently(
        spark,
        lambda: output.write("kept_races", races),
        lambda: output.write("kept_results", results),
    )
    result_counts = results.groupBy("driver_id").agg(F.count("*").alias("result_rows"))
    drivers = (
        tables["drivers"]
        .withColumn("driver_code", null_if_marker("driver_code"))
        .join(result_counts, "driver_id")
    )
    drivers = output.write("kept_drivers", drivers)
    return drivers.select(
        "driver_id", "driver_ref", "driver_code", "forename", "surname", "result_rows"
    )


def clean_keyed_sprints(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the keyed sprint results with their series and season, excluding withdrawn entries."""
    tables = SourceFolder(spark, source_dir)
    sprints = (
        get_valid_sprint_results(tables)
        .join(get_race_seasons(tables), "race_id", "left")
        .withColumn("time_text", null_if_marker("time_text"))
        .select(
            "result_id",
            "race_id",
            *SEASON_KEY,
            "driver_id",
            "grid",
            "position_order",
            "points",
            "time_text",
        )
    )
    return OutputFolder(spark, output_dir).write("keyed_sprints", sprints)


def find_penalised_rows(tables: Tables) -> DataFrame:
    """Materialise and return the race and position of each keyed qualifying row that has a disqualification."""
    positions = tables["keyed_qualifying"].select("qualify_id", "race_id", "quali_pos")
    return materialize(
        semi_join(
            positions,
            get_corrections(tables, "disqualify", "qualify_id"),
            ["qualify_id"],
        )
    )


def apply_disqualifications(qualifying: DataFrame, penalised: DataFrame) -> DataFrame:
    """Mark penalised rows that have a position as ``DQ``, null their times, and rerank the rest of the race.

    Each position improves by the number of disqualified rows ahead of it, computed as a running total over the
    race's distinct positions. Races without a disqualification are never sorted.
    """
    disqualified = penalised.filter(all_not_null("quali_pos"))
    position_key = ["race_id", "quali_pos"]
    positions = count_keys_by_side(
        position_key,
        cars=semi_join(qualifying, disqualified, ["race_id"]),
        excluded=disqualified,
    )
    positions = with_preceding_totals(
        positions, ["race_id"], "quali_pos", {"places_up": F.col("excluded")}
    )
    position = F.col("quali_pos")
    reranked = (
        lookup(qualifying, positions.select(*position_key, "places_up"), position_key)
        .withColumn(
            "position_text",
            (position - F.coalesce("places_up", F.lit(0))).cast("string"),
        )
        .join(
            disqualified.select("qualify_id", F.lit(True).alias("is_excluded")),
            "qualify_id",
            "left",
        )
    )
    corrected = update_where(
        reranked,
        F.col("is_excluded"),
        {"position_text": "DQ", **dict.fromkeys(SEGMENTS)},
    )
    return corrected.select("qualify_id", *ENTRY_KEY, "position_text", *SEGMENTS)


def disqualify_and_rerank(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write keyed qualifying results with disqualifications applied, and report any that cannot be applied."""
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    penalised = find_penalised_rows(tables)
    reason = F.when(F.col("race_id").isNull(), "no_such_row").otherwise("no_position")
    invalid_corrections = (
        lookup(
            get_corrections(tables, "disqualify", "qualify_id"),
            penalised,
            ["qualify_id"],
        )
        .filter(F.col("quali_pos").isNull())
        .select("correction_id", "qualify_id", reason.alias("reason"))
    )
    corrected, _ = run_concurrently(
        spark,
        lambda: output.write(
            "corrected_qualifying",
            apply_disqualifications(tables["keyed_qualifying"], penalised),
        ),
        lambda: output.report(unusable_disqualifications=invalid_corrections),
    )
    return corrected


def split_qualifying_by_season(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write keyed qualifying results partitioned by season, and return each season's validation result.

    A season is rejected if any of its races has results but no qualifying rows. Those races are reported.
    """
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    qualifying = tables["keyed_qualifying"]
    results = filter_by_session(tables["keyed_results"], RACE)
    coverage = count_keys_by_side(
        ["race_id"], result_rows=results, qualifying_rows=qualifying
    )
    expected_races = materialize(
        coverage.filter(F.col("result_rows") > 0).join(
            get_race_seasons(tables), "race_id"
        )
    )
    missing_races = expected_races.filter(F.col("qualifying_rows") == 0).select(
        *SEASON_KEY, "race_id"
    )
    accepted_races = anti_join(expected_races, missing_races, SEASON_KEY).select(
        "race_id", *SEASON_KEY
    )
    written, _ = run_concurrently(
        spark,
        lambda: output.write(
            "season_qualifying", qualifying.join(accepted_races, "race_id"), ["season"]
        ),
        lambda: output.report(races_missing_qualifying=missing_races),
    )
    return (
        expected_races.groupBy(*SEASON_KEY)
        .agg(
            F.count("*").alias("expected_races"),
            F.count_if(F.col("qualifying_rows") == 0).alias("missing_races"),
            F.sum("qualifying_rows").alias("qualifying_rows"),
        )
        .withColumn("passed", F.col("missing_races") == 0)
        .join(
            written.groupBy(*SEASON_KEY).agg(F.count("*").alias("written_rows")),
            list(SEASON_KEY),
            "left",
        )
        .fillna({"written_rows": 0})
    )
