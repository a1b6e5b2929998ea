"""Analysis of tyre compounds and pit stop timing from the timing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.text import trimmed
from lapledger.operators.dedupe import latest
from lapledger.operators.joins import lookup
from lapledger.plans.features.entries import race_entries
from lapledger.rules import ENTRY_KEY, SEASON_KEY
from lapledger.runtime import materialize
from lapledger.sources.tables import SourceFolder, Tables

COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")

# No real race has this many stints, so a higher count indicates corrupt data.
_MAX_STINTS = 30


def tyre_feed_faults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the entries with missing or inconsistent tyre stints, each with the first check it fails."""
    tables = SourceFolder(spark, source_dir)
    invalid_entries = _validate_entries(tables, _get_latest_stints(tables)).filter(
        "fault IS NOT NULL"
    )
    return invalid_entries.select(
        *ENTRY_KEY, *SEASON_KEY, "laps", "stint_count", "fault"
    )


def team_tyre_strategies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count compound sequences per team and season, with their share, average first stop and places gained.

    Only classified cars not flagged by :func:`tyre_feed_faults` are included, as the rest lack a complete strategy.
    ``avg_first_stop`` is a fraction of the race distance; ``avg_places_gained`` excludes pit-lane starts.
    """
    tables = SourceFolder(spark, source_dir)
    stints = materialize(_get_latest_stints(tables))
    valid_entries = _validate_entries(tables, stints).filter(
        "fault IS NULL AND finish_pos IS NOT NULL"
    )
    sorted_stints = F.sort_array(
        F.collect_list(F.struct("stint_no", "compound", "last_lap"))
    )
    tyre_plans = (
        stints.filter(F.col("stint_no").between(1, _MAX_STINTS))
        .groupBy(*ENTRY_KEY)
        .agg(sorted_stints.alias("plan"))
    )

    team_key = [*SEASON_KEY, "constructor_id"]
    strategy_columns = F.array_join("plan.compound", "-").alias("strategy"), (
        F.size("plan") - 1
    ).alias("stops")
    first_stop = F.when(
        F.size("plan") > 1, F.col("plan")[0]["last_lap"] / F.col("laps")
    )
    places_gained = F.when(F.col("grid") > 0, F.col("grid") - F.col("finish_pos"))
    strategies = lookup(valid_entries, tyre_plans, ENTRY_KEY, "inner").groupBy(
        *team_key, *strategy_columns
    )
    averages = F.avg(first_stop).alias("avg_first_stop"), F.avg(places_gained).alias(
        "avg_places_gained"
    )
    strategies = materialize(strategies.agg(F.count("*").alias("car_count"), *averages))
    team_totals = strategies.groupBy(*team_key).agg(
        F.sum("car_count").alias("team_share")
    )
    return lookup(strategies, team_totals, team_key).withColumn(
        "team_share", F.col("car_count") / F.col("team_share")
    )


def _get_latest_stints(tables: Tables) -> DataFrame:
    """Return the latest version of each stint, with ``compound`` normalised and set to null if unknown."""
    stints = latest(tables["tyre_stints"], [*ENTRY_KEY, "stint_no"], "stint_id").drop(
        "stint_id"
    )
    compound = F.upper(trimmed("compound"))
    return stints.withColumn("compound", F.when(compound.isin(*COMPOUNDS), compound))


def _validate_entries(tables: Tables, stints: DataFrame) -> DataFrame:
    """Return entries with at least one lap in a season the feed covers, adding ``stint_count`` and ``fault``."""
    entries_with_laps = race_entries(tables).filter("laps > 0")
    entries_with_laps = entries_with_laps.select(
        *ENTRY_KEY, *SEASON_KEY, "constructor_id", "grid", "finish_pos", "laps"
    )
    entries = materialize(
        lookup(entries_with_laps, _aggregate_stints(stints), ENTRY_KEY)
    )
    covered_seasons = entries.filter("stint_count > 0").select("season").distinct()
    fault = (
        F.when(F.isnull("stint_count"), "no_stints")
        .when(
            ~F.col("is_numbered") | (F.col("stint_count") > _MAX_STINTS),
            "misnumbered_stints",
        )
        .when(~F.col("is_seamless"), "broken_laps")
        .when(F.col("laps_covered") != F.col("laps"), "wrong_distance")
        .when(F.col("compound_count") < F.col("stint_count"), "unknown_compound")
    )
    return (
        lookup(entries, covered_seasons, ["season"], "left_semi")
        .withColumn("fault", fault)
        .fillna({"stint_count": 0})
    )


def _aggregate_stints(stints: DataFrame) -> DataFrame:
    """Aggregate stints per entry. A self-join finds the previous stint, so no task needs all of an entry's rows."""
    previous_stints = stints.select(
        *ENTRY_KEY, F.col("stint_no").cast("long") + 1, "last_lap"
    )
    joined = lookup(
        stints,
        previous_stints.toDF(*ENTRY_KEY, "stint_no", "lap_before"),
        [*ENTRY_KEY, "stint_no"],
    )
    previous_lap = F.when(F.col("stint_no") == 1, 0).otherwise(F.col("lap_before"))
    is_contiguous = (F.col("first_lap") == previous_lap + 1) & (
        F.col("last_lap") >= F.col("first_lap")
    )
    return joined.groupBy(*ENTRY_KEY).agg(
        F.count("*").alias("stint_count"),
        ((F.min("stint_no") == 1) & (F.max("stint_no") == F.count("*"))).alias(
            "is_numbered"
        ),
        (F.count_if(is_contiguous) == F.count("*")).alias("is_seamless"),
        F.max("last_lap").alias("laps_covered"),
        F.count("compound").alias("compound_count"),
    )
