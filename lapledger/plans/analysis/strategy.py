"""Analysis of recurring race strategy patterns by team.

The sources have no tyre or pit stop data, so strategy is inferred from proxies: how a car got its grid
position, whether it was set up for qualifying or race pace, and how its position changed during the race.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import grid_delta
from lapledger.operators.joins import lookup
from lapledger.plans.features.entries import race_entries
from lapledger.rules import FIELD_SIZE, SEASON_KEY
from lapledger.runtime import materialize
from lapledger.sources.tables import SourceFolder

_PATTERN_COLUMNS = ["start_style", "setup_bias", "race_shape"]

# Thresholds that separate a real effect from noise. The position change is measured in places; the gap
# between a car's race pace and its qualifying result is measured in standard deviations within the race.
_POSITION_CHANGE_THRESHOLD = 3
_PACE_GAP_THRESHOLD = 0.75


def team_strategy_patterns(
    spark: SparkSession, source_dir: str, *, min_races: int = 3
) -> DataFrame:
    """Return the recurring combinations of start style, setup bias and race shape for each team in a series.

    A pattern is recurring if it appears in at least ``min_races`` races. ``team_share`` is its share of the
    team's entries, and a ``lift`` above 1 means it is more frequent for the team than for the series overall.
    """
    team_key = ["series_id", "constructor_id"]
    patterns = (
        _with_patterns(race_entries(SourceFolder(spark, source_dir), qualifying=True))
        .groupBy(*team_key, *_PATTERN_COLUMNS, "season", "race_id")
        .agg(F.count("*").alias("cars"), F.sum("points").alias("points"))
        .groupBy(*team_key, *_PATTERN_COLUMNS)
        .agg(
            F.sum("cars").alias("entry_count"),
            F.count("*").alias("race_count"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            (F.sum("points") / F.sum("cars")).alias("avg_points"),
        )
        .withColumn("team_share", _share_of_group(*team_key))
    )
    patterns = materialize(patterns)
    series_patterns = patterns.groupBy("series_id", *_PATTERN_COLUMNS).agg(
        F.sum("entry_count").alias("entry_count")
    )
    series_patterns = series_patterns.select(
        "series_id",
        *_PATTERN_COLUMNS,
        _share_of_group("series_id").alias("series_share"),
    )
    recurring = lookup(
        patterns.filter(F.col("race_count") >= min_races),
        series_patterns,
        ["series_id", *_PATTERN_COLUMNS],
    )
    return recurring.withColumn("lift", F.col("team_share") / F.col("series_share"))


def _with_patterns(entries: DataFrame) -> DataFrame:
    metrics = ("fastest_lap_speed", "quali_position")
    entries = entries.select(
        "race_id",
        *SEASON_KEY,
        "constructor_id",
        "grid",
        "finish_pos",
        "points",
        *metrics,
    )
    entries = materialize(entries)
    race_stats = entries.groupBy("race_id").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in metrics),
        *(F.stddev_pop(name).alias(f"spread_{name}") for name in metrics),
    )
    race_pace, quali_deficit = (
        F.try_divide(F.col(name) - F.col(f"mean_{name}"), f"spread_{name}")
        for name in metrics
    )
    pace_gap = race_pace + quali_deficit
    from_pit_lane = F.col("grid") == 0
    places_gained = F.when(from_pit_lane, FIELD_SIZE).otherwise(
        F.coalesce("grid", "quali_position")
    ) - F.col("finish_pos")
    start_style = (
        F.when(from_pit_lane, "pit_lane")
        .when(grid_delta() >= _POSITION_CHANGE_THRESHOLD, "grid_penalty")
        .otherwise("as_qualified")
    )
    setup_bias = (
        F.when(pace_gap.isNull(), "unknown")
        .when(pace_gap > _PACE_GAP_THRESHOLD, "race_pace")
        .when(pace_gap < -_PACE_GAP_THRESHOLD, "one_lap_pace")
        .otherwise("balanced")
    )
    race_shape = (
        F.when(F.isnull("finish_pos"), "retire")
        .when(places_gained.isNull(), "unknown")
        .when(places_gained >= _POSITION_CHANGE_THRESHOLD, "charge")
        .when(places_gained <= -_POSITION_CHANGE_THRESHOLD, "fade")
        .otherwise("hold")
    )
    return lookup(entries, race_stats, ["race_id"]).withColumns(
        dict(zip(_PATTERN_COLUMNS, (start_style, setup_bias, race_shape)))
    )


def _share_of_group(*group_columns: str) -> Column:
    # Window partitions are small: at most one row for each of the 60 possible patterns.
    return F.col("entry_count") / F.sum("entry_count").over(
        Window.partitionBy(*group_columns)
    )
