"""Driver and team performance by season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.numbers import settled
from lapledger.operators.pairs import pair_within_groups
from lapledger.operators.ranking import with_rank
from lapledger.plans.features.entries import race_entries, weekend_entries
from lapledger.rules import PODIUM_PLACES, SEASON_KEY
from lapledger.runtime import materialize
from lapledger.sources.tables import SourceFolder


def driver_season_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each driver's points, wins, podiums, average finish and championship standing per season.

    Sprints count towards points but not the other metrics.
    """
    finish_position = F.col("finish_position")
    season_stats = (
        weekend_entries(SourceFolder(spark, source_dir))
        .groupBy(*SEASON_KEY, "driver_id")
        .agg(
            settled(F.sum("points")).alias("total_points"),
            F.count(finish_position).alias("entry_count"),
            F.count_if(finish_position == 1).alias("wins"),
            F.count_if(finish_position.between(1, PODIUM_PLACES)).alias("podiums"),
            F.avg(finish_position).alias("avg_finish"),
        )
    )
    return with_rank(materialize(season_stats), SEASON_KEY, "total_points", "standing")


def team_season_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each constructor's points, standing and average finish per season, with year-over-year changes."""
    season_stats = (
        weekend_entries(SourceFolder(spark, source_dir))
        .groupBy(*SEASON_KEY, "constructor_id")
        .agg(
            settled(F.sum("points")).alias("total_points"),
            F.avg("finish_position").alias("avg_finish"),
        )
    )
    # Each window partition has one row per season. The frame is empty if the team missed the previous season.
    previous_season = (
        Window.partitionBy("series_id", "constructor_id")
        .orderBy("season")
        .rangeBetween(-1, -1)
    )
    return with_rank(
        materialize(season_stats), SEASON_KEY, "total_points", "standing"
    ).select(
        *SEASON_KEY,
        "constructor_id",
        "total_points",
        "standing",
        "avg_finish",
        (F.col("total_points") - F.max("total_points").over(previous_season)).alias(
            "points_change"
        ),
        (F.col("avg_finish") - F.max("avg_finish").over(previous_season)).alias(
            "avg_finish_change"
        ),
    )


def teammate_head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count head-to-head qualifying and race wins for each pair of teammates per season."""
    team_keys = [*SEASON_KEY, "constructor_id"]
    entries = race_entries(SourceFolder(spark, source_dir), qualifying=True).select(
        *team_keys,
        "race_id",
        F.col("driver_id").alias("driver"),
        F.col("finish_position").alias("race"),
        F.col("quali_position").alias("quali"),
    )
    win_counts = (
        F.count_if(F.col(f"{session}_{winner}") < F.col(f"{session}_{loser}")).alias(
            f"{session}_wins_{winner}"
        )
        for session in ("race", "quali")
        for winner, loser in ("ab", "ba")
    )
    return (
        pair_within_groups(materialize(entries), [*team_keys, "race_id"], "driver")
        .groupBy(*team_keys, "driver_a", "driver_b")
        .agg(F.count("*").alias("shared_races"), *win_counts)
    )


def quali_to_race_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute win, podium and points rates per season and qualifying position."""
    finish_position = F.col("finish_position")
    rate_conditions = {
        "win_rate": finish_position == 1,
        "podium_rate": finish_position <= PODIUM_PLACES,
        "points_rate": F.col("points") > 0,
    }
    return (
        race_entries(SourceFolder(spark, source_dir), qualifying=True)
        .filter(all_not_null("quali_position"))
        .groupBy("season", "quali_position")
        .agg(
            F.count("*").alias("entry_count"),
            *(
                F.avg(condition.cast("int")).alias(name)
                for name, condition in rate_conditions.items()
            ),
            F.avg(finish_position).alias("avg_finish"),
        )
    )
