"""Forecast the constructors' championship at mid-season."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.numbers import settled
from lapledger.operators.joins import lookup
from lapledger.operators.ranking import with_positions
from lapledger.plans.calendar.ordering import with_season_ordinal
from lapledger.plans.features.entries import select_race_columns, weekend_entries
from lapledger.plans.features.matrix import split_by_time
from lapledger.plans.models.fitting import as_vector, training_set
from lapledger.rules import SEASON_KEY, TEST_SEASON
from lapledger.runtime import materialize
from lapledger.sources.tables import SourceFolder, Tables

_TEAM_SEASON_KEY = (*SEASON_KEY, "constructor_id")


def forecast_constructor_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each constructor's final points and rank from the first half of the held-out season.

    A linear regression trained on earlier seasons predicts second-half points from first-half points,
    finish positions and grid positions, each scaled by the ratio of remaining to completed races.
    """
    team_features = materialize(
        _build_midseason_features(SourceFolder(spark, source_dir))
    )
    feature_cols = ("points_so_far", "finish_credit", "grid_credit")
    scaled_features = [F.col(name) * F.col("races_left_ratio") for name in feature_cols]
    training, test = split_by_time(
        team_features.withColumn("features", as_vector(scaled_features))
    )
    regression = LinearRegression(
        labelCol="points_to_come", fitIntercept=False, regParam=0.001, solver="normal"
    )
    forecast = regression.fit(training_set(training, _TEAM_SEASON_KEY)).transform(
        test.drop("points_to_come")
    )
    predicted_points = F.col("points_so_far") + F.greatest("prediction", F.lit(0.0))
    forecast = forecast.select(
        "series_id",
        "constructor_id",
        "points_so_far",
        predicted_points.alias("predicted_points"),
    )
    return with_positions(
        forecast,
        ["series_id"],
        predicted_rank=[F.desc("predicted_points"), "constructor_id"],
    )


def _build_midseason_features(tables: Tables) -> DataFrame:
    """Build one row per constructor and season with first-half entries, labeled with second-half ``points_to_come``."""
    races = select_race_columns(tables).filter(F.col("season") <= TEST_SEASON)
    season_lengths = races.groupBy(*SEASON_KEY).agg(
        F.count("*").alias("race_count"), F.expr("count(*) div 2").alias("half")
    )
    is_first_half = F.col("season_ord") < F.col("half")

    def sum_reciprocal_ranks(position_col: str) -> Column:
        # Reciprocal ranks weight the top positions more heavily, as championship points do.
        return settled(
            F.sum(
                F.when(
                    is_first_half & (F.col(position_col) > 0), 1 / F.col(position_col)
                ).otherwise(0.0)
            )
        )

    return (
        weekend_entries(
            tables,
            lookup(with_season_ordinal(races), season_lengths, SEASON_KEY).filter(
                F.col("half") > 0
            ),
        )
        .groupBy(
            *_TEAM_SEASON_KEY,
            ((F.col("race_count") - F.col("half")) / F.col("half")).alias(
                "races_left_ratio"
            ),
        )
        .agg(
            settled(F.sum(F.when(is_first_half, F.col("points")))).alias(
                "points_so_far"
            ),
            settled(F.sum(F.when(is_first_half, 0.0).otherwise(F.col("points")))).alias(
                "points_to_come"
            ),
            sum_reciprocal_ranks("finish_pos").alias("finish_credit"),
            sum_reciprocal_ranks("grid").alias("grid_credit"),
        )
        .filter(all_not_null("points_so_far"))
    )
