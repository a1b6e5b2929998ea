"""Predict finishing order and podium probability from the keyed source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.operators.metrics import RANKING_METRICS, ranking_metrics
from lapledger.operators.ranking import with_positions, with_rank, with_group_aggregates
from lapledger.operators.ratings import fit_bradley_terry
from lapledger.plans.features.entries import race_entries
from lapledger.plans.features.history import DRIVER_FORM, TEAM_FORM, entries_with_form
from lapledger.plans.features.matrix import split_by_time
from lapledger.plans.models.fitting import as_vector, not_empty
from lapledger.rules import ENTRY_KEY, FIELD_SIZE, PODIUM_PLACES
from lapledger.runtime import materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, Tables

PRE_RACE_FEATURES = (
    "start_place",
    "log_start_place",
    "quali_place",
    "log_quali_place",
    DRIVER_FORM,
    TEAM_FORM,
)

# Grid and qualifying positions are nearly collinear; light regularization keeps their weights from cancelling out.
_RIDGE_PENALTY = 0.001


def build_pre_race_features(tables: Tables) -> DataFrame:
    """Return each entry with its result and non-null features that are available before the race starts.

    A pit-lane start counts as last. Missing grid and qualifying positions fall back to each other, then to driver form.
    """
    grid = F.when(F.col("grid") > 0, F.col("grid")).when(F.col("grid") == 0, FIELD_SIZE)
    positions = {
        "start_place": F.coalesce(grid, "quali_position", DRIVER_FORM),
        "quali_place": F.coalesce("quali_position", grid, DRIVER_FORM),
    }
    log_positions = {
        f"log_{name}": F.log(F.greatest(position, F.lit(1)))
        for name, position in positions.items()
    }
    entries = entries_with_form(tables).withColumns(positions | log_positions)
    return materialize(
        entries.select(
            *ENTRY_KEY,
            "season",
            "finish_position",
            "position_order",
            *PRE_RACE_FEATURES,
        )
    )


def fit_pairwise_score(
    training: DataFrame, feature_cols: Sequence[str] = PRE_RACE_FEATURES
) -> Column:
    """Fit weights with :func:`fit_pairwise_weights` and return the score expression."""
    return weighted_sum(
        fit_pairwise_weights(training, feature_cols),
        {name: F.col(name) for name in feature_cols},
    )


def weighted_sum(weights: Mapping[str, float], values: Mapping[str, Column]) -> Column:
    """Return the weighted sum of ``values`` as a column expression."""
    return sum(values[name] * weight for name, weight in weights.items())


def fit_pairwise_weights(
    training: DataFrame, feature_cols: Sequence[str]
) -> dict[str, float]:
    """Fit a linear ranker by pairwise least squares, so score differences predict which of two cars finishes ahead.

    Summed over all pairs in a race of n cars, the loss equals n times the squared error of regressing
    (cars beaten - cars lost to) / n on the features mean-centered per race (Pahikkala et al., "An
    efficient algorithm for learning to rank from preference graphs", 2009). This covers every pairwise
    comparison without generating the pairs.
    """
    ranked = with_rank(training, ["race_id"], "position_order", "from_back")
    ranked = with_rank(
        ranked.withColumn("lead", -F.col("position_order")),
        ["race_id"],
        "lead",
        "from_front",
    )
    means = {f"mean_{name}": F.avg(name) for name in feature_cols}
    examples = with_group_aggregates(
        ranked, ["race_id"], cars=F.count("*"), **means
    ).select(
        "cars",
        ((F.col("from_back") - F.col("from_front")) / F.col("cars")).alias("label"),
        as_vector([F.col(name) - F.col(f"mean_{name}") for name in feature_cols]).alias(
            "features"
        ),
    )
    regression = LinearRegression(
        weightCol="cars", fitIntercept=False, regParam=_RIDGE_PENALTY, solver="normal"
    )
    weights = regression.fit(not_empty(materialize(examples))).coefficients
    return dict(zip(feature_cols, weights.toArray().tolist()))


def fit_podium_model(
    training: DataFrame, feature_cols: Sequence[str]
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts whether ``finish_position`` is on the podium."""
    examples = training.select(
        _podium_label(), as_vector(feature_cols).alias("features")
    )
    return LogisticRegression(
        labelCol="on_podium", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(not_empty(examples))


def compute_ranking_metrics(ranked: DataFrame) -> DataFrame:
    """Return a single row with the race count and the mean of each ranking metric across races."""
    means = (F.avg(name).alias(name) for name in RANKING_METRICS)
    return ranking_metrics(ranked).agg(F.count("*").alias("race_count"), *means)


def train_race_ranker(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a pairwise ranker, rank the entries of the held-out season, and report ranking metrics."""
    training, test = split_by_time(
        build_pre_race_features(SourceFolder(spark, source_dir))
    )
    scored = test.select(
        *ENTRY_KEY, "position_order", fit_pairwise_score(training).alias("score")
    )
    ranked = with_predicted_and_actual_ranks(scored, F.desc("score"))
    OutputFolder(spark, output_dir).report(
        ranker_quality=compute_ranking_metrics(ranked)
    )
    return ranked.drop("actual_rank")


def evaluate_race_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute baseline ranking metrics per race, using the qualifying order as the prediction."""
    entries = race_entries(SourceFolder(spark, source_dir), qualifying=True)
    entries = materialize(
        entries.select(*ENTRY_KEY, "position_order", "quali_position")
    )
    return ranking_metrics(
        with_predicted_and_actual_ranks(entries, F.asc_nulls_last("quali_position"))
    )


def forecast_podium_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the podium probability of each entry in the held-out season using logistic regression."""
    training, test = split_by_time(
        build_pre_race_features(SourceFolder(spark, source_dir))
    )
    model = fit_podium_model(training, PRE_RACE_FEATURES)
    scored = model.transform(test.withColumn("features", as_vector(PRE_RACE_FEATURES)))
    return scored.select(
        *ENTRY_KEY,
        _podium_label(),
        vector_to_array("probability")[1].alias("podium_probability"),
    )


def driver_strength_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit Bradley-Terry driver ratings on all head-to-head finishes, adjusting for opponent strength."""
    finishes = race_entries(SourceFolder(spark, source_dir)).filter(
        all_not_null("finish_pos")
    )
    return fit_bradley_terry(materialize(finishes.select(*ENTRY_KEY, "finish_pos")))


def with_predicted_and_actual_ranks(
    entries: DataFrame, predicted_order: Column
) -> DataFrame:
    """Add ``predicted_rank`` (sorted by ``predicted_order``) and ``actual_rank`` within each race."""
    sort_orders = {
        "predicted_rank": [predicted_order, "driver_id"],
        "actual_rank": ["position_order", "driver_id"],
    }
    return with_positions(entries, ["race_id"], **sort_orders)


def _podium_label() -> Column:
    return (
        F.col("finish_position")
        .between(1, PODIUM_PLACES)
        .cast("int")
        .alias("on_podium")
    )
