"""Predict upcoming races after qualifying, using saved models that exclude grid position."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.lap_times import SEGMENTS
from lapledger.operators.joins import anti_join
from lapledger.operators.ranking import with_positions, with_group_aggregates
from lapledger.plans.features.history import DRIVER_FORM
from lapledger.plans.features.matrix import split_by_time
from lapledger.plans.features.pre_race import MEAN_FINISH_COLUMNS, ranker_features
from lapledger.plans.models.race_order import (
    fit_pairwise_weights,
    fit_podium_model,
    with_predicted_and_actual_ranks,
    compute_ranking_metrics,
    weighted_sum,
)
from lapledger.rules import ENTRY_KEY
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, create_inline_table
from lapledger.sources.versions import Versions

MODEL_FOLDER = "race_models"

# Clipping threshold for log(lap time / session median). Larger gaps reflect incidents or typos rather than pace.
_MAX_RELATIVE_GAP = 0.03
_GAP_COLUMNS = tuple(f"{segment}_gap" for segment in SEGMENTS)
_INPUT_COLUMNS = (
    "place",
    "log_place",
    "participated_q2",
    "participated_q3",
    *_GAP_COLUMNS,
    *MEAN_FINISH_COLUMNS,
    "points_share",
)
_INTERCEPT = "intercept"
_MODEL_SCHEMA = (
    "input string, fill_value double, ranker_weight double, podium_weight double"
)


@dataclass(frozen=True)
class RaceModels:
    """A linear ranker and a logistic podium model over :func:`build_model_inputs`, with their imputation values."""

    fill_values: Mapping[str, float]
    ranker_weights: Mapping[str, float]
    podium_weights: Mapping[str, float]
    podium_intercept: float

    @classmethod
    def fit(cls, training: DataFrame) -> RaceModels:
        """Fit both models on rows that have a result, imputing missing inputs with their training means."""
        means = (
            training.agg(
                *(F.round(F.avg(name), 9).alias(name) for name in _INPUT_COLUMNS)
            )
            .first()
            .asDict()
        )
        fill_values = {name: mean or 0.0 for name, mean in means.items()}
        imputed = training.withColumns(_filled(fill_values))
        ranker_weights, podium_model = run_concurrently(
            training.sparkSession,
            lambda: fit_pairwise_weights(imputed, _INPUT_COLUMNS),
            lambda: fit_podium_model(imputed, _INPUT_COLUMNS),
        )
        return cls(
            fill_values,
            ranker_weights,
            dict(zip(_INPUT_COLUMNS, podium_model.coefficients.toArray().tolist())),
            podium_model.intercept,
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> RaceModels:
        """Load the latest fully written model version."""
        versions = Versions(spark, model_dir).finished()
        if not versions:
            raise FileNotFoundError(f"No saved model in {model_dir}")
        rows_by_input = {
            row.input: row
            for row in spark.read.schema(_MODEL_SCHEMA)
            .parquet(versions[-1].path)
            .collect()
        }
        columns = (
            {name: rows_by_input[name][col_index] for name in _INPUT_COLUMNS}
            for col_index in range(1, 4)
        )
        return cls(*columns, rows_by_input[_INTERCEPT].podium_weight)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save both models and the imputation values as a new version, in a table with one row per input."""
        columns = dict(
            zip(("fill_value", "ranker_weight", "podium_weight"), astuple(self))
        )
        records = [
            {"input": name}
            | {column: values[name] for column, values in columns.items()}
            for name in _INPUT_COLUMNS
        ]
        records.append({"input": _INTERCEPT, "podium_weight": self.podium_intercept})
        with Versions(spark, model_dir).writing() as version_path:
            create_inline_table(spark, records, _MODEL_SCHEMA).coalesce(
                1
            ).write.parquet(version_path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (higher means a better expected finish) and ``podium_probability`` columns."""
        imputed_inputs = _filled(self.fill_values)
        log_odds = (
            weighted_sum(self.podium_weights, imputed_inputs) + self.podium_intercept
        )
        score = weighted_sum(self.ranker_weights, imputed_inputs)
        return df.withColumns(
            {"score": score, "podium_probability": 1 / (1 + F.exp(-log_odds))}
        )


def build_model_inputs(features: DataFrame) -> DataFrame:
    """Normalize lap times and points within each race so the ranker features are comparable across races."""
    lap_times = {
        gap_col: F.col(f"{segment}_time_sec")
        for gap_col, segment in zip(_GAP_COLUMNS, SEGMENTS)
    }
    medians = {
        gap_col: F.percentile_approx(lap_time, 0.5)
        for gap_col, lap_time in lap_times.items()
    }
    with_race_stats = with_group_aggregates(
        features, ["race_id"], **medians, most_points=F.max(F.abs("points_before"))
    )

    def clip_gap(gap: Column) -> Column:
        return F.signum(gap) * F.least(F.abs(gap), F.lit(_MAX_RELATIVE_GAP))

    position = F.coalesce("quali_position", DRIVER_FORM)
    return with_race_stats.withColumns(
        {
            gap_col: clip_gap(F.log(F.try_divide(lap_time, gap_col)))
            for gap_col, lap_time in lap_times.items()
        }
        | {
            "place": position,
            "log_place": F.log(F.greatest(position, F.lit(1))),
            "circuit_avg_finish": F.coalesce("circuit_avg_finish", "career_avg_finish"),
            "points_share": F.try_divide("points_before", "most_points"),
        }
    )


def predict_upcoming_races(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the predicted finishing order and podium probabilities for races with qualifying data but no result.

    If ``model_dir`` is given, its models are used without retraining. Otherwise, models are fitted on the training
    seasons and saved as ``race_models`` in the output folder. Ranking metrics are reported for the held-out season.
    """
    output = OutputFolder(spark, output_dir)
    inputs = materialize(
        build_model_inputs(
            materialize(ranker_features(SourceFolder(spark, source_dir)).drop("grid"))
        )
    )
    labeled = inputs.filter(all_not_null("position_order"))
    training, test = split_by_time(labeled)
    model_path = model_dir or output.path_of(MODEL_FOLDER)
    if not model_dir:
        RaceModels.fit(training).save(spark, model_path)
    models = RaceModels.load(spark, model_path)

    def write_predictions() -> DataFrame:
        upcoming = models.predict(
            anti_join(inputs.filter(F.isnull("position_order")), labeled, ["race_id"])
        )
        ranked = with_positions(
            upcoming, ["race_id"], predicted_rank=[F.desc("score"), "driver_id"]
        )
        columns = (
            *ENTRY_KEY,
            "quali_position",
            "score",
            "predicted_rank",
            "podium_probability",
        )
        return output.write("upcoming_predictions", ranked.select(*columns))

    def report_metrics() -> None:
        scored = models.predict(test).select(*ENTRY_KEY, "position_order", "score")
        output.report(
            upcoming_ranker_quality=compute_ranking_metrics(
                with_predicted_and_actual_ranks(scored, F.desc("score"))
            )
        )

    return run_concurrently(spark, write_predictions, report_metrics)[0]


def _filled(fill_values: Mapping[str, float]) -> dict[str, Column]:
    return {
        name: F.coalesce(name, F.lit(fill_value))
        for name, fill_value in fill_values.items()
    }
