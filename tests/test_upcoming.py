"""Tests for upcoming race predictions and the decomposition of results into driver, car and circuit effects."""

import shutil
from collections import defaultdict

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lapledger.plans.features.entries import race_entries
from lapledger.plans.features.pre_race import ranker_features
from lapledger.plans.models.contributions import driver_car_circuit_effects
from lapledger.plans.models.race_order import (
    with_predicted_and_actual_ranks,
    compute_ranking_metrics,
)
from lapledger.plans.models.upcoming import (
    MODEL_FOLDER,
    RaceModels,
    build_model_inputs,
    predict_upcoming_races,
)
from lapledger.rules import ENTRY_KEY
from lapledger.runtime import materialize
from lapledger.sources.tables import SourceFolder
from tests.support import (
    assert_same_rows,
    rows_of,
    query_expected_rows,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def withheld(spark, data_dir, tmp_path_factory):
    """Hold out main-race results for odd rounds of 2024; return the source dir, output dir and predictions."""
    source_dir = tmp_path_factory.mktemp("withheld")
    output_dir = str(tmp_path_factory.mktemp("predicted"))
    for table_name in ("races", "keyed_qualifying"):
        shutil.copyfile(
            data_dir / f"sf0.01/{table_name}.parquet",
            source_dir / f"{table_name}.parquet",
        )
    races = pq.read_table(source_dir / "races.parquet").to_pylist()
    holdout_race_ids = [
        race["race_id"]
        for race in races
        if race["season"] == 2024 and race["round_no"] % 2
    ]
    is_holdout = pc.field("race_id").isin(holdout_race_ids) & (
        pc.field("session_type") == "race"
    )
    results = pq.read_table(data_dir / "sf0.01/keyed_results.parquet").filter(
        ~is_holdout
    )
    pq.write_table(results, source_dir / "keyed_results.parquet")
    return (
        str(source_dir),
        output_dir,
        predict_upcoming_races(spark, str(source_dir), output_dir),
    )


def test_holdout_predictions_are_comparable_to_qualifying_baseline_and_beat_chance(
    spark, data_dir, withheld
):
    _, output_dir, predictions_df = withheld
    entries_df = race_entries(SourceFolder(spark, data_dir / "sf0.01"))
    entries_df = entries_df.select(*ENTRY_KEY, "position_order", "finish_position")
    eval_df = materialize(predictions_df.join(entries_df, list(ENTRY_KEY)))
    sort_orders = (F.col("predicted_rank"), F.asc_nulls_last("quali_position"))
    model_metrics, baseline_metrics = (
        compute_ranking_metrics(with_predicted_and_actual_ranks(eval_df, order)).first()
        for order in sort_orders
    )
    assert (
        model_metrics.race_count >= 50
        and model_metrics.ndcg_at_10 >= 0.98 * baseline_metrics.ndcg_at_10
    )
    podium_error = F.col("podium_probability") - (F.col("finish_position") <= 3).cast(
        "int"
    )
    assert eval_df.agg(F.avg(podium_error**2)).first()[0] < 0.8 * 0.15 * 0.85
    assert (
        read_stored_rows(
            spark, f"{output_dir}/reports/upcoming_ranker_quality", "spearman"
        )[0][0]
        > 0.5
    )


def test_predictions_match_with_and_without_race_results(spark, data_dir, withheld):
    _, output_dir, predictions_df = withheld
    tables = SourceFolder(spark, data_dir / "sf0.01")
    features_df = materialize(ranker_features(tables).filter("season = 2024"))
    first_round_df = features_df.join(
        tables["races"].filter("round_no = 1"), "race_id", "left_semi"
    )
    complete_qualifying_df = first_round_df.join(
        first_round_df.filter("participated_q2 IS NULL"), "race_id", "left_anti"
    )
    with_results_df = RaceModels.load(spark, f"{output_dir}/{MODEL_FOLDER}").predict(
        build_model_inputs(complete_qualifying_df)
    )
    without_results_df = predictions_df.join(
        complete_qualifying_df, "race_id", "left_semi"
    )
    columns = (*ENTRY_KEY, "score", "podium_probability")
    expected = rows_of(with_results_df, *columns)
    assert len(expected) >= 40
    assert_same_rows(rows_of(without_results_df, *columns), expected)


def test_saved_models_rank_new_drivers_with_missing_features_without_training_data(
    spark, league, withheld
):
    race_id = league.add_race(1, 2026, 1)
    for driver_id, position in ((4, None), (3, None), (2, 20), (1, 1)):
        league.add(
            "keyed_qualifying",
            race_id=race_id,
            driver_id=driver_id,
            constructor_id=1,
            quali_pos=position,
        )
    predictions_df = predict_upcoming_races(
        spark, league.save(), model_dir=f"{withheld[1]}/{MODEL_FOLDER}"
    )
    assert rows_of(predictions_df, "predicted_rank", "driver_id") == [
        (1, 1),
        (2, 3),
        (3, 4),
        (4, 2),
    ]
    assert predictions_df.filter("podium_probability BETWEEN 0 AND 1").count() == 4


def test_effects_minimize_l2_regularized_loss(spark, data_dir):
    effects = {
        row[:3]: row[3:]
        for row in rows_of(driver_car_circuit_effects(spark, str(data_dir / "sf0.001")))
    }
    entries = query_expected_rows(
        data_dir / "sf0.001",
        "race_entries",
        "driver_id, constructor_id, season, circuit_id, finish",
    )
    mean_finish = sum(entry[-1] for entry in entries) / len(entries)
    residuals = defaultdict(list)
    for driver_id, constructor_id, season, circuit_id, finish in entries:
        effect_keys = [
            ("driver", driver_id, 0),
            ("car", constructor_id, season),
            ("circuit", driver_id, circuit_id),
        ]
        for effect_key in effect_keys:
            residuals[effect_key].append(
                mean_finish - sum(effects[key][1] for key in effect_keys) - finish
            )
    assert {key: len(values) for key, values in residuals.items()} == {
        key: row[0] for key, row in effects.items()
    }
    assert all(
        abs(sum(residuals[key]) - 10 * coef) <= 0.01 * (count + 10)
        for key, (count, coef) in effects.items()
    )


def test_effects_are_empty_for_empty_input(spark, league):
    assert driver_car_circuit_effects(spark, league.save()).isEmpty()
