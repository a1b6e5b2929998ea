"""Tests for the models, evaluated on the held-out season."""

import shutil
from collections import defaultdict
from statistics import mean

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import functions as F
from lapledger.plans.models.race_order import (
    fit_pairwise_score,
    forecast_podium_probability,
    train_race_ranker,
)
from lapledger.plans.models.standings import forecast_constructor_standings
from lapledger.rules import ENTRY_KEY
from lapledger.runtime import run_concurrently
from lapledger.sources.tables import SOURCE_SCHEMAS
from tests.support import assert_same_rows, rows_of, query_expected_rows, table


@pytest.fixture(scope="module")
def sample(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def rewritten_ending(data_dir, tmp_path_factory):
    """Return paths to the small sample dataset and a copy with altered final results for the held-out season."""
    original_dir = data_dir / "sf0.001"
    modified_dir = tmp_path_factory.mktemp("rewritten")
    races = query_expected_rows(
        original_dir, "numbered_races", "race_id", "season", "race_count - season_ord"
    )
    final_race_ids = {
        race_id
        for race_id, season, races_remaining in races
        if season == 2024 and races_remaining == 1
    }
    changes = {
        "named_results": (
            lambda line: line["season"] >= 2024,
            {"position_text": "1", "outcome": "DNF"},
        ),
        "keyed_results": (
            lambda row: row["race_id"] in final_race_ids,
            {"finish_pos": 1, "position_order": 1, "points": 99},
        ),
    }
    for name in SOURCE_SCHEMAS.keys() - changes:
        shutil.copyfile(
            original_dir / f"{name}.parquet", modified_dir / f"{name}.parquet"
        )
    for name, (predicate, overrides) in changes.items():
        source = pyarrow.parquet.read_table(original_dir / f"{name}.parquet")
        records = [
            record | overrides if predicate(record) else record
            for record in source.to_pylist()
        ]
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(records, source.schema),
            modified_dir / f"{name}.parquet",
        )
    return str(original_dir), str(modified_dir)


def assert_sequential_ranks(rows, group_col, rank_col, sort_key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[group_col]].append(row)
    for members in groups.values():
        assert [row[rank_col] for row in sorted(members, key=sort_key)] == list(
            range(1, len(members) + 1)
        )


def test_ranker_ndcg_is_comparable_to_qualifying_baseline(spark, sample, out):
    ranked_df = train_race_ranker(spark, str(sample), out)
    entries = query_expected_rows(
        sample, "race_entries", *ENTRY_KEY, "position_order", "season"
    )
    assert rows_of(ranked_df, *ENTRY_KEY, "position_order") == [
        row[:3] for row in entries if row[3] == 2024
    ]
    rows = ranked_df.collect()
    assert_sequential_ranks(
        rows, "race_id", "predicted_rank", lambda row: (-row.score, row.driver_id)
    )

    race_ids = {row.race_id for row in rows}
    baseline_ndcg = dict(
        query_expected_rows(sample, "evaluate_race_rankings", "race_id", "ndcg_at_10")
    )
    metrics = spark.read.parquet(f"{out}/reports/ranker_quality").first()
    assert metrics.race_count == len(race_ids)
    assert metrics.ndcg_at_10 >= 0.95 * mean(
        baseline_ndcg[race_id] for race_id in race_ids
    )


def test_ranker_matches_pairwise_least_squares_fit(spark):
    cars = [
        (race, car, (car * 7 + race) % 5, car * car % 11 + race)
        for race in range(6)
        for car in range(race + 1)
    ]
    pairs = [
        (a[3] - b[3], (a[2] < b[2]) - (a[2] > b[2]))
        for a in cars
        for b in cars
        if a[0] == b[0]
    ]
    weight = sum(diff * outcome for diff, outcome in pairs) / sum(
        diff * diff for diff, _ in pairs
    )
    score = fit_pairwise_score(
        table(spark, "race_id int, driver_id int, position_order int, x double", cars),
        ("x",),
    )
    assert spark.range(1).select(F.lit(1.0).alias("x")).select(score).first()[
        0
    ] == pytest.approx(weight, rel=0.01)


def test_podium_probabilities_are_calibrated_and_beat_base_rate(spark, sample):
    forecast = rows_of(forecast_podium_probability(spark, str(sample)))
    entries = query_expected_rows(
        sample,
        "race_entries",
        *ENTRY_KEY,
        "(finish BETWEEN 1 AND 3)::INTEGER",
        "season",
    )
    assert [row[:3] for row in forecast] == [
        row[:3] for row in entries if row[3] == 2024
    ]
    assert all(0 <= probability <= 1 for *_, probability in forecast)
    assert abs(mean(probability - label for *_, label, probability in forecast)) < 0.03
    base_rate = mean(row[2] for row in entries if row[3] < 2024)
    brier_score = mean(
        (probability - label) ** 2 for *_, label, probability in forecast
    )
    assert brier_score < 0.9 * mean(
        (base_rate - label) ** 2 for *_, label, _ in forecast
    )


def test_standings_forecast_beats_points_to_date_baseline(spark, sample):
    forecast = forecast_constructor_standings(spark, str(sample)).collect()
    is_first_half = dict(
        query_expected_rows(
            sample, "numbered_races", "race_id", "season_ord < race_count // 2"
        )
    )
    points_to_date = defaultdict(float)
    final_points = defaultdict(float)
    columns = ("season", "race_id", "points", "series_id", "constructor_id")
    for season, race_id, points, *team_key in query_expected_rows(
        sample, "weekend_entries", *columns
    ):
        if season == 2024:
            final_points[tuple(team_key)] += points
            if is_first_half[race_id]:
                points_to_date[tuple(team_key)] += points
    assert {row[:2]: row.points_so_far for row in forecast} == points_to_date
    assert all(row.predicted_points >= row.points_so_far for row in forecast)
    mae = mean(abs(row.predicted_points - final_points[row[:2]]) for row in forecast)
    assert mae < 0.5 * mean(
        final_points[row[:2]] - row.points_so_far for row in forecast
    )
    assert_sequential_ranks(
        forecast,
        "series_id",
        "predicted_rank",
        lambda row: (-row.predicted_points, row.constructor_id),
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (train_race_ranker, (*ENTRY_KEY, "score")),
        (forecast_podium_probability, (*ENTRY_KEY, "podium_probability")),
        (
            forecast_constructor_standings,
            ("series_id", "constructor_id", "predicted_points"),
        ),
    ],
)
def test_held_out_results_do_not_leak_into_predictions(
    spark, rewritten_ending, job, columns
):
    def make_prediction_task(folder):
        return lambda: rows_of(job(spark, folder), *columns)

    original_rows, modified_rows = run_concurrently(
        spark, *map(make_prediction_task, rewritten_ending)
    )
    assert original_rows
    assert_same_rows(modified_rows, original_rows)
