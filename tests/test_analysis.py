"""Tests for season and circuit statistics, using cases small enough to verify by hand."""

from math import log2
from lapledger.plans.analysis.circuits import circuit_overtaking
from lapledger.plans.analysis.seasons import (
    driver_season_performance,
    team_season_trends,
    teammate_head_to_head,
)
from lapledger.plans.analysis.strategy import team_strategy_patterns
from lapledger.rules import SEASON_KEY
from tests.support import rows_of, table


def test_overtaking_excludes_pit_lane_starts_and_has_null_correlation_for_constant_grid(
    spark, league
):
    for round_no, (grid, finish_pos) in enumerate(
        [(3, 1), (3, 7), (0, 1), (None, 1), (5, None)], start=1
    ):
        league.add_result(league.add_race(1, 2024, round_no), 1, finish_pos, grid=grid)
    assert rows_of(circuit_overtaking(spark, league.save()).drop("circuit_id")) == [
        (2, 2, 3.0, 0.5, None)
    ]


def test_season_totals_include_sprint_points_and_ties_share_rank(
    spark, league, any_window_size
):
    race_id = league.add_race(1, 2024, 1)
    league.add_result(race_id, 1, 1, points=0.1)
    league.add_result(race_id, 1, 9, points=0.2, session_type="sprint")
    league.add_result(race_id, 2, 1, points=0.3, session_type="sprint")
    league.add_result(race_id, 3, 2, points=18.0)
    league.add_result(race_id, 3, None, points=0.0)
    assert rows_of(
        driver_season_performance(spark, league.save()).drop(*SEASON_KEY)
    ) == [
        (1, 0.3, 1, 1, 1, 1.0, 1),
        (2, 0.3, 0, 0, 0, None, 1),
        (3, 0.0, 1, 0, 0, 21.0, 3),
    ]


def test_team_trends_require_consecutive_seasons(spark, league):
    for season, finish_pos, points in [
        (2020, 5, 10.0),
        (2021, 2, 18.0),
        (2023, 1, 25.0),
    ]:
        league.add_result(league.add_race(1, season, 1), 1, finish_pos, points=points)
    trends = rows_of(
        team_season_trends(spark, league.save()),
        "season",
        "points_change",
        "avg_finish_change",
    )
    assert trends == [(2020, None, None), (2021, 8.0, -3.0), (2023, None, None)]


def test_ties_and_missing_qualifying_count_for_neither_teammate(spark, league):
    race_id = league.add_race(1, 2024, 1)
    for driver_id, finish_pos, quali_pos in [(1, None, 4), (2, None, 2), (3, 6, None)]:
        league.add_result(race_id, driver_id, finish_pos, constructor_id=1)
        league.add(
            "keyed_qualifying",
            race_id=race_id,
            driver_id=driver_id,
            quali_pos=quali_pos,
        )
    head_to_head_df = teammate_head_to_head(spark, league.save()).drop(
        *SEASON_KEY, "constructor_id"
    )
    assert rows_of(head_to_head_df) == [
        (1, 2, 1, 0, 0, 0, 1),
        (1, 3, 1, 0, 1, 0, 0),
        (2, 3, 1, 0, 1, 0, 0),
    ]


def test_strategy_reports_frequent_team_patterns_and_excludes_rare_ones(spark, league):
    for round_no in range(1, 5):
        race_id = league.add_race(1, 2024, round_no)
        league.add_result(
            race_id, 1, 2, constructor_id=1, grid=1, fastest_lap_speed=190.0
        )
        league.add_result(
            race_id,
            2,
            1 if round_no < 4 else None,
            constructor_id=2,
            grid=9,
            fastest_lap_speed=200.0,
        )
        for driver_id in (1, 2):
            league.add(
                "keyed_qualifying",
                race_id=race_id,
                driver_id=driver_id,
                quali_pos=driver_id,
            )
    patterns_df = team_strategy_patterns(spark, league.save())
    assert rows_of(
        patterns_df,
        "constructor_id",
        "start_style",
        "setup_bias",
        "race_shape",
        "team_share",
        "lift",
    ) == [
        (1, "as_qualified", "one_lap_pace", "hold", 1.0, 2.0),
        (2, "grid_penalty", "race_pace", "charge", 0.75, 2.0),
    ]
