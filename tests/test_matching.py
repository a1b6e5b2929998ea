"""Tests for operators that avoid all-pairs comparisons, checked against brute-force implementations."""

import random
from collections import Counter
from itertools import combinations, permutations, product

import pytest

from lapledger.operators.components import connected_components
from lapledger.operators.fuzzy import find_fuzzy_matches
from lapledger.operators.pairs import pair_within_groups
from lapledger.operators.ratings import fit_bradley_terry, meeting_levels
from lapledger.plans.identity.lineage import team_name_lineage
from lapledger.plans.models.race_order import driver_strength_ratings
from tests.support import sort_rows, rows_of, query_expected_rows, table


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right, start=1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (left_char != right_char),
                )
            )
    return costs[-1]


def test_fuzzy_matching_agrees_with_brute_force(spark):
    rng = random.Random(8)

    def add_typos(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "ø"])
                + text[index + rng.randrange(2) :]
            )
        return text

    candidates = {
        "".join(rng.choices("abø ", k=length))
        for length in [*range(20), 33]
        for _ in range(3)
    }
    queries = {add_typos(text) for text in sorted(candidates) for _ in range(8)}
    distances = (
        (query, text, edit_distance(query, text))
        for query, text in product(queries, candidates)
    )
    matches_df = find_fuzzy_matches(
        table(spark, "q string", zip(queries)),
        "q",
        table(spark, "k string", zip(candidates)),
        "k",
    )
    assert rows_of(matches_df) == sort_rows(
        match for match in distances if match[2] <= 2
    )


def test_fuzzy_matching_does_not_truncate_long_strings(spark):
    text = "abcdefg" * 500
    queries_df = table(spark, "q string", [("x" + text[1:-1],), (text[:-3] + "xyz",)])
    matches_df = find_fuzzy_matches(
        queries_df, "q", table(spark, "k string", [(text,)]), "k"
    )
    assert rows_of(matches_df, "q", "edit_distance") == [("x" + text[1:-1], 2)]


def test_connected_components_handles_long_chains_and_cycles(spark):
    chain = random.Random(1).sample(range(-5_000, 100), 5_100)
    edges = [
        *zip(chain, chain[1:]),
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (300, 300),
    ]
    components_df = connected_components(table(spark, "a int, b int", edges))
    assert rows_of(components_df) == [
        *((node, -5_000) for node in range(-4_999, 100)),
        (201, 200),
        (202, 200),
    ]


def test_placeholder_driver_name_does_not_link_teams(spark, league):
    lineups = {
        2020: {"Old": ["Ann", "Bo"], "Solo": ["Cy", "TBA"], "Early": ["Di", "TBA"]},
        2021: {"Middle": ["ANN ", "Bö"], "Other": ["Ed", "TBA"], "Late": ["Di", "TBA"]},
        2022: {"New": ["Ann", "Bo", None, "TBA"]},
        2024: {"Revived": ["Ann", "Bo"]},
    }
    roster_rows = (
        (season, team, name)
        for season, teams in lineups.items()
        for team in teams
        for name in teams[team]
    )
    for line_no, (season, team, name) in enumerate(roster_rows):
        league.add(
            "season_drivers",
            series_id=1,
            season=season,
            line_no=line_no,
            driver_name=name,
            team=team,
        )
    lineages = dict(rows_of(team_name_lineage(spark, league.save()), "team", "lineage"))
    renamed = {team: lineage for team, lineage in lineages.items() if team != lineage}
    assert renamed == {"Middle": "Old", "New": "Old", "Late": "Early"}


@pytest.mark.parametrize("tile_size", [3, 256])
def test_pair_within_groups_emits_each_pair_once(spark, tile_size):
    groups = {1: range(1), 2: range(2), 3: range(17)}
    members_df = table(
        spark,
        "g int, m int",
        [(group, member) for group in groups for member in groups[group]],
    )
    expected = [
        (group, *pair) for group in groups for pair in combinations(groups[group], 2)
    ]
    assert rows_of(pair_within_groups(members_df, ["g"], "m", tile_size)) == expected


def assert_ratings_fit(ratings, finishes):
    """Enumerate all pairwise comparisons and assert that each driver's wins match those the ratings predict."""
    strengths = {driver: strength for driver, _, _, strength in ratings}
    comparisons = Counter()
    wins = Counter()
    expected_wins = Counter()
    for (race_a, driver_a, position_a), (race_b, driver_b, position_b) in permutations(
        finishes, 2
    ):
        if race_a == race_b and position_a != position_b:
            comparisons[driver_a] += 1
            wins[driver_a] += position_a < position_b
            expected_wins[driver_a] += strengths[driver_a] / (
                strengths[driver_a] + strengths[driver_b]
            )
    assert [row[:3] for row in ratings] == [
        (driver, comparisons[driver], wins[driver]) for driver in sorted(comparisons)
    ]
    for driver, strength in strengths.items():
        assert expected_wins[driver] + 2 * strength / (strength + 1) == pytest.approx(
            wins[driver] + 1, rel=0.01
        )


def test_ratings_handle_ties_unbeaten_drivers_and_single_car_races(spark):
    one_sided = [(race, driver, driver) for race in range(100) for driver in (1, 2)]
    tied = [
        (200, 3, 1),
        (200, 4, 1),
        (200, 5, 0),
        (200, 2, 7),
        (201, 6, 1),
        (201, 7, 1),
        (202, 8, 1),
    ]
    ratings_df = fit_bradley_terry(
        table(
            spark, "race_id bigint, driver_id bigint, finish_pos int", one_sided + tied
        )
    )
    assert_ratings_fit(rows_of(ratings_df), one_sided + tied)


def test_ratings_converge_with_constant_finishing_order(spark):
    finishes = [(race, driver, driver) for race in range(30) for driver in range(9)]
    ratings_df = fit_bradley_terry(
        table(spark, "race_id bigint, driver_id bigint, finish_pos int", finishes)
    )
    assert_ratings_fit(rows_of(ratings_df), finishes)


def test_ratings_fit_sample_data(spark, data_dir):
    source_dir = data_dir / "sf0.001"
    entries = query_expected_rows(
        source_dir, "race_entries", "race_id", "driver_id", "finish_pos"
    )
    finishes = [entry for entry in entries if entry[2] is not None]
    assert_ratings_fit(
        rows_of(driver_strength_ratings(spark, str(source_dir))), finishes
    )


def test_ratings_use_histograms_only_for_large_races(spark, monkeypatch):
    small_race_finishes = [
        (race, driver, (driver + race) % 4)
        for race in (-257, -1, 1, 255, 257)
        for driver in range(5)
    ]
    finishes = small_race_finishes + [
        (race, driver, (driver + race) % 3) for race in (7, 8) for driver in range(300)
    ]
    histogram_races = set()

    def meeting_levels_spy(levels_df, *args, **kwargs):
        histogram_races.update(
            rows_of(levels_df, "race_id") if not histogram_races else ()
        )
        return meeting_levels(levels_df, *args, **kwargs)

    monkeypatch.setattr(
        "lapledger.operators.ratings.meeting_levels", meeting_levels_spy
    )
    ratings_df = fit_bradley_terry(
        table(spark, "race_id bigint, driver_id bigint, finish_pos int", finishes)
    )
    assert_ratings_fit(rows_of(ratings_df), finishes)
    assert histogram_races == {(7,), (8,)}
