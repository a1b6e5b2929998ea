"""Tests for identity resolution and corrections, including the jobs' output tables and reports."""

from lapledger.plans.calendar.tracks import map_races_to_tracks
from lapledger.plans.cleaning.keyed import (
    disqualify_and_rerank,
    prune_keyed_source,
    split_qualifying_by_season,
)
from lapledger.plans.cleaning.named import insert_missing_entries
from lapledger.plans.identity.drivers import resolve_driver_ids
from lapledger.plans.identity.rosters import (
    build_season_rosters,
    extend_driver_dimension,
    standardize_teams,
)
from lapledger.plans.quality.repairs import suggest_missing_entries
from tests.league import make_driver_name, make_race_id
from tests.support import sort_rows, rows_of, read_stored_rows


def test_overrides_apply_only_to_unresolved_names_and_ambiguous_names_get_no_id(
    spark, league, out
):
    for driver_id, forename, surname in [
        (1, "Ána", "Reed"),
        (2, "Bo", "Twin"),
        (3, "Bö", "Twin"),
        (4, None, "Solo"),
    ]:
        league.add("drivers", driver_id=driver_id, forename=forename, surname=surname)
    for name, driver_id in [
        ("Ana Reed", 9),
        ("Ana Red", 8),
        (" ANA RED\t", 1),
        ("bö twin", 3),
    ]:
        league.add(
            "corrections", fix_kind="driver_id", driver_name=name, driver_id=driver_id
        )
    expected = [
        ("ana reed ", 1, "name"),
        ("Ana Red", 1, "correction"),
        ("Bö Twin", 3, "correction"),
        ("Bo Twin", None, "ambiguous"),
        ("Bo Twin", None, "ambiguous"),
        ("Solo", None, "unmatched"),
        (None, None, "unmatched"),
    ]
    for line_no, (name, _, _) in [*enumerate(expected)] * 2:
        league.add_line(line_no, driver_name=name)
    resolved_df = resolve_driver_ids(spark, league.save(), out)
    assert rows_of(resolved_df, "driver_name", "driver_id", "match_kind") == sort_rows(
        expected
    )
    assert read_stored_rows(spark, f"{out}/reports/unresolved_names") == [
        (None, "unmatched", 1),
        ("Bo Twin", "ambiguous", 2),
        ("Solo", "unmatched", 1),
    ]


def test_last_roster_row_takes_precedence_and_new_drivers_get_stable_ids(
    spark, league, out
):
    league.add_drivers()
    league.add_season(1, 2024)
    appended_rows = [
        (make_driver_name(1), "Moved"),
        (make_driver_name(2), None),
        ("New B", "X"),
        ("new a", "X"),
    ]
    for line_no, (name, team) in enumerate(appended_rows, start=30):
        league.add(
            "season_drivers",
            series_id=1,
            season=2024,
            line_no=line_no,
            driver_name=name,
            team=team,
        )
    league.add("corrections", fix_kind="driver_id", driver_name="By Hand", driver_id=50)
    source = league.save()

    teams = dict(rows_of(standardize_teams(spark, source, out), "driver_id", "team"))
    assert (teams[1], teams[2], teams[3]) == ("Moved", None, "Team 2")
    assert read_stored_rows(spark, f"{out}/reports/lines_without_team") == [
        (1, 2024, 2)
    ]

    build_season_rosters(spark, source, out)
    assert read_stored_rows(spark, f"{out}/reports/rosters_unresolved", "line_no") == [
        (32,),
        (33,),
    ]
    for _ in range(2):
        extend_driver_dimension(spark, source, out)
        new_drivers = read_stored_rows(spark, f"{out}/extended_drivers")[20:]
        assert new_drivers == [
            (50, "By Hand", "correction"),
            (51, "new a", "new"),
            (52, "New B", "new"),
        ]


def test_inline_inserts_are_ordered_after_stored_inserts(spark, league):
    sheet_key = {"series_id": 1, "season": 2024}
    league.add_line(2, driver_name="first")
    league.add_line(5, driver_name="second")
    league.add(
        "corrections",
        fix_kind="insert",
        correction_id=9,
        **sheet_key,
        line_no=5,
        driver_name="stored",
    )
    inline_inserts = [
        {**sheet_key, "line_no": 99, "driver_name": "appended"},
        {**sheet_key, "line_no": 5, "driver_name": "inline"},
        {**sheet_key, "driver_name": "no place"},
        {**sheet_key, "season": 1999, "line_no": 1, "driver_name": "no sheet"},
    ]
    df = insert_missing_entries(spark, league.save(), inline_inserts=inline_inserts)
    assert rows_of(df, "row_ord", "driver_name") == [
        *enumerate(["first", "stored", "inline", "second", "appended"])
    ]


def test_disqualification_reranks_remaining_rows_and_reports_invalid_corrections(
    spark, league, out
):
    for position in (1, 2, 3, 3, 4, None):
        league.add(
            "keyed_qualifying", race_id=1, driver_id=1, quali_pos=position, q1="1:20.0"
        )
    league.add("keyed_qualifying", race_id=2, driver_id=1, quali_pos=9, q1="\\N")
    for qualify_id in (3, 1, 1, 6, 77):
        league.add("corrections", fix_kind="disqualify", qualify_id=qualify_id)
    corrected = rows_of(
        disqualify_and_rerank(spark, league.save(), out),
        "qualify_id",
        "position_text",
        "q1",
    )
    assert [position for _, position, _ in corrected] == [
        "DQ",
        "1",
        "DQ",
        "2",
        "2",
        None,
        "9",
    ]
    assert [qualify_id for qualify_id, _, q1 in corrected if q1 is None] == [1, 3]
    unusable = read_stored_rows(
        spark, f"{out}/reports/unusable_disqualifications", "qualify_id", "reason"
    )
    assert unusable == [(6, "no_position"), (77, "no_such_row")]


def test_pruning_rerun_overwrites_all_three_tables(spark, league, out):
    league.add_drivers()
    for season, driver_id in [(2017, 1), (2018, 2), (2025, 99), (2026, 4)]:
        league.add_result(league.add_race(1, season, 1), driver_id, 1)
    prune_keyed_source(spark, league.save(), out, first_season=2000, last_season=2030)
    prune_keyed_source(spark, league.save(), out)
    assert read_stored_rows(spark, f"{out}/kept_races", "season") == [(2018,), (2025,)]
    assert read_stored_rows(spark, f"{out}/kept_results", "driver_id") == [(2,), (99,)]
    assert read_stored_rows(spark, f"{out}/kept_drivers", "driver_id") == [(2,)]


def test_inconsistent_seasons_are_rejected_and_reported(spark, league, out):
    league.add_season(1, 2023)
    league.add_season(1, 2024, ["Alder", "Alder"])
    league.remove("keyed_qualifying", race_id=make_race_id(1, 2024, 2))
    split_qualifying_by_season(spark, league.save(), out)
    assert (
        read_stored_rows(spark, f"{out}/season_qualifying", "season") == [(2023,)] * 40
    )
    assert read_stored_rows(spark, f"{out}/reports/races_missing_qualifying") == [
        (1, 2024, make_race_id(1, 2024, 2))
    ]
    map_races_to_tracks(spark, league.save(), out)
    assert read_stored_rows(spark, f"{out}/reports/uneven_track_lists") == [
        (1, 2024, 2, 1)
    ]


def test_suggested_inserts_restore_missing_rows(spark, league):
    league.add_drivers()
    league.add_season(1, 2024)
    league.remove("named_results", line_no=107)
    league.remove("named_results", line_no=220)
    suggestions = [
        row.asDict() for row in suggest_missing_entries(spark, league.save()).collect()
    ]
    repaired_df = insert_missing_entries(
        spark, league.save(), inline_inserts=suggestions
    )
    expected = [
        (track, str(position))
        for track in ("Alder", "Birchwood")
        for position in range(1, 21)
    ]
    assert [
        row[1:] for row in rows_of(repaired_df, "row_ord", "track", "position_text")
    ] == expected
