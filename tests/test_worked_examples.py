"""Run jobs on small synthetic leagues and compare the output with hand-calculated expected rows."""

import pytest

from lapledger.catalog import all_jobs
from tests.league import League, make_driver_name, make_race_id, make_weather_json
from tests.support import assert_same_rows, sort_rows, rows_of

pytestmark = pytest.mark.usefixtures("few_partitions")

ALDER, BIRCHWOOD, CEDAR = (make_race_id(1, 2024, round_no) for round_no in (1, 2, 3))


def check(spark, source_dir, job, columns, expected, where="true"):
    result_df = all_jobs()[job](spark, source_dir).filter(where)
    assert_same_rows(rows_of(result_df, *columns.split()), sort_rows(expected))


def test_validation_counts_each_injected_error_once(spark, league):
    league.add_drivers()
    league.add(
        "drivers", driver_id=21, driver_ref="ref", forename="Zoe", surname="Number21"
    )
    for series_id in range(1, 10):
        league.add_season(series_id, 2024, ["Alder"])
    league.remove("named_qualifying", series_id=2, line_no=120)
    for line_no in (119, 120):
        league.remove("named_qualifying", series_id=3, line_no=line_no)
    league.add(
        "season_drivers",
        series_id=4,
        season=2024,
        line_no=21,
        driver_name=make_driver_name(21),
        team="Team 11",
    )
    league.add_line(
        121,
        "named_qualifying",
        series_id=4,
        track="Alder",
        driver_name=make_driver_name(21),
    )
    league.add_line(
        121,
        "named_qualifying",
        series_id=5,
        track="Alder",
        driver_name=make_driver_name(1),
    )
    league.change(
        "named_qualifying", {"driver_name": "Nobody"}, series_id=6, line_no=101
    )
    league.remove("season_drivers", series_id=6, line_no=2)
    league.change("named_qualifying", {"q3": "1:20.0"}, series_id=7, line_no=101)
    league.change("named_qualifying", {"track": None}, series_id=8)
    league.remove("races", series_id=9)
    source_dir = league.save()

    report_df = all_jobs()["validate_standard_tables"](spark, source_dir)
    assert rows_of(
        report_df.filter("dataset = 'race_qualifying'").drop("dataset", "season")
    ) == [
        (1, 20, 0, 0, 0, 0, 0, 20, 20, 0, True),
        (2, 19, 0, 0, 0, 0, 0, 19, 19, 0, True),
        (3, 18, 0, 0, 0, 0, 0, 18, 18, 0, False),
        (4, 21, 0, 0, 0, 0, 0, 21, 21, 0, False),
        (5, 21, 0, 0, 0, 0, 1, 20, 20, 0, False),
        (6, 20, 0, 1, 2, 0, 0, 19, 19, 0, False),
        (7, 20, 0, 0, 0, 0, 0, 20, 20, 1, False),
        (8, 20, 0, 0, 0, 20, 0, 20, 20, 0, False),
        (9, 20, 20, 0, 0, 0, 0, None, None, 0, False),
    ]
    failed_results_df = report_df.filter("dataset = 'race_results' AND NOT passed")
    assert rows_of(failed_results_df, "series_id", "null_race_id", "null_team") == [
        (6, 0, 1),
        (9, 20, 0),
    ]
    expected_scores = [
        (
            "race_qualifying",
            2024,
            2024,
            9,
            2,
            8,
            179,
            1 - 43 / 716,
            1 - 1 / 179,
            1 - 1 / 179,
        ),
        ("race_results", 2024, 2024, 9, 7, 8, 180, 1 - 21 / 720, 1.0, 1.0),
    ]
    check(spark, source_dir, "dataset_scorecard", "", expected_scores)


@pytest.fixture(scope="module")
def two_sources(tmp_path_factory):
    """Build a season of two full races with mismatches between sources, plus a sprint found in only one source."""
    league = League(tmp_path_factory.mktemp("two_sources"))
    league.add_drivers()
    league.add_season(1, 2024)
    league.change("races", {"race_name": "Forêt GRAND PRIX"}, round_no=2)
    league.change("named_results", {"position_text": "DQ"}, line_no=101)
    league.change("named_results", {"outcome": "DNF"}, line_no=102)
    league.change(
        "named_results", {"position_text": None, "driver_name": "Nobody"}, line_no=103
    )
    league.add("named_results", **league.pending["named_results"][0])
    league.remove("keyed_results", race_id=BIRCHWOOD, driver_id=4)
    league.change("named_qualifying", {"q1": "1:27340"}, line_no=120)
    league.remove("named_qualifying", line_no=220)
    league.add("corrections", fix_kind="disqualify", qualify_id=19)
    league.add_result(ALDER, 1, 2, session_type="sprint", time_text="+1.5")
    league.add_result(ALDER, 99, None, session_type="sprint", time_text="\\N")
    withdrawn_result = league.add_result(ALDER, 2, 3, session_type="sprint")
    league.add(
        "corrections", fix_kind="withdraw", result_id=withdrawn_result["result_id"]
    )
    sprint_file_kwargs = {"file_kind": "qualifying", "session_type": "sprint"}
    league.add_file(
        "Track,Driver,SQ1,SQ2,SQ3\nAlder,Ann,1:01.0,1:00.5,N/A", **sprint_file_kwargs
    )
    league.add_file("Unnamed: 0, sq3 ,Team_y,Q1\n0,59.1,x,DNF", **sprint_file_kwargs)
    league.add_file(None, **sprint_file_kwargs)
    return league.save()


TWO_SOURCE_CASES = {
    "reconcile_source_counts": (
        "session_type named_rows keyed_rows named_races keyed_races rows_agree races_agree",
        [("race", 40, 39, 2, 2, False, True), ("sprint", 0, 3, 0, 1, False, False)],
    ),
    "reconcile_source_entries": (
        "",
        [
            (ALDER, 1, "position", 21, 1),
            (ALDER, 3, "keyed_only", None, 3),
            (BIRCHWOOD, 4, "named_only", 4, None),
        ],
    ),
    "reconcile_qualifying_entries": (
        "",
        [
            (ALDER, 19, "position", 19, 21),
            (ALDER, 20, "position", 20, 19),
            (BIRCHWOOD, 20, "keyed_only", None, 20),
        ],
    ),
    "backfill_sprint_results": (
        "driver_id driver_name team track position_text finished dnf",
        [
            (1, "Zoe Number1", "Team 1", "Alder", "2", 1, 0),
            (99, None, None, "Alder", "20", 0, 1),
        ],
    ),
    "clean_keyed_sprints": (
        "driver_id series_id season time_text",
        [(1, 1, 2024, "+1.5"), (99, 1, 2024, None)],
    ),
    "schema_drift_report": (
        "",
        [
            (1, 5, True, True, ""),
            (2, 4, False, False, "Unnamed: 0|Team_y"),
            (3, 0, False, False, ""),
        ],
    ),
    "ingest_qualifying_files": (
        "file_id driver_name q1 q2 q3",
        [(1, "Ann", "1:01.0", "1:00.5", None), (2, None, "DNF", None, "59.1")],
    ),
    "sheet_row_counts": (
        "source_table loaded_rows row_count track_count remainder incomplete_block",
        [("named_results", 41, 40, 2, 0, None), ("named_qualifying", 39, 39, 2, 19, 1)],
    ),
    "inspect_sheet_rows": (
        "row_ord in_head in_tail in_slice track",
        [
            (n, n < 5, n >= 35, False, "Alder" if n < 20 else "Birchwood")
            for n in (0, 1, 2, 3, 4, 35, 36, 37, 38, 39)
        ],
    ),
    "position_outcome_conflicts": (
        "line_no issue",
        [
            (101, "unclassified_finisher"),
            (102, "classified_non_finisher"),
            (103, "no_position"),
        ],
    ),
    "calendar_order_check": (
        "round_no previous_round steps_back",
        [(2, None, False), (1, 2, True)],
    ),
    "track_name_mismatches": (
        "race_id race_label track_label",
        [(BIRCHWOOD, "foret", "birchwood")],
    ),
    "suggest_track_aliases": ("", [("birchwood", "foret", 1, 1)]),
    "implausible_lap_times": (
        "line_no segment lap_sec median_sec",
        [(120, "q1", 27400.0, 90.5)],
    ),
}


@pytest.mark.parametrize("job", TWO_SOURCE_CASES)
def test_job_output_with_mismatched_sources(spark, two_sources, job):
    check(spark, two_sources, job, *TWO_SOURCE_CASES[job])


@pytest.fixture(scope="module")
def two_drivers(tmp_path_factory):
    """Build a league with two teammates, a wet race, a race without qualifying and a race with only qualifying."""
    league = League(tmp_path_factory.mktemp("two_drivers"))
    for round_no in (1, 2, 3):
        league.add_race(1, 2024, round_no)
    league.add_result(ALDER, 1, 9)
    league.add_result(ALDER, 1, 3, points=15.0)
    league.add_result(ALDER, 2, None, points=0.0)
    league.add_result(ALDER, 2, 1, points=8.0, session_type="sprint")
    league.add_result(BIRCHWOOD, 1, 1, points=25.0)
    for race_id, driver_id in ((ALDER, 1), (ALDER, 1), (CEDAR, 1), (CEDAR, 3)):
        qualifying = {
            "constructor_id": driver_id,
            "quali_pos": driver_id,
            "q1": "1:20.5",
            "q2": "\\N",
        }
        league.add(
            "keyed_qualifying", race_id=race_id, driver_id=driver_id, **qualifying
        )
    league.add_venue()
    league.add_payload(make_weather_json({14: 2.0}))
    league.add_payload(None, day=2, http_status=500)
    stints = [
        (1, 1, "HARD", 1, 5),
        (1, 1, " soft\t", 1, 10),
        (1, 2, "Hard", 11, 40),
        (2, 1, "SOFT", 1, None),
    ]
    for stint_id, values in enumerate(stints):
        stint = dict(
            zip(("driver_id", "stint_no", "compound", "first_lap", "last_lap"), values)
        )
        league.add("tyre_stints", stint_id=stint_id, race_id=ALDER, **stint)
    league.change("keyed_results", {"laps": 40})
    return league.save()
