"""Tests for ingesting, tagging, upserting and exporting delivered files. The malformed files are synthetic."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapledger.plans.deliveries.export import export_season_csv
from lapledger.plans.deliveries.ingest import ingest_result_files
from lapledger.plans.deliveries.merging import (
    current_race_results,
    standardize_delivered_results,
    upsert_delivered_seasons,
)
from lapledger.plans.deliveries.tagging import tag_files_with_driver_ids
from lapledger.plans.standard.results import build_race_results
from lapledger.sources.deliveries import LAYOUTS, parse_folder
from lapledger.sources.output import OutputFolder
from tests.league import RESULT_HEADER, make_result_csv
from tests.support import list_data_files, rows_of, settings, read_stored_rows

SCHEMA_DRIFT_CSV = (
    '\N{BYTE ORDER MARK}"Unnamed: 0", DRIVER ,Total Time/Gap/Retirement,No,Points\r\n'
    '0,"Zoë ""Z"" Number1, Jr.",+1.5,12.0,0.5\r\n'
    "\r\n"
    "1,Too Long,DNF,3,0,see note\r\n"
    '2,"N/A",\\N,x,None\r\n'
    "3, Zoë Number2\r\n"
)


@pytest.mark.parametrize("archive", [True, False])
def test_ingest_handles_schema_drift_and_quarantines_records_with_extra_fields(
    spark, league, out, archive
):
    drifted_id = league.add_file(SCHEMA_DRIFT_CSV)
    undated_id = league.add_file("Points,Driver\n1,Ann", file_name="latest.csv")
    for text in (None, "", "\n", RESULT_HEADER):
        league.add_file(text)
    df = ingest_result_files(spark, league.save(), out, archive=archive)
    assert rows_of(
        df,
        "file_id",
        "row_ord",
        "season",
        "track",
        "driver_name",
        "outcome",
        "car_no",
        "points",
    ) == [
        (drifted_id, 0, 2024, None, 'Zoë "Z" Number1, Jr.', "+1.5", 12, 0.5),
        (drifted_id, 2, 2024, None, None, "\\N", None, None),
        (drifted_id, 3, 2024, None, " Zoë Number2", None, None, None),
        (undated_id, 0, None, None, "Ann", None, None, 1.0),
    ]
    assert read_stored_rows(
        spark, f"{out}/quarantine/delivered_results", "file_id", "row_ord"
    ) == [(drifted_id, 1)]
    assert (
        Path(out, "delivered_results", "season=2024").is_dir()
        and Path(out, "landing").is_dir() == archive
    )


def test_row_order_is_preserved_across_input_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "\n" * 5_000 + "Laps,No\n" + "".join(f"1,{n}\n\n" for n in range(5_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        parsed_df = parse_folder(spark, str(tmp_path), LAYOUTS["results"])
        assert rows_of(parsed_df, "row_ord", "car_no") == [(n, n) for n in range(5_000)]


def test_tagging_preserves_columns_and_row_order(spark, league, out):
    league.add_drivers()
    drifted_id, complete_id, header_only_id = map(
        league.add_file, (SCHEMA_DRIFT_CSV, make_result_csv("Alder"), "Driver\n")
    )
    league.add_file("")
    for _ in range(2):
        tag_files_with_driver_ids(spark, league.save(), out)

    files = list(Path(out, "tagged_files").glob("*/*"))
    rows_by_file = {
        path.name: list(csv.reader(path.read_text(encoding="utf-8").splitlines()))
        for path in files
    }
    name = "League_2024season_results.csv"
    assert len(files) == 3
    assert rows_by_file[f"{drifted_id}_{name}"] == [
        [
            "Unnamed: 0",
            " DRIVER ",
            "Total Time/Gap/Retirement",
            "No",
            "Points",
            "driver_id",
        ],
        ["0", 'Zoë "Z" Number1, Jr.', "+1.5", "12.0", "0.5", ""],
        ["2", "N/A", "\\N", "x", "None", ""],
        ["3", " Zoë Number2", "", "", "", "2"],
    ]
    assert [record[-1] for record in rows_by_file[f"{complete_id}_{name}"]] == [
        "driver_id",
        *map(str, range(1, 21)),
    ]
    assert rows_by_file[f"{header_only_id}_{name}"] == [["Driver", "driver_id"]]


def test_upsert_replaces_sheet_only_with_newer_delivery(spark, league, out):
    def upsert_and_count():
        merged_df = upsert_delivered_seasons(spark, league.save(), out)
        return rows_of(merged_df.groupBy("series_id", "track", "file_id").count())

    for series_id in (1, 2):
        league.add_season(series_id, 2024, ["Loaded"])
    final_id = league.add_file(make_result_csv("Final", cars=3), day=5)
    assert upsert_and_count() == [(1, "Final", final_id, 3), (2, "Loaded", None, 20)]
    initial_files = list_data_files(out)

    league.add_file(make_result_csv("Draft"), day=2)
    league.add_file(RESULT_HEADER, day=9)
    added_id = league.add_file(make_result_csv("Added", cars=1), series_id=3)
    assert upsert_and_count() == [
        (1, "Final", final_id, 3),
        (2, "Loaded", None, 20),
        (3, "Added", added_id, 1),
    ]
    assert initial_files <= list_data_files(out)


def test_standardized_deliveries_replace_only_delivered_seasons(spark, league, out):
    league.add_drivers()
    for series_id in (1, 2, 3):
        league.add_season(series_id, 2024, ["Loaded"])
    league.add_file(make_result_csv("Revised"))
    league.add_file(make_result_csv("", cars=19), series_id=3)
    build_race_results(spark, league.save(), out)

    for _ in range(2):
        assert standardize_delivered_results(spark, league.save(), out).count() == 39
        stored_df = current_race_results(OutputFolder(spark, out)).read()
        counts_df = stored_df.groupBy("series_id", "track").agg(
            F.count("*"), F.count("race_id")
        )
        assert rows_of(counts_df) == [
            (1, "Revised", 20, 20),
            (2, "Loaded", 20, 20),
            (3, None, 19, 0),
        ]
        mismatches = read_stored_rows(
            spark,
            f"{out}/reports/delivered_misfit_sheets",
            "series_id",
            "row_count",
            "race_count",
        )
        assert mismatches == [(3, 19, 1)]
        assert (
            read_stored_rows(
                spark, f"{out}/reports/delivered_incomplete_rows", "series_id"
            )
            == [(3,)] * 19
        )


def test_csv_export_round_trips_values(spark, league, out):
    texts = [
        " padded\t",
        'a "quote", a comma',
        '"',
        "\\N",
        "end\\",
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "null",
        "é" * 50_000,
    ]
    for line_no, text in enumerate([*texts, "", None]):
        league.add_line(line_no, track=text, fastest_lap=text, grid=12, points=0.1)
    league.add_line(0, season=2023)
    exported_df = export_season_csv(spark, league.save(), out).filter("season = 2024")
    expected = [
        (line_no, text, text, 12, 0.1)
        for line_no, text in enumerate([*texts, None, None])
    ]
    assert (
        rows_of(exported_df, "line_no", "track", "fastest_lap", "grid", "points")
        == expected
    )
    assert all(
        ",12," in path.read_text(encoding="utf-8")
        for path in list_data_files(f"{out}/results_csv/season=2024")
    )

    initial_files = list_data_files(out)
    assert (
        export_season_csv(spark, league.save(), out, season=2023).count()
        == len(expected) + 1
    )
    assert {path.parts[-3] for path in initial_files & list_data_files(out)} == {
        "season=2024"
    }
