"""Tests for writing, validating and rebuilding the standard tables."""

import csv
from pathlib import Path

import pyarrow.parquet
import pytest
from lapledger.operators.checks import DataQualityError
from lapledger.plans.standard.qualifying import (
    backfill_race_qualifying,
    build_race_qualifying,
    rekey_qualifying_by_track,
)
from lapledger.plans.standard.rebuild import export_dataset_csv, rebuild_dataset
from lapledger.plans.standard.results import build_race_results
from lapledger.plans.standard.schemas import get_table_schema
from lapledger.plans.standard.sessions import attach_weather_to_sessions
from lapledger.plans.standard.validation import (
    publish_behind_quality_gate,
    published_race_results,
)
from lapledger.sources.output import OutputFolder
from tests.league import make_race_id, make_weather_json
from tests.support import list_data_files, rows_of, read_stored_rows


@pytest.fixture
def flawed(league):
    """Save a league where series 1 is valid, 2 lacks a line and a qualifying session, and 3 has an unknown driver."""
    league.add_drivers()
    league.add_venue()
    league.add_payload(make_weather_json({14: 3.0}))
    for series_id in (1, 2, 3):
        league.add_season(series_id, 2024)
    league.remove("named_results", series_id=2, line_no=105)
    league.remove("named_qualifying", series_id=2, track="Alder")
    league.pending["named_results"][-1]["driver_name"] = "Nobody Known"
    return league.save()


def test_invalid_data_is_reported_and_strict_mode_preserves_existing_table(
    spark, flawed, out
):
    assert build_race_results(spark, flawed, out).count() == 119
    report_prefix = f"{out}/reports/sheet_race_results"
    assert read_stored_rows(
        spark, f"{report_prefix}_misfit_sheets", "series_id", "row_count", "race_count"
    ) == [(2, 39, 2)]
    assert read_stored_rows(
        spark, f"{report_prefix}_incomplete_rows", "series_id", "row_ord"
    ) == [(3, 39)]

    files = list_data_files(f"{out}/sheet_race_results/season=2024")
    with pytest.raises(Exception, match="lacks its race, driver, team or track"):
        build_race_results(spark, flawed, out, strict=True)
    assert files and list_data_files(f"{out}/sheet_race_results/season=2024") == files


def test_qualifying_without_matching_race_is_reported(spark, flawed, out):
    build_race_qualifying(spark, flawed, out)
    report_path = f"{out}/reports/sheet_race_qualifying_misfit_sheets"
    assert read_stored_rows(
        spark, report_path, "series_id", "run_count", "race_count"
    ) == [(2, 1, 2)]
    rekey_qualifying_by_track(spark, flawed, out)
    assert read_stored_rows(spark, f"{out}/reports/unknown_qualifying_tracks") == [
        (2, 2024, "Birchwood", 20)
    ]


def test_backfill_covers_only_seasons_without_a_sheet(spark, league, out):
    league.add_drivers()
    for season in (2018, 2020, 2022):
        league.add_season(1, season)
    for season in (2018, 2020):
        league.remove("named_qualifying", season=season)
    league.remove("keyed_qualifying", race_id=make_race_id(1, 2020, 2))
    backfilled_df = backfill_race_qualifying(spark, league.save(), out, strict=True)
    assert rows_of(backfilled_df, "season", "track") == [(2020, "Alder")] * 20
    uncovered_races = read_stored_rows(
        spark, f"{out}/reports/backfilled_race_qualifying_uncovered_races", "race_id"
    )
    assert uncovered_races == [(make_race_id(1, 2020, 2),)]


def test_quality_gate_quarantines_invalid_seasons_and_aborts_in_strict_mode(
    spark, flawed, out
):
    with pytest.raises(DataQualityError, match="critical columns"):
        publish_behind_quality_gate(spark, flawed, out, strict=True)
    assert not Path(out).exists()

    status_df = publish_behind_quality_gate(spark, flawed, out)
    assert rows_of(status_df, "series_id", "status") == [
        (1, "published"),
        (2, "blocked"),
        (3, "blocked"),
    ]
    assert (
        rows_of(published_race_results(OutputFolder(spark, out)).read(), "series_id")
        == [(1,)] * 40
    )
    quarantined = read_stored_rows(
        spark, f"{out}/quarantine/race_results", "series_id", "reason"
    )
    assert quarantined == [(2, "race_id")] * 39 + [(3, "driver_id")] * 40


def test_reattaching_weather_overwrites_flags(spark, league, flawed, out):
    def attach_weather_and_count_rain_rows():
        attach_weather_to_sessions(spark, league.save(), out)
        stored_df = spark.read.parquet(f"{out}/race_qualifying")
        assert (
            sorted(stored_df.columns)
            == sorted(get_table_schema("race_qualifying").names)
            and stored_df.count() == 100
        )
        return stored_df.filter("rain = 1").count()

    assert attach_weather_and_count_rain_rows() == 40
    league.add_payload(make_weather_json(), fetched_day=2)
    assert attach_weather_and_count_rain_rows() == 0


def test_csv_export_matches_stored_table_when_read_without_spark(spark, flawed, out):
    export_dataset_csv(spark, flawed, out)
    stored_df = (
        OutputFolder(spark, out)
        .read("training", get_table_schema("training"))
        .drop("season")
    )
    exported = []
    for path in list_data_files(f"{out}/csv/training/season=2024"):
        header, *records = csv.reader(path.read_text(encoding="utf-8").splitlines())
        assert header == stored_df.columns
        exported += records
    assert sorted(exported) == sorted(
        ["" if value is None else str(value) for value in row]
        for row in rows_of(stored_df)
    )


def test_rebuild_validates_input_schemas_before_writing(spark, league, out):
    source_dir = league.save()
    (races_file,) = Path(source_dir, "races.parquet").iterdir()
    pyarrow.parquet.write_table(
        pyarrow.parquet.read_table(races_file).drop_columns("round_no"), races_file
    )
    with pytest.raises(DataQualityError, match="round_no should be int but is missing"):
        rebuild_dataset(spark, source_dir, out)
    assert not Path(out).exists()
