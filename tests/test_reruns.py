"""Check that rerunning a job into an existing output folder reflects its current inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapledger.catalog import all_jobs
from lapledger.functions.weather import WeatherRules
from lapledger.plans.standard.rebuild import rebuild_dataset
from lapledger.plans.weather.flags import build_race_weather
from tests.league import (
    League,
    make_driver_name,
    make_race_id,
    make_result_csv,
    make_weather_json,
)
from tests.support import list_data_files, rows_of, read_stored_rows

pytestmark = pytest.mark.usefixtures("few_partitions")

UPSERT_JOBS = ("upsert_delivered_seasons", "standardize_delivered_results")
WRITE_JOBS = (
    *UPSERT_JOBS,
    "backfill_race_qualifying",
    "backfill_sprint_results",
    "build_race_results",
    "build_race_qualifying",
    "build_season_rosters",
    "build_race_weather",
    "ingest_result_files",
    "rebuild_dataset",
)


def make_league(folder, is_updated):
    """Save a test league. The update adds a late line, sheets, a race and a correction, and drops a season and a file."""
    league = League(folder)
    league.add_drivers()
    for season in (2023, 2024) if is_updated else (2022, 2023, 2024):
        league.add_season(1, season, ["Alder"])
    league.add_result(make_race_id(1, 2023, 1), 1, 1, session_type="sprint")
    league.add_file(
        make_result_csv("Birchwood").replace(make_driver_name(20), "New Comer"),
        series_id=2,
    )
    league.add_file(
        make_result_csv("Cedar" if is_updated else "Ceder", cars=2), series_id=3
    )
    if is_updated:
        league.add_line(500, track="Late")
        league.add_line(1, season=2023, session_type="sprint")
        league.add_race(2, 2024, 1)
        league.add(
            "corrections", fix_kind="driver_id", driver_name="New Comer", driver_id=77
        )
    else:
        league.remove("named_qualifying", season=2023)
        league.add_file(make_result_csv("Withdrawn"), series_id=4)
    return league.save()


@pytest.fixture(scope="module")
def reruns(spark, tmp_path_factory):
    original_dir, updated_dir = (
        make_league(tmp_path_factory.mktemp("league"), is_updated)
        for is_updated in (False, True)
    )
    output_root = tmp_path_factory.mktemp("outputs")

    def check_rerun(name):
        job = all_jobs()[name]
        out = str(output_root / name)
        original_rows = rows_of(job(spark, original_dir, out))
        assert (
            original_rows
            != rows_of(job(spark, updated_dir, out))
            == rows_of(job(spark, updated_dir))
        )
        if name in UPSERT_JOBS:
            table_files = {
                path for path in list_data_files(out) if "reports" not in path.parts
            }
            job(spark, updated_dir, out)
            assert table_files == {
                path for path in list_data_files(out) if "reports" not in path.parts
            }

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check_rerun, name) for name in reversed(WRITE_JOBS)}


@pytest.mark.parametrize("name", WRITE_JOBS)
def test_rerun_on_changed_inputs_matches_fresh_run(reruns, name):
    reruns[name].result()


def test_rebuild_recomputes_overwritten_or_corrupted_tables(spark, league, out):
    league.add_drivers()
    league.add_season(1, 2024, ["Alder"])
    league.add_venue()
    league.add_payload(make_weather_json({14: 0.05}))
    source_dir = league.save()
    manifest = rows_of(rebuild_dataset(spark, source_dir, out))

    assert rows_of(
        build_race_weather(
            spark, source_dir, out, rules=WeatherRules(rain_above_mm=0.01)
        ),
        "rain",
    ) == [(1,)]
    list_data_files(f"{out}/model").pop().unlink()
    assert rows_of(rebuild_dataset(spark, source_dir, out)) == manifest
    assert read_stored_rows(spark, f"{out}/race_weather", "rain") == [(0,)]
