"""End-to-end CLI tests, from source CSV files to a result table. All input files are synthetic."""

from pathlib import Path

import pytest

from lapledger.catalog import all_jobs
from lapledger.cli import main
from tests.league import make_result_csv, make_weather_json
from tests.support import rows_of, read_stored_rows


def test_imports_csv_files_and_builds_standardized_table(spark, league, tmp_path, out):
    files = {
        "races.csv": "raceId,year,round,circuitId,name,date,time\n"
        "8,2023,1,1,Alder Grand Prix,2023-05-01,\\N\n"
        '9.0,2024,1,1,"Birchwood Grand Prix",2024-05-01,14:00:00\n',
        "drivers.csv": "driverId,driverRef,number,forename,surname\n1,one,\\N,Zoe,Number1\n",
        "drivers_2024.csv": "Team,Driver,Country\nQuill Racing,ZOË NUMBER1,Nowhere\n",
        "results_2023.csv": make_result_csv("Alder").replace(
            "Time/Retired", "Total Time/Gap/Retirement"
        ),
        "results_2024.csv": make_result_csv("Birchwood"),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    source_args = ["--source", league.save()]
    constant_args = ["--constant", "series_id=1", "--constant", "session_type=race"]
    patterns = {
        "races": "races.*",
        "drivers": "drivers.*",
        "season_drivers": "drivers_*",
        "named_results": "results_*",
    }
    for name, pattern in patterns.items():
        assert (
            main(
                ["import", name, str(tmp_path / pattern), *source_args, *constant_args]
            )
            == 0
        )

    assert (
        main(
            [
                "run",
                "build_race_results",
                *source_args,
                "--output",
                out,
                "--result",
                f"{out}/result",
            ]
        )
        == 0
    )
    winners_df = spark.read.parquet(f"{out}/result").filter("row_ord = 0")
    assert rows_of(
        winners_df, "season", "race_id", "driver_id", "team", "track", "time_gap_sec"
    ) == [
        (2023, 8, 1, None, "Alder", 1.5),
        (2024, 9, 1, "Quill Racing", "Birchwood", 1.5),
    ]


def test_import_rejects_missing_and_duplicate_keys(spark, tmp_path, out, capsys):
    (tmp_path / "results_2024.csv").write_text(
        make_result_csv("Alder"), encoding="utf-8"
    )
    command = [
        "import",
        "named_results",
        str(tmp_path / "*.csv"),
        "--source",
        out,
        "--constant",
        "session_type=race",
    ]
    assert main(command) == 1 and "lack a key" in capsys.readouterr().err
    assert main([*command, "--constant", "series_id=1"]) == 0
    assert (
        main([*command, "--constant", "series_id=1"]) == 1
        and "are repeated" in capsys.readouterr().err
    )
    assert read_stored_rows(spark, f"{out}/named_results.parquet", "line_no") == [
        (line_no,) for line_no in range(2, 22)
    ]


def test_failed_quality_check_returns_exit_code_1(league, out, capsys):
    league.add_line(1, driver_name="Nobody Known")
    arguments = ["--source", league.save(), "--output", out, "--option", "strict=true"]
    assert main(["run", "publish_behind_quality_gate", *arguments]) == 1
    assert "critical columns" in capsys.readouterr().err


def test_nested_options_are_parsed_from_json(spark, league, out):
    league.add_venue()
    league.add_race(1, 2024, 1)
    league.add_payload(make_weather_json({13: 0.05}))
    options = ["--output", out, "--option", 'rules={"rain_above_mm": 0}']
    assert main(["run", "build_race_weather", "--source", league.save(), *options]) == 0
    assert read_stored_rows(spark, f"{out}/race_weather", "rain") == [(1,)]


@pytest.mark.parametrize("arguments", [["no_such_job"]])
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(["run", *arguments, "--source", "anywhere"])


def test_every_job_is_listed_and_documented(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
