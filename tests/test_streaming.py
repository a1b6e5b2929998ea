"""Check that streaming results are independent of batch boundaries, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet
import pytest
from lapledger.sources.output import OutputFolder
from lapledger.streaming.deliveries import (
    get_live_sheets_table,
    get_rejected_files_table,
    stream_season_files,
)
from lapledger.streaming.form import stream_driver_form
from lapledger.streaming.results import stream_clean_results, stream_daily_feed_quality
from lapledger.streaming.runner import TriggerConfig
from lapledger.streaming.weather import stream_race_weather
from tests.league import RESULT_HEADER, make_result_csv, make_weather_json
from tests.support import rows_of, read_stored_rows

STREAMED_TABLES = {
    "stream_clean_results": "named_results",
    "stream_daily_feed_quality": "named_results",
    "stream_race_weather": "weather_payloads",
    "stream_driver_form": "keyed_results",
    "stream_season_files": "season_files",
}


def delete_last_commit(out):
    """Delete each checkpoint's last commit to simulate a crash after a batch is written but before it is committed."""
    for commits_dir in Path(out, "checkpoints").glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_late_and_malformed_payloads_do_not_overwrite_flags(spark, league, out):
    league.add_venue()
    race_ids = [league.add_race(series_id, 2024, 1) for series_id in (1, 2)]
    rain_payload_id = league.add_payload(make_weather_json({14: 2.0}), fetched_day=5)
    stream_race_weather(spark, league.save(), out)

    league.add_payload(make_weather_json(), fetched_day=2)
    malformed_payload_id = league.add_payload("{", fetched_day=9)
    assert rows_of(stream_race_weather(spark, league.save(), out)) == [
        (race_id, rain_payload_id, 1, 0) for race_id in race_ids
    ]
    quarantined = read_stored_rows(
        spark, f"{out}/quarantine/streamed_weather_payloads", "payload_id", "reason"
    )
    assert quarantined == [(malformed_payload_id, "malformed_response")]


def test_late_draft_is_counted_but_does_not_overwrite_rows(spark, league, out):
    final_id = league.add_file(make_result_csv("Final", cars=2), day=5)
    undated_id = league.add_file(make_result_csv("Undated"), file_name="latest.csv")
    stream_season_files(spark, league.save(), out)

    league.add_file(make_result_csv("Draft"), day=2)
    empty_id = league.add_file(RESULT_HEADER, day=9)
    assert rows_of(stream_season_files(spark, league.save(), out)) == [
        (1, 2024, "results", "race", final_id, 2, 2)
    ]
    output = OutputFolder(spark, out)
    assert rows_of(
        get_live_sheets_table(output, "results").read(), "track", "row_ord"
    ) == [("Final", 0), ("Final", 1)]
    assert rows_of(get_rejected_files_table(output).read(), "file_id", "reason") == [
        (undated_id, "no_season"),
        (empty_id, "no_rows"),
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, league, out):
    race_id = league.add_race(1, 2024, 1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_driver_form,
            spark,
            league.save(),
            out,
            pace=TriggerConfig(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            league.add_result(race_id, driver_id=7, finish_pos=4)
            league.save()
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
    assert rows_of(future.result()) == [(1, 7, race_id, 1, 4.0)]


def test_source_without_files_returns_empty_table(spark, tmp_path, out):
    (tmp_path / "named_results.parquet").mkdir()
    for job in (stream_clean_results, stream_daily_feed_quality):
        assert job(spark, str(tmp_path), out).isEmpty()


def test_missing_source_raises_file_not_found(spark, tmp_path, out):
    with pytest.raises(FileNotFoundError, match="keyed_results"):
        stream_driver_form(spark, str(tmp_path), out)
