"""Tests for the race weather window and flag thresholds. The malformed responses are synthetic."""

from lapledger.functions.weather import WeatherRules
from lapledger.plans.weather.flags import build_race_weather
from lapledger.plans.weather.payloads import explode_hourly_weather
from tests.league import make_weather_json
from tests.support import sort_rows, rows_of, read_stored_rows

# Each case is a start time and payload, followed by the expected rain, sunny, null_samples and issue values.
CASES = [
    ("13:10:00", make_weather_json({12: 9.0, 16: 9.0}), 0, 1, 0, None),
    ("13:10:00", make_weather_json({15: 0.2}), 1, 0, 0, None),
    ("13:10:00", make_weather_json({13: 0.1}), 0, 1, 0, None),
    ("13:10:00", make_weather_json({13: 0.2}, cloudcover=65), 1, 0, 0, None),
    ("13:10:00", make_weather_json({13: 0.2}, cloudcover=64), 1, 1, 0, None),
    ("13:10:00", make_weather_json({13: None, 14: 0.2}), 1, 0, 1, "null_samples"),
    ("22:00:00", make_weather_json({0: 9.0}, cloudcover=None), 0, 1, 2, "null_samples"),
    ("\\N", make_weather_json({13: 0.2}), 1, 0, 0, None),
    (None, make_weather_json({15: 0.2}), 1, 0, 0, None),
    ("TBC", make_weather_json(), None, None, None, "unreadable_start_time"),
    ("13:10:00", "{}", None, None, None, "no_usable_payload"),
]


def test_weather_flags_at_window_and_threshold_boundaries(spark, league, out):
    league.add_venue()
    expected = [
        (league.add_race(2, 2024, 1, "Nowhere"), None, None, None, "unknown_venue")
    ]
    for day, (start_time, response, *expected_values) in enumerate(CASES, start=1):
        expected.append(
            (league.add_race(1, 2024, day, start_time=start_time), *expected_values)
        )
        league.add_payload(response, day)
    weather_df = build_race_weather(spark, league.save(), out)
    assert rows_of(weather_df, "race_id", "rain", "sunny", "null_samples") == sort_rows(
        row[:4] for row in expected
    )
    reported_issues = read_stored_rows(
        spark, f"{out}/reports/race_weather_issues", "race_id", "issue"
    )
    assert reported_issues == sort_rows((row[0], row[4]) for row in expected if row[4])


def test_applies_custom_rules_to_latest_valid_payload(spark, league, out):
    league.add_venue()
    league.add_race(1, 2024, 1)
    league.add_payload(make_weather_json({17: 0.05}), fetched_day=2)
    league.add_payload(make_weather_json(), fetched_day=1)
    league.add_payload(make_weather_json(), fetched_day=3, http_status=429)
    rules = WeatherRules(rain_above_mm=0, race_hours=4)
    assert rows_of(
        build_race_weather(spark, league.save(), out, rules=rules), "rain"
    ) == [(1,)]


def test_quarantines_invalid_payloads_with_reason(spark, league, out):
    valid_response = '{"hourly":{"time":["2024-05-01T13:00","noon"],"precipitation":[0.5],"cloudcover":[1,"x",3]}}'
    valid_payload_id = league.add_payload(valid_response)
    expected_reasons = {
        league.add_payload(None, http_status=None): "timeout",
        league.add_payload(valid_response, http_status=502): "http_error",
        league.add_payload(
            '{"hourly":{"time":[],"cloudcover":[]}}'
        ): "no_hourly_arrays",
    }
    truncated_responses = (
        valid_response[:length] for length in range(len(valid_response))
    )
    for response in (
        *truncated_responses,
        valid_response + " x",
        valid_response + "]",
        valid_response + valid_response,
        valid_response.replace('"', "'"),
        None,
    ):
        expected_reasons[league.add_payload(response)] = "malformed_response"

    samples_df = explode_hourly_weather(spark, league.save(), out)
    assert rows_of(
        samples_df.selectExpr(
            "payload_id", "string(observed_at)", "precipitation", "cloudcover"
        )
    ) == [
        (valid_payload_id, None, None, None),
        (valid_payload_id, "2024-05-01 13:00:00", 0.5, 1.0),
    ]
    assert (
        dict(
            read_stored_rows(
                spark, f"{out}/quarantine/weather_payloads", "payload_id", "reason"
            )
        )
        == expected_reasons
    )
