"""Parse weather archive responses and aggregate hourly samples into race weather flags."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions.columns import as_column
from lapledger.functions.text import regexp_extract_or_null, null_if_marker, spelled

_RESPONSE_SCHEMA = "struct<hourly: struct<time: array<string>, precipitation: array<string>, cloudcover: array<string>>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_HOURLY_SCHEMA = "struct<time: array<string>, precipitation: array<double>, cloudcover: array<double>>"
_LAST_HOUR = 23


@dataclass(frozen=True)
class WeatherRules:
    """Thresholds and time window used to classify a race as wet or sunny."""

    rain_above_mm: float = 0.1
    sunny_below_cloud_percent: float = 65
    race_hours: int = 2
    default_start: str = "13:00:00"


def parse_response(response: Column | str) -> Column:
    """Parse a JSON response for use with :func:`is_valid_json` and :func:`hourly_arrays`.

    ``from_json`` ignores trailing content after the first value. To detect it, the response is wrapped
    in an array with a sentinel second element, which is only parsed if there is no trailing content.
    """
    return F.from_json(
        F.concat(F.lit("["), response, F.lit(",{}]")),
        f"array<{_RESPONSE_SCHEMA}>",
        _STRICT_JSON_OPTIONS,
    )


def is_valid_json(parsed: Column | str) -> Column:
    """Check whether the response was exactly one JSON object."""
    return F.array_size(parsed).eqNullSafe(2)


def hourly_arrays(parsed: Column | str) -> Column:
    """Extract the parallel hourly arrays from a parsed response. Non-numeric measurements become null."""
    return F.get(parsed, 0)["hourly"].try_cast(_HOURLY_SCHEMA)


def parse_sample_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM`` as a timestamp without a time zone; return null for invalid input."""
    return regexp_extract_or_null(
        text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
    ).try_cast("timestamp_ntz")


def start_hour(
    start_time: Column | str, rules: WeatherRules = WeatherRules()
) -> Column:
    """Extract the start hour, using the default if missing. Return null for unparseable values such as ``TBC``."""
    start_or_default = F.coalesce(
        null_if_marker(start_time), F.lit(rules.default_start)
    )
    return spelled(
        F.substring_index(start_or_default, ":", 1), "([+-]?[0-9]+)"
    ).try_cast("int")


def race_samples(
    hourly: Column | str, first_hour: Column | str, rules: WeatherRules = WeatherRules()
) -> Column:
    """Return the samples in the race window (bounds inclusive), or null if the payload or start hour is missing."""
    hourly, first_hour = as_column(hourly), as_column(first_hour)
    last_hour = F.least(first_hour.cast("long") + rules.race_hours, F.lit(_LAST_HOUR))

    def is_in_race_window(sample: Column) -> Column:
        return (
            F.substring(sample["time"], 12, 2)
            .try_cast("int")
            .between(first_hour, last_hour)
        )

    samples = F.arrays_zip(
        *(hourly[name].alias(name) for name in ("time", "precipitation", "cloudcover"))
    )
    return F.when(first_hour.isNotNull(), F.filter(samples, is_in_race_window))


def weather_flags(
    samples: Column | str, rules: WeatherRules = WeatherRules()
) -> dict[str, Column]:
    """Derive ``rain``, ``sunny`` and ``null_samples`` from a race's samples. All are null if ``samples`` is null.

    A dry race always counts as sunny. A wet race with any sample below the cloud cover threshold sets both flags.
    """

    def count_if(condition: Callable[[Column], Column]) -> Column:
        return F.array_size(F.filter(samples, condition))

    has_rain = (
        count_if(lambda sample: sample["precipitation"] > rules.rain_above_mm) > 0
    )
    has_clear_sky = (
        count_if(lambda sample: sample["cloudcover"] < rules.sunny_below_cloud_percent)
        > 0
    )
    null_count = count_if(
        lambda sample: sample["precipitation"].isNull() | sample["cloudcover"].isNull()
    )
    return {
        "rain": has_rain.cast("int"),
        "sunny": (has_clear_sky | ~has_rain).cast("int"),
        "null_samples": null_count,
    }
