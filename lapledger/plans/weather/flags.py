"""Compute rain and sun flags for each race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.weather import (
    WeatherRules,
    race_samples,
    start_hour,
    weather_flags,
)
from lapledger.operators.joins import lookup
from lapledger.plans.weather.payloads import (
    PLACE_DAY_KEY,
    get_latest_payloads,
    parse_payloads,
)
from lapledger.rules import FIRST_SEASON, SEASON_KEY
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, Tables

WEATHER_FLAGS = ("rain", "sunny")
RACE_WEATHER_COLUMNS = (
    "race_id",
    *SEASON_KEY,
    "race_name",
    *WEATHER_FLAGS,
    "null_samples",
)


def get_race_locations(
    tables: Tables, rules: WeatherRules = WeatherRules()
) -> DataFrame:
    """Return each race's date, start hour and coordinates. Coordinates are null if no venue matches the race name."""
    return (
        tables["races"]
        .filter(F.col("season") >= FIRST_SEASON)
        .withColumns(
            {
                "obs_date": F.col("race_date"),
                "start_hour": start_hour("start_time", rules),
            }
        )
        .select("race_id", *SEASON_KEY, "race_name", "obs_date", "start_hour")
        .join(tables["venues"].select("race_name", "lat", "lng"), "race_name", "left")
    )


def compute_weather_flags(
    locations_df: DataFrame,
    payloads_df: DataFrame,
    rules: WeatherRules = WeatherRules(),
    how: str = "left",
) -> DataFrame:
    """Compute the weather flags, setting ``issue`` where they are missing or unreliable.

    Expects one payload per location and date. The race hours are extracted directly from that day's arrays,
    which avoids shuffling hourly rows.
    """
    issue = (
        F.when(F.col("lat").isNull(), "unknown_venue")
        .when(F.col("payload_id").isNull(), "no_usable_payload")
        .when(F.col("start_hour").isNull(), "unreadable_start_time")
        .when(F.col("null_samples") > 0, "null_samples")
    )
    return (
        lookup(locations_df, payloads_df, PLACE_DAY_KEY, how)
        .withColumn("samples", race_samples("hourly", "start_hour", rules))
        .withColumns(weather_flags("samples", rules))
        .select(*RACE_WEATHER_COLUMNS, "payload_id", issue.alias("issue"))
    )


def race_weather(tables: Tables, rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Return one row of weather flags per race, using the latest valid payload for its venue and date."""
    return compute_weather_flags(
        get_race_locations(tables, rules),
        get_latest_payloads(tables["weather_payloads"]),
        rules,
    )


def with_weather(df: DataFrame, weather: DataFrame | None) -> DataFrame:
    """Look up ``rain`` and ``sunny`` by race id. All sessions of a weekend get the flags of its main race."""
    return (
        df
        if weather is None
        else lookup(df, weather.select("race_id", *WEATHER_FLAGS), ["race_id"])
    )


def get_weather_columns(weather: DataFrame | None) -> tuple[str, ...]:
    """Return the column names added by :func:`with_weather`, or an empty tuple if ``weather`` is None."""
    return () if weather is None else WEATHER_FLAGS


def build_race_weather(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    rules: WeatherRules = WeatherRules(),
) -> DataFrame:
    """Write the race calendar with rain and sun flags, and report races with missing or incomplete weather data."""
    output = OutputFolder(spark, output_dir)
    weather_df = materialize(race_weather(SourceFolder(spark, source_dir), rules))
    stored_df, _ = run_concurrently(
        spark,
        lambda: output.write(
            "race_weather", weather_df.select(*RACE_WEATHER_COLUMNS), ["season"]
        ),
        lambda: output.report(
            race_weather_issues=weather_df.filter(all_not_null("issue"))
        ),
    )
    return stored_df


def missing_weather_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct location-date pairs that still need to be fetched from the weather archive.

    ``race_count`` is the number of races that depend on the request. ``failed_attempts`` is the number of
    invalid payloads so far, which a client can use for retry backoff.
    """
    tables = SourceFolder(spark, source_dir)
    requests_df = (
        get_race_locations(tables)
        .filter(all_not_null("lat"))
        .groupBy(*PLACE_DAY_KEY)
        .agg(F.count("*").alias("race_count"))
    )
    attempts_df = (
        parse_payloads(tables["weather_payloads"])
        .groupBy(*PLACE_DAY_KEY)
        .agg(
            F.count("reason").alias("failed_attempts"),
            F.bool_or(F.isnull("reason")).alias("answered"),
        )
    )
    status_df = requests_df.join(attempts_df, list(PLACE_DAY_KEY), "left").fillna(
        {"failed_attempts": 0, "answered": False}
    )
    return status_df.filter(~F.col("answered")).drop("answered")
