"""Parse and validate stored responses from the weather archive API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import any_null, prevent_filter_pushdown, all_not_null
from lapledger.functions.weather import (
    hourly_arrays,
    is_valid_json,
    parse_response,
    parse_sample_time,
)
from lapledger.operators.dedupe import latest
from lapledger.runtime import materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder

# Each payload covers one location and date.
PLACE_DAY_KEY = ("lat", "lng", "obs_date")


def parse_payloads(payloads_df: DataFrame) -> DataFrame:
    """Add the ``hourly`` arrays and a rejection ``reason``, which is null for valid payloads."""
    parsed_df = payloads_df.withColumn(
        "parsed", prevent_filter_pushdown(parse_response("response"))
    )
    reason = (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") != 200, "http_error")
        .when(~is_valid_json("parsed"), "malformed_response")
        .when(
            any_null("hourly.time", "hourly.precipitation", "hourly.cloudcover"),
            "no_hourly_arrays",
        )
    )
    return (
        parsed_df.withColumn("hourly", hourly_arrays("parsed"))
        .withColumn("reason", reason)
        .drop("parsed")
    )


def filter_valid_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return the valid payloads, with the raw response replaced by the parsed ``hourly`` arrays."""
    http_ok_df = payloads_df.filter(F.col("http_status") == 200)
    return (
        parse_payloads(http_ok_df)
        .filter(F.col("reason").isNull())
        .drop("reason", "response", "http_status")
    )


def filter_invalid_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return the invalid payloads with their original columns and rejection ``reason``."""
    return parse_payloads(payloads_df).filter(all_not_null("reason")).drop("hourly")


def get_latest_payloads(payloads_df: DataFrame) -> DataFrame:
    """Return the latest valid payload per location and date. Supports batch and streaming DataFrames."""
    return latest(
        filter_valid_payloads(payloads_df), PLACE_DAY_KEY, "fetched_at", "payload_id"
    ).drop("fetched_at")


def explode_hourly_weather(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode valid payloads into hourly observations, and quarantine invalid ones with their rejection reason."""
    parsed_df = parse_payloads(SourceFolder(spark, source_dir)["weather_payloads"])
    parsed_df = materialize(
        parsed_df.withColumn(
            "response", F.when(all_not_null("reason"), F.col("response"))
        )
    )
    OutputFolder(spark, output_dir).quarantine(
        "weather_payloads", parsed_df.filter(all_not_null("reason")).drop("hourly")
    )
    samples_df = parsed_df.filter(F.isnull("reason")).select(
        "*", F.posexplode("hourly.time").alias("sample_no", "time")
    )
    return samples_df.select(
        "payload_id",
        "sample_no",
        "lat",
        "lng",
        parse_sample_time("time").alias("observed_at"),
        F.get("hourly.precipitation", "sample_no").alias("precipitation"),
        F.get("hourly.cloudcover", "sample_no").alias("cloudcover"),
    )
