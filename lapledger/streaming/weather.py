"""Incrementally update the weather flags as weather archive responses and their revisions arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapledger.functions.columns import all_not_null
from lapledger.plans.weather.flags import compute_weather_flags, get_race_locations
from lapledger.plans.weather.payloads import (
    get_latest_payloads,
    filter_invalid_payloads,
)
from lapledger.runtime import materialize
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder
from lapledger.streaming.runner import (
    TriggerConfig,
    build_append_writer,
    run_streams,
    read_source_stream,
)


def live_race_weather(output: OutputFolder) -> KeyedTable:
    """Return the table maintained by :func:`stream_race_weather`."""
    schema = "race_id bigint, payload_id bigint, rain int, sunny int"
    return KeyedTable(output, "live_race_weather", ["race_id"], schema)


def stream_race_weather(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each race's rain and sun flags from the latest valid payload, and quarantine invalid ones.

    The state holds the latest valid payload per location and date, so an older one that arrives late has no effect.
    """
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    payloads = read_source_stream(tables, "weather_payloads", pace)
    table = live_race_weather(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        race_locations = get_race_locations(tables).filter(all_not_null("start_hour"))
        table.upsert(
            compute_weather_flags(race_locations, materialize(batch_df), how="inner"),
            batch_id,
        )

    run_streams(
        output,
        pace,
        live_race_weather=get_latest_payloads(payloads)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch),
        unusable_payloads=build_append_writer(
            filter_invalid_payloads(payloads),
            output,
            "quarantine/streamed_weather_payloads",
        ),
    )
    return table.read()
