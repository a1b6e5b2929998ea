"""Clean the feed of result lines and monitor its data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.functions.outcomes import decode_outcome
from lapledger.operators.conform import union_with_label
from lapledger.plans.identity.drivers import DriverIndex
from lapledger.rules import LINE_KEY
from lapledger.runtime import materialize
from lapledger.sources.filesystem import exists
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, create_inline_table
from lapledger.streaming.runner import (
    TriggerConfig,
    rebind_to_session,
    deduplicate_stream,
    run_streams,
    read_source_stream,
)

_CLEAN_RESULTS_SCHEMA = """
    series_id bigint, season int, session_type string, line_no bigint, published_at timestamp_ntz, driver_id bigint,
    finished int, dnf int, laps_down int, time_gap_sec double"""
_NULL_COUNTS = {
    "null_driver": "driver_name",
    "null_team": "team",
    "null_track": "track",
}


def stream_clean_results(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Deduplicate incoming result lines and write them with their driver id and decoded outcome.

    Each batch overwrites its own partitions of the table, so replays are idempotent.
    """
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    lines = read_source_stream(tables, "named_results", pace).select(
        *LINE_KEY, "published_at", "driver_name", "outcome"
    )
    schema = StructType.fromDDL(_CLEAN_RESULTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = (
            DriverIndex.of(tables)
            .resolve(rebind_to_session(spark, batch_df))
            .withColumns(decode_outcome("outcome"))
        )
        output_df = cleaned_df.select(*schema.names, F.lit(batch_id).alias("batch_id"))
        output.writer(
            "clean_results", output_df, ["season", "batch_id"], whole=False
        ).save()

    run_streams(
        output,
        pace,
        clean_results=deduplicate_stream(lines, LINE_KEY).writeStream.foreachBatch(
            process_batch
        ),
    )
    table_exists = exists(spark, output.path_of("clean_results"))
    return (
        output.read("clean_results", schema)
        if table_exists
        else create_inline_table(spark, [], schema)
    )


def daily_feed_quality(output: OutputFolder) -> KeyedTable:
    """Return the table maintained by :func:`stream_daily_feed_quality`."""
    counts_ddl = ", ".join(
        f"{name} bigint"
        for name in ("loaded_rows", "line_count", "repeated_rows", *_NULL_COUNTS)
    )
    return KeyedTable(
        output,
        "daily_feed_quality",
        ["published_day"],
        f"published_day date, {counts_ddl}",
    )


def stream_daily_feed_quality(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain counts of duplicate lines and null drivers, teams and tracks per publication date."""
    output = OutputFolder(spark, output_dir)
    lines = read_source_stream(
        SourceFolder(spark, source_dir), "named_results", pace
    ).select(
        *LINE_KEY,
        F.col("published_at").cast("date").alias("published_day"),
        *(F.isnull(column).alias(name) for name, column in _NULL_COUNTS.items()),
    )
    is_deduplicated = F.col("is_line")
    daily_counts = (
        union_with_label(
            "is_line", {False: lines, True: deduplicate_stream(lines, LINE_KEY)}
        )
        .groupBy("published_day")
        .agg(
            F.count_if(~is_deduplicated).alias("loaded_rows"),
            F.count_if(is_deduplicated).alias("line_count"),
            *(
                F.count_if(is_deduplicated & F.col(name)).alias(name)
                for name in _NULL_COUNTS
            ),
        )
        .withColumn("repeated_rows", F.col("loaded_rows") - F.col("line_count"))
    )
    table = daily_feed_quality(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only when the batch is computed, so materialize it even if a replay skips the upsert.
        table.upsert(materialize(batch_df), batch_id)

    run_streams(
        output,
        pace,
        daily_feed_quality=daily_counts.writeStream.outputMode("update").foreachBatch(
            process_batch
        ),
    )
    return table.read()
