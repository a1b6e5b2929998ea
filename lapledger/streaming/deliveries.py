"""Incrementally update the stored sheets as season files are delivered."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.operators.conform import union_with_label
from lapledger.operators.joins import semi_join
from lapledger.plans.deliveries.merging import (
    DELIVERY_ORDER,
    filter_files_with_season,
    parse_delivered_rows,
    filter_newer_deliveries,
    keep_latest_delivery,
    get_sheets_table,
)
from lapledger.rules import SEASON_KEY, SHEET_KEY
from lapledger.runtime import run_concurrently
from lapledger.sources.deliveries import LAYOUTS, extract_season
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SOURCE_SCHEMAS, SourceFolder
from lapledger.streaming.runner import TriggerConfig, run_streams, read_source_stream

_LEDGER_KEY = (*SEASON_KEY, "file_kind", "session_type")
_LEDGER_SCHEMA = """
    series_id bigint, season int, file_kind string, session_type string, file_id bigint, row_count bigint,
    delivery_count bigint, modified_at timestamp_ntz"""


def get_live_sheets_table(output: OutputFolder, file_kind: str) -> KeyedTable:
    """Return the table of rows from each sheet's latest delivery, for one file kind."""
    return get_sheets_table(output, file_kind, f"live_{file_kind}_sheets")


def delivery_ledger(output: OutputFolder) -> KeyedTable:
    """Return the table that tracks each sheet's latest delivery and delivery count."""
    return KeyedTable(output, "delivery_ledger", _LEDGER_KEY, _LEDGER_SCHEMA)


def get_rejected_files_table(output: OutputFolder) -> KeyedTable:
    """Return the quarantine table of files with no season in their name or no rows, with the ``reason``."""
    schema = SOURCE_SCHEMAS["season_files"] + ", reason string"
    return KeyedTable(output, "quarantine/season_files", ["file_id"], schema)


def stream_season_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Replace a sheet's stored rows with each newer delivery, and return the delivery ledger.

    An older delivery that arrives late is counted but does not overwrite any rows.
    """
    output = OutputFolder(spark, output_dir)
    ledger = delivery_ledger(output)

    def process_batch(files: DataFrame, batch_id: int) -> None:
        counts = run_concurrently(
            spark,
            *(partial(_store_rows, files, kind, output, batch_id) for kind in LAYOUTS),
        )
        deliveries = union_with_label("file_kind", dict(zip(LAYOUTS, counts)))
        reason = F.when(extract_season("file_name").isNull(), "no_season").otherwise(
            "no_rows"
        )
        rejected_files = files.join(deliveries, "file_id", "left_anti").withColumn(
            "reason", reason
        )
        run_concurrently(
            spark,
            lambda: get_rejected_files_table(output).upsert(rejected_files, batch_id),
            lambda: ledger.upsert(
                _merge_ledger_entries(ledger.read(), deliveries), batch_id
            ),
        )

    files = read_source_stream(SourceFolder(spark, source_dir), "season_files", pace)
    run_streams(
        output, pace, season_files=files.writeStream.foreachBatch(process_batch)
    )
    return ledger.read().drop("modified_at")


def _store_rows(
    files: DataFrame, file_kind: str, output: OutputFolder, batch_id: int
) -> DataFrame:
    """Upsert the batch's newer sheets of one kind, and return all its deliveries with their row counts."""
    parsed_rows = parse_delivered_rows(
        filter_files_with_season(files, file_kind), file_kind
    )
    sheets_table = get_live_sheets_table(output, file_kind)
    sheets_table.upsert(
        filter_newer_deliveries(
            keep_latest_delivery(parsed_rows, SHEET_KEY), sheets_table
        ),
        batch_id,
    )
    deliveries = parsed_rows.groupBy(*SHEET_KEY, *DELIVERY_ORDER).agg(
        F.count("*").alias("row_count")
    )
    return deliveries.withColumn("delivery_count", F.lit(1))


def _merge_ledger_entries(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    latest_values = (
        F.max_by(name, F.struct(*DELIVERY_ORDER)).alias(name)
        for name in (*DELIVERY_ORDER, "row_count")
    )
    combined_entries = semi_join(ledger, deliveries, _LEDGER_KEY).unionByName(
        deliveries
    )
    return combined_entries.groupBy(*_LEDGER_KEY).agg(
        *latest_values, F.sum("delivery_count").alias("delivery_count")
    )
