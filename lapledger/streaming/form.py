"""Incrementally update each driver's form as results and their amendments arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import position_or_unplaced
from lapledger.operators.dedupe import latest
from lapledger.operators.joins import semi_join
from lapledger.plans.calendar.ordering import RACE_ORDER_COLUMNS
from lapledger.plans.features.entries import select_race_columns
from lapledger.rules import ENTRY_KEY, FORM_RACES, RACE
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, filter_by_session
from lapledger.streaming.runner import TriggerConfig, run_streams, read_source_stream

_CAREER_KEY = ("series_id", "driver_id")
_RECENT_ENTRY_COLUMNS = (*RACE_ORDER_COLUMNS, "result_id", "finish_position")
_SCHEMA = """
    series_id bigint, driver_id bigint, last_race_id bigint, races_used int, current_form double,
    recent array<struct<season: int, round_no: int, race_id: bigint, result_id: bigint, finish_position: int>>"""


def live_driver_form(output: OutputFolder) -> KeyedTable:
    """Return the table maintained by :func:`stream_driver_form`; ``recent`` holds the entries being averaged."""
    return KeyedTable(output, "live_driver_form", _CAREER_KEY, _SCHEMA)


def stream_driver_form(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each driver's mean finish position over their latest five races, in calendar (not arrival) order.

    An entry that drops out of the latest five can never re-enter, so only those five are kept as state.
    """
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    table = live_driver_form(output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_entries = batch_df.withColumn(
            "finish_position", position_or_unplaced("finish_pos")
        )
        new_entries = new_entries.join(select_race_columns(tables), "race_id").select(
            *_CAREER_KEY, *_RECENT_ENTRY_COLUMNS
        )
        stored_entries = semi_join(table.read(), new_entries, _CAREER_KEY).select(
            *_CAREER_KEY, F.inline("recent")
        )
        table.upsert(
            _compute_current_form(
                latest(new_entries.unionByName(stored_entries), ENTRY_KEY, "result_id")
            ),
            batch_id,
        )

    race_results = filter_by_session(
        read_source_stream(tables, "keyed_results", pace), RACE
    )
    results = race_results.select("result_id", *ENTRY_KEY, "finish_pos")
    run_streams(
        output, pace, live_driver_form=results.writeStream.foreachBatch(process_batch)
    )
    return table.read().drop("recent")


def _compute_current_form(entries: DataFrame) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so drivers with many entries do not cause skew.
    recency_window = Window.partitionBy(*_CAREER_KEY).orderBy(
        *map(F.desc, RACE_ORDER_COLUMNS)
    )
    return (
        entries.withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= FORM_RACES)
        .groupBy(*_CAREER_KEY)
        .agg(
            F.min_by("race_id", "recency").alias("last_race_id"),
            F.count("*").alias("races_used"),
            F.avg("finish_position").alias("current_form"),
            F.sort_array(F.collect_list(F.struct(*_RECENT_ENTRY_COLUMNS))).alias(
                "recent"
            ),
        )
    )
