"""Clean the sheets of the named source."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.lap_times import (
    SEGMENTS,
    SEGMENT_COLUMNS,
    decode_segments,
    is_suspect_time,
)
from lapledger.functions.outcomes import OUTCOME_COLUMNS, decode_outcome
from lapledger.operators.conform import union_with_label
from lapledger.operators.joins import semi_join
from lapledger.operators.sequence import number_rows
from lapledger.rules import LINE_KEY, RACE, ROW_KEY, SEASON_KEY
from lapledger.sources.tables import (
    SOURCE_SCHEMAS,
    SourceFolder,
    Tables,
    get_corrections,
    create_inline_table,
    select_raw_lines,
    filter_by_session,
    deduplicate_sheet_lines,
)

_INSERT_COLUMNS = ("track", "position_text", "driver_name")


def decode_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each result line's outcome into finish flags, laps down and a gap in seconds.

    ``corrected_gap_sec`` also parses gaps that include minutes, which ``time_gap_sec`` treats as 0.
    """
    corrected_columns = {
        "corrected_gap_sec": decode_outcome("outcome", minute_gaps=True)["time_gap_sec"]
    }
    lines = deduplicate_sheet_lines(
        SourceFolder(spark, source_dir)["named_results"], "outcome"
    )
    return lines.withColumns(decode_outcome("outcome") | corrected_columns).select(
        *LINE_KEY, *OUTCOME_COLUMNS, *corrected_columns
    )


def parse_lap_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert qualifying times to seconds, flag who reached Q2 and Q3, and count likely typos per line."""
    suspect_count = sum(is_suspect_time(segment).cast("int") for segment in SEGMENTS)
    lines = deduplicate_sheet_lines(
        SourceFolder(spark, source_dir)["named_qualifying"], *SEGMENTS
    )
    return lines.withColumns(decode_segments()).select(
        *LINE_KEY, *SEGMENT_COLUMNS, suspect_count.alias("suspect_times")
    )


def build_complete_race_sheets(
    tables: Tables, inline_inserts: Sequence[Mapping[str, Any]] = ()
) -> DataFrame:
    """Return the race sheets with missing entries inserted and all rows numbered as ``row_ord``.

    Each insert is placed before the line with the same ``line_no``; inserts with no matching sheet are ignored.
    ``inline_inserts`` are records with the columns of an insert correction, and sort after the stored inserts.
    """
    lines = select_raw_lines(
        filter_by_session(tables["named_results"], RACE),
        *_INSERT_COLUMNS,
        "grid",
        "outcome",
    )
    inserts = get_corrections(
        tables, "insert", *SEASON_KEY, "line_no", *_INSERT_COLUMNS
    )
    sources = {0: inserts}
    if inline_inserts:
        records = (
            {**record, "correction_id": index}
            for index, record in enumerate(inline_inserts)
        )
        sources[1] = create_inline_table(
            lines.sparkSession, records, SOURCE_SCHEMAS["corrections"]
        ).select(*inserts.columns)
    inserts = union_with_label("source", sources).filter(all_not_null("line_no"))
    inserts = semi_join(
        inserts, filter_by_session(tables["named_results"], RACE), SEASON_KEY
    )
    # Number duplicate inserts so that, unlike duplicate lines, they are not removed by deduplication.
    inserts = inserts.withColumn(
        "copy",
        F.row_number().over(Window.partitionBy(*inserts.columns).orderBy("source")),
    )
    rows = union_with_label("inserted", {False: lines, True: inserts})
    tiebreak = [F.desc("inserted"), "source", "correction_id"]
    numbered = number_rows(
        rows, SEASON_KEY, "line_no", tiebreak=tiebreak, distinct=True
    )
    return numbered.select(*ROW_KEY, "inserted", *_INSERT_COLUMNS, "grid", "outcome")


def insert_missing_entries(
    spark: SparkSession,
    source_dir: str,
    *,
    inline_inserts: Sequence[Mapping[str, Any]] = (),
) -> DataFrame:
    """Insert manually supplied entries into the race sheets at their given positions and renumber the rows."""
    return build_complete_race_sheets(SourceFolder(spark, source_dir), inline_inserts)
