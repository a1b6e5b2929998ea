"""Data quality checks for incomplete or inconsistent races in the named source's sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.numbers import is_digits
from lapledger.functions.outcomes import decode_outcome
from lapledger.operators.conform import union_with_label
from lapledger.operators.joins import lookup
from lapledger.operators.sequence import find_runs, label_marker_blocks, number_rows
from lapledger.rules import FIELD_SIZE, LINE_KEY, SHEET_KEY
from lapledger.sources.tables import SourceFolder, Tables, deduplicate_sheet_lines

_TABLE_SHEET_KEY = ("source_table", *SHEET_KEY)


def sheet_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count lines and tracks per sheet, and identify any final block with fewer than ``FIELD_SIZE`` lines."""
    remainder = (F.col("row_count") % FIELD_SIZE).cast("int")
    return (
        _load_track_lines(SourceFolder(spark, source_dir))
        .groupBy("source_table", *LINE_KEY, "track")
        .count()
        .groupBy(*_TABLE_SHEET_KEY)
        .agg(
            F.sum("count").alias("loaded_rows"),
            F.count("*").alias("row_count"),
            F.count_distinct("track").alias("track_count"),
        )
        .withColumn("remainder", remainder)
        .withColumn(
            "incomplete_block",
            F.when(remainder > 0, F.expr(f"row_count div {FIELD_SIZE}")),
        )
    )


def track_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each sheet into runs of lines with the same track, and flag runs whose size is not ``FIELD_SIZE``."""
    lines = _load_track_lines(SourceFolder(spark, source_dir)).distinct()
    runs = find_runs(lines, _TABLE_SHEET_KEY, "line_no", "track")
    return runs.withColumn("irregular", F.col("run_size") != FIELD_SIZE)


def winner_marker_blocks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the result sheets into blocks at each winner's line and summarise each block.

    An undersized block indicates a race with a missing line. An oversized block followed by an undersized
    one indicates a disqualified winner who is still listed first.
    """
    lines = deduplicate_sheet_lines(
        SourceFolder(spark, source_dir)["named_results"], "track", "position_text"
    )
    return (
        label_marker_blocks(lines, SHEET_KEY, "line_no", F.col("position_text") == "1")
        .filter(all_not_null("block_no"))
        .groupBy(*SHEET_KEY, "block_no", "track")
        .agg(F.min("row_ord").alias("first_ord"), F.count("*").alias("lines"))
        .groupBy(*SHEET_KEY, "block_no")
        .agg(
            F.min("first_ord").alias("start_ord"),
            F.sum("lines").alias("block_size"),
            F.min_by("track", "first_ord").alias("first_track"),
            F.count("track").alias("track_count"),
        )
    )


def inspect_sheet_rows(
    spark: SparkSession,
    source_dir: str,
    *,
    edge: int = 5,
    start: int = 40,
    stop: int = 59,
) -> DataFrame:
    """Return the first and last ``edge`` lines of each result sheet, plus those in the range ``[start, stop)``."""
    lines = deduplicate_sheet_lines(
        SourceFolder(spark, source_dir)["named_results"],
        "track",
        "position_text",
        "driver_name",
    )
    line_counts = lines.groupBy(*SHEET_KEY).agg(F.count("*").alias("line_count"))
    row_ord = F.col("row_ord")
    return (
        lookup(number_rows(lines, SHEET_KEY, "line_no"), line_counts, SHEET_KEY)
        .select(
            *SHEET_KEY,
            row_ord,
            (row_ord < edge).alias("in_head"),
            (row_ord >= F.col("line_count") - edge).alias("in_tail"),
            ((row_ord >= start) & (row_ord < stop)).alias("in_slice"),
            "track",
            "position_text",
            "driver_name",
        )
        .filter("in_head OR in_tail OR in_slice")
    )


def position_outcome_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the result lines whose position is missing or contradicts their outcome."""
    position = F.col("position_text")
    finished = decode_outcome("outcome")["finished"] == 1
    issue = (
        F.when(position.isNull(), "no_position")
        .when(position.isin("NC", "DQ") & finished, "unclassified_finisher")
        .when(is_digits(position) & ~finished, "classified_non_finisher")
    )
    conflicts = (
        SourceFolder(spark, source_dir)["named_results"]
        .withColumn("issue", issue)
        .filter(all_not_null("issue"))
    )
    return deduplicate_sheet_lines(conflicts, "position_text", "outcome", "issue")


def _load_track_lines(tables: Tables) -> DataFrame:
    lines_by_table = {
        name: tables[name].select(*LINE_KEY, "track")
        for name in ("named_results", "named_qualifying")
    }
    return union_with_label("source_table", lines_by_table)
