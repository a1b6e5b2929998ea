"""Automated detection of source data errors, with suggested corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import prevent_filter_pushdown, all_not_null
from lapledger.functions.lap_times import SEGMENTS, parse_lap_seconds
from lapledger.functions.text import full_name
from lapledger.operators.joins import semi_join, lookup
from lapledger.operators.profile import describe
from lapledger.operators.race_ids import assign_by_runs
from lapledger.operators.sequence import label_runs
from lapledger.plans.calendar.tracks import find_mismatched_labels
from lapledger.plans.features.entries import get_latest_race_results
from lapledger.plans.standard.dimensions import Dimensions
from lapledger.rules import ENTRY_KEY, FIELD_SIZE, LINE_KEY, RACE, SEASON_KEY, SHEET_KEY
from lapledger.runtime import materialize
from lapledger.sources.tables import (
    SourceFolder,
    filter_by_session,
    deduplicate_sheet_lines,
)


def suggest_missing_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest an insert correction from the keyed source for each race that is missing one line.

    A race is a run of consecutive sheet lines with the same track. An insert is suggested only if exactly one
    keyed driver is missing from the run. Existing inserts are ignored, so the output can also audit them.
    """
    tables = SourceFolder(spark, source_dir)
    dimensions = Dimensions(tables)
    lines = deduplicate_sheet_lines(
        filter_by_session(tables["named_results"], RACE), "track", "driver_name"
    )
    sheets = dimensions.materialize_with(
        label_runs(lines, SEASON_KEY, "line_no", "track"), "calendar", "drivers"
    )
    rows = assign_by_runs(sheets, dimensions.calendar).rows
    incomplete_races = materialize(
        rows.filter(all_not_null("race_id"))
        .groupBy(*SEASON_KEY, "race_id", "track")
        .agg(
            F.count("*").alias("size"),
            F.min("row_ord").alias("first_ord"),
            F.max("line_no").alias("last_line"),
        )
        .filter(F.col("size") == FIELD_SIZE - 1)
    )
    sheet_entries = materialize(
        dimensions.drivers.resolve(semi_join(rows, incomplete_races, ["race_id"]))
    )

    keyed = materialize(
        semi_join(tables["keyed_results"], incomplete_races, ["race_id"])
    )
    missing_entries = get_latest_race_results(keyed).join(
        sheet_entries, list(ENTRY_KEY), "left_anti"
    )
    races_missing_one_entry = (
        missing_entries.groupBy("race_id").count().filter(F.col("count") == 1)
    )
    position_text = F.when(F.col("position_text") == "D", "DQ").otherwise("NC")
    return (
        semi_join(missing_entries, races_missing_one_entry, ["race_id"])
        .join(incomplete_races, "race_id")
        .withColumn("row_ord", F.col("first_ord") + F.col("position_order") - 1)
        .join(
            sheet_entries.select("race_id", "row_ord", "line_no"),
            ["race_id", "row_ord"],
            "left",
        )
        .join(
            tables["drivers"].select("driver_id", full_name().alias("driver_name")),
            "driver_id",
            "left",
        )
        .select(
            *SEASON_KEY,
            F.coalesce("line_no", F.col("last_line") + 1).alias("line_no"),
            "track",
            F.coalesce(F.col("finish_pos").cast("string"), position_text).alias(
                "position_text"
            ),
            "driver_name",
            *ENTRY_KEY,
        )
    )


def suggest_track_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest an alias for each track that has none and is paired with races under a different name.

    The most frequently paired name is suggested; ``votes`` is its count out of the track's total ``mismatches``.
    """
    mismatched = find_mismatched_labels(SourceFolder(spark, source_dir))
    return (
        mismatched.filter(F.col("track_label") == F.col("track_key"))
        .groupBy("track_key", "race_label")
        .count()
        .groupBy("track_key")
        .agg(
            F.min_by("race_label", F.struct(-F.col("count"), "race_label")).alias(
                "race_key"
            ),
            F.max("count").alias("votes"),
            F.sum("count").alias("mismatches"),
        )
    )


def implausible_lap_times(
    spark: SparkSession, source_dir: str, *, factor: float = 1.5
) -> DataFrame:
    """List qualifying times that differ from the median for their sheet and track by a ratio above ``factor``.

    Lap times are parsed without a range check, so a misplaced separator produces an outlier that would
    reach the model. The median is exact and robust to these outliers.
    """
    session_key = [*SHEET_KEY, "track"]
    lines = deduplicate_sheet_lines(
        SourceFolder(spark, source_dir)["named_qualifying"].filter(
            all_not_null("track")
        ),
        "track",
        *SEGMENTS,
    )
    lap_times = lines.unpivot(
        [*LINE_KEY, "track"], list(SEGMENTS), "segment", "lap_text"
    )
    lap_times = materialize(
        lap_times.withColumn(
            "lap_sec", prevent_filter_pushdown(parse_lap_seconds("lap_text"))
        ).filter(all_not_null("lap_sec"))
    )
    medians = describe(lap_times, session_key, "lap_sec").select(
        *session_key, F.col("p50").alias("median_sec")
    )
    seconds = F.col("lap_sec")
    median = F.col("median_sec")
    return lookup(lap_times, medians, session_key).filter(
        (seconds > median * factor) | (seconds * factor < median)
    )
