"""Reconciliation checks between the named and keyed sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.numbers import position_from_text
from lapledger.operators.dedupe import latest
from lapledger.operators.joins import lookup
from lapledger.operators.race_ids import assign_by_fixed_blocks, assign_by_runs
from lapledger.operators.sequence import label_runs
from lapledger.plans.cleaning.keyed import (
    apply_disqualifications,
    find_penalised_rows,
    get_race_seasons,
)
from lapledger.plans.cleaning.named import build_complete_race_sheets
from lapledger.plans.features.entries import get_latest_race_results
from lapledger.plans.standard.dimensions import Dimensions
from lapledger.rules import ENTRY_KEY, FIRST_SEASON, RACE, SEASON_KEY, SHEET_KEY
from lapledger.runtime import materialize
from lapledger.sources.tables import (
    SourceFolder,
    filter_by_session,
    deduplicate_sheet_lines,
)


def reconcile_source_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare race counts and result row counts between the two sources for each sheet."""
    tables = SourceFolder(spark, source_dir)
    named_counts = (
        deduplicate_sheet_lines(tables["named_results"], "track")
        .groupBy(*SHEET_KEY)
        .agg(
            F.count("*").alias("named_rows"),
            F.count_distinct("track").alias("named_races"),
        )
    )
    keyed_counts = (
        tables["keyed_results"]
        .groupBy("race_id", "session_type")
        .count()
        .join(get_race_seasons(tables), "race_id")
        .groupBy(*SHEET_KEY)
        .agg(F.sum("count").alias("keyed_rows"), F.count("*").alias("keyed_races"))
    )
    season_filter = F.col("season") >= FIRST_SEASON
    return (
        named_counts.filter(season_filter)
        .join(keyed_counts.filter(season_filter), list(SHEET_KEY), "full")
        .fillna(0)
        .select(
            *SHEET_KEY,
            "named_rows",
            "keyed_rows",
            "named_races",
            "keyed_races",
            (F.col("named_rows") == F.col("keyed_rows")).alias("rows_agree"),
            (F.col("named_races") == F.col("keyed_races")).alias("races_agree"),
        )
    )


def reconcile_source_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """List driver entries that differ between the rebuilt race results and the keyed source, for races in both."""
    dimensions = Dimensions(SourceFolder(spark, source_dir))
    sheets = dimensions.materialize_with(
        build_complete_race_sheets(dimensions.tables), "calendar", "drivers"
    )
    rebuilt = dimensions.drivers.resolve(
        assign_by_fixed_blocks(sheets, dimensions.calendar).rows
    )
    return _find_mismatches(
        rebuilt,
        get_latest_race_results(dimensions.tables["keyed_results"]),
        F.col("finish_position"),
    )


def reconcile_qualifying_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """List driver entries that differ between the qualifying sheets and the corrected keyed qualifying.

    Consecutive positions that are all off by one suggest a disqualification recorded in only one source.
    """
    tables = SourceFolder(spark, source_dir)
    dimensions = Dimensions(tables)
    lines = deduplicate_sheet_lines(
        filter_by_session(tables["named_qualifying"], RACE),
        "track",
        "position_text",
        "driver_name",
    )
    sheets = dimensions.materialize_with(
        label_runs(lines, SEASON_KEY, "line_no", "track"), "calendar", "drivers"
    )
    rebuilt = dimensions.drivers.resolve(
        assign_by_runs(sheets, dimensions.calendar).rows
    )
    keyed = apply_disqualifications(
        tables["keyed_qualifying"], find_penalised_rows(tables)
    )
    keyed = keyed.select(
        "qualify_id", *ENTRY_KEY, position_from_text("position_text").alias("position")
    )
    return _find_mismatches(
        rebuilt, latest(keyed, ENTRY_KEY, "qualify_id"), F.col("position")
    )


def _find_mismatches(
    sheet_rows: DataFrame, keyed: DataFrame, keyed_position: Column
) -> DataFrame:
    """Compare the last sheet row of each entry with ``keyed``, which must have one row per entry."""
    named_position = position_from_text("position_text").alias("named_position")
    named = sheet_rows.filter(all_not_null(*ENTRY_KEY)).select(
        *ENTRY_KEY, "row_ord", named_position
    )
    named = latest(named, ENTRY_KEY, "row_ord")
    keyed = keyed.select(*ENTRY_KEY, keyed_position.alias("keyed_position"))
    entries = materialize(named.drop("row_ord").join(keyed, list(ENTRY_KEY), "full"))

    in_both_sources = F.least(F.count("named_position"), F.count("keyed_position")) > 0
    shared_races = (
        entries.groupBy("race_id").agg(in_both_sources.alias("shared")).filter("shared")
    )
    issue = (
        F.when(F.isnull("keyed_position"), "named_only")
        .when(F.isnull("named_position"), "keyed_only")
        .when(F.col("named_position") != F.col("keyed_position"), "position")
    )
    compared = entries.select(
        *ENTRY_KEY, issue.alias("issue"), "named_position", "keyed_position"
    )
    return lookup(
        compared.filter(all_not_null("issue")), shared_races, ["race_id"], "left_semi"
    )
