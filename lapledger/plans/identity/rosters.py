"""Build season rosters, standardize each driver's team, and assign ids to new drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.text import full_name
from lapledger.operators.checks import require_unique
from lapledger.operators.conform import union_by_name, union_with_label
from lapledger.operators.dedupe import keep_first_per_key, latest
from lapledger.operators.joins import lookup
from lapledger.operators.ranking import with_row_numbers
from lapledger.plans.identity.drivers import DriverIndex
from lapledger.rules import LINE_KEY, SEASON_KEY
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import (
    SourceFolder,
    Tables,
    get_corrections,
    deduplicate_sheet_lines,
)

_SEAT_KEY = (*SEASON_KEY, "driver_id")


def resolve_roster_lines(tables: Tables, index: DriverIndex) -> DataFrame:
    """Return each distinct ``season_drivers`` line with its ``driver_id``, which is null if unresolved."""
    lines = (
        tables["season_drivers"]
        .select(*SEASON_KEY, "line_no", "driver_name", "team")
        .distinct()
    )
    return index.resolve(lines).select(
        *SEASON_KEY, "line_no", "driver_id", "driver_name", "team"
    )


def get_latest_roster_teams(roster: DataFrame) -> DataFrame:
    """Return the latest team by ``line_no`` per driver and season. A mid-season transfer applies to the whole season."""
    resolved = roster.filter(all_not_null("driver_id")).select(
        *_SEAT_KEY, "line_no", "team"
    )
    return latest(resolved, _SEAT_KEY, "line_no").drop("line_no")


def with_roster_team(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team`` from the roster. It is null for unresolved or unlisted drivers, regardless of the entered team."""
    return lookup(df, teams, _SEAT_KEY)


def build_season_rosters(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the season rosters with driver ids, and report unresolved lines."""
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    roster = output.write(
        "rosters", resolve_roster_lines(tables, DriverIndex.of(tables)), ["season"]
    )
    output.report(rosters_unresolved=roster.filter(F.col("driver_id").isNull()))
    return roster


def standardize_teams(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each result line with its entered and roster teams, and report counts of lines with no roster team."""
    tables = SourceFolder(spark, source_dir)
    index = DriverIndex.of(tables)
    lines = deduplicate_sheet_lines(
        tables["named_results"], "driver_name", "team"
    ).withColumnRenamed("team", "entered_team")
    lines = index.resolve_by_spelling(lines, tables["named_results"])
    lines = with_roster_team(
        lines, get_latest_roster_teams(resolve_roster_lines(tables, index))
    )
    lines = materialize(lines.select(*LINE_KEY, "driver_id", "entered_team", "team"))
    missing_team_counts = (
        lines.filter(F.col("team").isNull())
        .groupBy(*SEASON_KEY)
        .agg(F.count("*").alias("line_count"))
    )
    OutputFolder(spark, output_dir).report(lines_without_team=missing_team_counts)
    return lines


def extend_driver_dimension(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the driver dimension, adding rows for ids introduced by overrides and for unmatched roster names.

    New ids are assigned after the current maximum id in name key order, so reruns are deterministic.
    """
    tables = SourceFolder(spark, source_dir)
    index = DriverIndex.of(tables)
    existing = tables["drivers"].select("driver_id", full_name().alias("full_name"))
    corrections = get_corrections(
        tables, "driver_id", "driver_id", "driver_name"
    ).filter(all_not_null("driver_id"))
    override_drivers = keep_first_per_key(
        corrections, ["driver_id"], "correction_id"
    ).withColumnRenamed("driver_name", "full_name")
    unmatched = (
        index.resolve(tables["season_drivers"].select("driver_name").distinct())
        .filter((F.col("match_kind") == "unmatched") & (F.col("name_key") != ""))
        .groupBy("name_key")
        .agg(F.min("driver_name").alias("full_name"))
    )
    new_drivers, max_id = run_concurrently(
        spark,
        lambda: materialize(unmatched),
        lambda: union_by_name(existing, override_drivers)
        .agg(F.max("driver_id"))
        .first()[0],
    )
    drivers_by_origin = {
        "existing": existing,
        "correction": override_drivers.join(existing, "driver_id", "left_anti"),
        "new": with_row_numbers(
            new_drivers, [], start=(max_id or 0) + 1, driver_id=["name_key"]
        ),
    }
    extended = materialize(
        union_with_label("origin", drivers_by_origin).select(
            "driver_id", "full_name", "origin"
        )
    )
    require_unique(extended, ["driver_id"])
    return OutputFolder(spark, output_dir).write("extended_drivers", extended)
