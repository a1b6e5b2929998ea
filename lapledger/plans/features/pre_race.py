"""Per-entry features available after qualifying, for both completed and upcoming races."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.lap_times import SEGMENT_COLUMNS, decode_segments
from lapledger.functions.numbers import settled
from lapledger.operators.conform import union_with_label
from lapledger.operators.dedupe import latest
from lapledger.operators.form import form_before_races
from lapledger.operators.joins import lookup
from lapledger.operators.sequence import with_preceding_totals
from lapledger.plans.features.entries import (
    get_latest_race_results,
    numbered_races,
    weekend_entries,
)
from lapledger.plans.features.history import CAREER, CONSTRUCTOR, DRIVER_FORM, TEAM_FORM
from lapledger.rules import ENTRY_KEY, SEASON_KEY
from lapledger.runtime import materialize
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, Tables

MEAN_FINISH_COLUMNS = (
    DRIVER_FORM,
    TEAM_FORM,
    "circuit_avg_finish",
    "career_avg_finish",
)

_BASE_COLUMNS = (
    *ENTRY_KEY,
    *SEASON_KEY,
    "circuit_id",
    "constructor_id",
    "grid",
    "quali_position",
    *SEGMENT_COLUMNS,
)
_RESULT_COLUMNS = ("position_order", "finish_position")
_START_KEY = [*CAREER, "race_ord"]


def ranker_features(tables: Tables) -> DataFrame:
    """Build one feature row per race and driver with a result, a qualifying row or both. Result columns may be null.

    Historical features use only entries that have a result, from earlier races in the same series.
    """
    races = materialize(numbered_races(tables))
    entries = lookup(_build_race_entries(tables), races, ["race_id"], "inner")
    entries = materialize(entries.select(*_BASE_COLUMNS, *_RESULT_COLUMNS, "race_ord"))
    driver_form = form_before_races(
        entries, CAREER, "race_ord", DRIVER_FORM, overall="career_avg_finish"
    )
    team_form = form_before_races(entries, CONSTRUCTOR, "race_ord", TEAM_FORM)
    points = _compute_pre_race_points(entries, weekend_entries(tables, races))
    # A driver appears once per race, so the join key is not skewed, and both joins reuse one shuffle of the entries.
    features = (
        _with_history_features(entries)
        .join(driver_form, _START_KEY, "left")
        .join(points, _START_KEY, "left")
    )
    features = lookup(features, team_form, [*CONSTRUCTOR, "race_ord"])
    return features.select(
        *_BASE_COLUMNS, *MEAN_FINISH_COLUMNS, "points_before", *_RESULT_COLUMNS
    )


def build_ranker_features(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each entry's pre-race qualifying, form, history and points features, including for upcoming races."""
    features = ranker_features(SourceFolder(spark, source_dir)).drop("finish_position")
    return OutputFolder(spark, output_dir).write(
        "ranker_features", features, ["season"], gather=False
    )


def _build_race_entries(tables: Tables) -> DataFrame:
    qualifying = tables["keyed_qualifying"].withColumns(decode_segments())
    qualifying = qualifying.withColumnsRenamed(
        {"quali_pos": "quali_position", "constructor_id": "qualified_for"}
    )
    qualifying = qualifying.select(
        "qualify_id", *ENTRY_KEY, "qualified_for", "quali_position", *SEGMENT_COLUMNS
    )
    results = get_latest_race_results(tables["keyed_results"])
    entries = results.join(
        latest(qualifying, ENTRY_KEY, "qualify_id"), [*ENTRY_KEY], "full"
    )
    return entries.withColumn(
        "constructor_id", F.coalesce("constructor_id", "qualified_for")
    )


def _with_history_features(entries: DataFrame) -> DataFrame:
    finish_position = F.col("finish_position")
    sum_exprs = {
        "visits": finish_position.isNotNull().cast("int"),
        "finishes": finish_position,
    }
    circuit_history = with_preceding_totals(
        entries, [*CAREER, "circuit_id"], "race_ord", sum_exprs
    )
    return circuit_history.withColumn(
        "circuit_avg_finish", F.try_divide("finishes", "visits")
    )


def _compute_pre_race_points(
    entries: DataFrame, weekend_results: DataFrame
) -> DataFrame:
    driver_season_key = [*SEASON_KEY, "driver_id"]
    starts = entries.select(*driver_season_key, "race_ord")
    points = weekend_results.select(*driver_season_key, "race_ord", "points")
    events = union_with_label(
        "is_score", {False: starts, True: points.filter("points != 0")}
    )
    running_totals = with_preceding_totals(
        events,
        driver_season_key,
        "race_ord",
        {"points_before": F.col("points")},
        tiebreak=["is_score"],
    )
    return running_totals.filter("NOT is_score").select(
        *_START_KEY, settled(F.col("points_before")).alias("points_before")
    )
