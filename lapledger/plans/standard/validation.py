"""Validate the standard tables and publish only the seasons that pass the quality gate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import any_null, all_not_null
from lapledger.operators.checks import require_no_violations, require_schema
from lapledger.operators.conform import union_with_label
from lapledger.operators.joins import lookup
from lapledger.plans.standard.dimensions import Dimensions
from lapledger.plans.standard.schemas import CRITICAL_COLUMNS, get_session_schema
from lapledger.plans.standard.sessions import (
    SESSION_TABLES,
    for_each_session_table,
    race_results,
)
from lapledger.rules import ENTRY_KEY, FIELD_SIZE, SEASON_KEY, MIN_FIELD_SIZE
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder, nullify_columns

_NULL_COUNTS = {f"null_{column}": column for column in CRITICAL_COLUMNS}


def build_validation_report(session_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count data quality violations per session table and season, failing fast on a schema mismatch."""
    return _count_faults_by_season(session_tables).drop("race_count")


def validate_standard_tables(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each season of the session tables for critical nulls, duplicates, field size and qualifying consistency."""
    report_df = build_validation_report(_load_session_tables(spark, source_dir))
    return OutputFolder(spark, output_dir).write("reports/validation", report_df)


def dataset_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row of coverage and data quality metrics per session table.

    ``completeness`` is the fraction of critical values that are non-null. ``uniqueness`` is the fraction of rows
    that are not duplicate entries, and ``validity`` is the fraction that do not record Q3 without Q2.
    """
    total_rows = F.sum("row_count")
    return (
        _count_faults_by_season(_load_session_tables(spark, source_dir))
        .groupBy("dataset")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.count("*").alias("season_count"),
            F.count_if("passed").alias("passed_seasons"),
            F.sum("race_count").alias("race_count"),
            total_rows.alias("row_count"),
            (
                1 - sum(map(F.sum, _NULL_COUNTS)) / (total_rows * len(_NULL_COUNTS))
            ).alias("completeness"),
            (1 - F.sum("duplicate_rows") / total_rows).alias("uniqueness"),
            (1 - F.sum("q3_without_q2") / total_rows).alias("validity"),
        )
    )


def published_race_results(output: OutputFolder) -> KeyedTable:
    """Return the target table of :func:`publish_behind_quality_gate`."""
    return KeyedTable(
        output,
        "published_race_results",
        SEASON_KEY,
        get_session_schema("race_results"),
        ["season"],
    )


def publish_behind_quality_gate(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Publish race results for seasons with no nulls in critical columns, and quarantine the other seasons.

    Publishing is all-or-nothing per season, and a blocked season keeps any previously published version.
    With ``strict``, a single blocked season fails the run before anything is written.
    """
    output = OutputFolder(spark, output_dir)
    results_df = materialize(race_results(Dimensions(SourceFolder(spark, source_dir))))
    season_checks_df = materialize(
        results_df.groupBy(*SEASON_KEY).agg(
            F.count("*").alias("row_count"),
            F.count_if(any_null(*CRITICAL_COLUMNS)).alias("bad_rows"),
            F.coalesce(
                *(F.when(F.bool_or(F.isnull(name)), name) for name in CRITICAL_COLUMNS)
            ).alias("reason"),
        )
    )
    blocked_df = season_checks_df.filter(all_not_null("reason")).select(
        *SEASON_KEY, "reason"
    )
    if strict:
        require_no_violations(blocked_df, "Some seasons have nulls in critical columns")
    target_table = published_race_results(output)
    run_concurrently(
        spark,
        lambda: target_table.upsert(
            lookup(results_df, blocked_df, SEASON_KEY, "left_anti")
        ),
        lambda: output.quarantine(
            "race_results", lookup(results_df, blocked_df, SEASON_KEY, "inner")
        ),
    )
    published_counts_df = (
        target_table.read()
        .groupBy(*SEASON_KEY)
        .agg(F.count("*").alias("published_rows"))
    )
    return season_checks_df.join(published_counts_df, list(SEASON_KEY), "left").select(
        *SEASON_KEY,
        "row_count",
        "bad_rows",
        F.when(F.col("reason").isNull(), "published")
        .otherwise("blocked")
        .alias("status"),
        "reason",
        F.coalesce("published_rows", F.lit(0)).alias("published_rows"),
    )


def _load_session_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Build the session tables, nulling out source columns that validation does not need."""
    dimensions = Dimensions(
        nullify_columns(
            SourceFolder(spark, source_dir), "grid", "outcome", "position_text", "q1"
        )
    )
    return for_each_session_table(spark, lambda name: SESSION_TABLES[name](dimensions))


def _count_faults_by_season(session_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate violation counts by entry, then race, then season, so each table is scanned only once."""
    for name, df in session_tables.items():
        require_schema(name, df.schema, get_session_schema(name))
    group_keys = ["dataset", *SEASON_KEY]
    count_conditions = {
        "row_count": F.lit(True),
        **{name: F.isnull(column) for name, column in _NULL_COUNTS.items()},
        "q3_without_q2": (F.col("participated_q3") == 1)
        & (F.col("participated_q2") == 0),
    }
    sum_aggs = [
        F.sum(name).alias(name) for name in (*count_conditions, "duplicate_rows")
    ]
    race_aggs = {
        "min_drivers": F.min("drivers"),
        "max_drivers": F.max("drivers"),
        "race_count": F.count("drivers"),
    }
    has_no_violations = (
        F.greatest(*_NULL_COUNTS, "duplicate_rows", "q3_without_q2") == 0
    )
    has_valid_field_sizes = (F.col("min_drivers") >= MIN_FIELD_SIZE) & (
        F.col("max_drivers") <= FIELD_SIZE
    )
    return (
        union_with_label("dataset", session_tables)
        .groupBy(*group_keys, *ENTRY_KEY)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn(
            "duplicate_rows",
            F.when(any_null(*ENTRY_KEY), 0).otherwise(F.col("row_count") - 1),
        )
        .groupBy(*group_keys, "race_id")
        .agg(
            *sum_aggs,
            F.when(all_not_null("race_id"), F.count("driver_id")).alias("drivers"),
        )
        .groupBy(*group_keys)
        .agg(*sum_aggs, *(expr.alias(name) for name, expr in race_aggs.items()))
        .select(
            *group_keys,
            "row_count",
            *_NULL_COUNTS,
            "duplicate_rows",
            *race_aggs,
            "q3_without_q2",
        )
        .withColumn("passed", has_no_violations & has_valid_field_sizes)
    )
