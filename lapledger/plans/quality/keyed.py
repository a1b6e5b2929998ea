"""Data quality checks for field sizes, duplicate entries and key coverage in the keyed source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.operators.conform import union_by_name
from lapledger.operators.joins import count_keys_by_side, lookup
from lapledger.operators.sequence import find_runs, number_rows
from lapledger.plans.cleaning.keyed import get_race_seasons
from lapledger.rules import ENTRY_KEY, FIELD_SIZE, RACE, SEASON_KEY
from lapledger.runtime import materialize
from lapledger.sources.tables import SourceFolder, Tables, filter_by_session


def irregular_keyed_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs of the same race in keyed qualifying, ordered by id, whose size is not ``FIELD_SIZE``."""
    runs = find_runs(
        SourceFolder(spark, source_dir)["keyed_qualifying"],
        [],
        "qualify_id",
        "race_id",
        scattered=True,
    )
    return runs.filter(F.col("run_size") != FIELD_SIZE).select(
        "start_ord", "end_ord", "run_size", "race_id"
    )


def field_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count races by field size, with the minimum and maximum field size per dataset and season."""
    tables = SourceFolder(spark, source_dir)
    # The window runs over one row per distinct field size, not one per race.
    season_window = Window.partitionBy("dataset", "season")
    return (
        union_by_name(*_load_labelled_datasets(tables))
        .groupBy("dataset", "race_id")
        .agg(F.count("*").alias("field_size"))
        .join(get_race_seasons(tables), "race_id")
        .groupBy("dataset", "season", "field_size")
        .agg(F.count("*").alias("race_count"))
        .withColumn("smallest_field", F.min("field_size").over(season_window))
        .withColumn("largest_field", F.max("field_size").over(season_window))
    )


def undersized_qualifying_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """List races with an incomplete qualifying field, and count the starters with no qualifying row."""
    has_qualifying = F.col("qualifying_rows") > 0
    return (
        _count_rows_by_side(SourceFolder(spark, source_dir), *ENTRY_KEY)
        .groupBy("race_id")
        .agg(
            F.sum("qualifying_rows").alias("row_count"),
            F.count_if(has_qualifying).alias("driver_count"),
            F.count_if(~has_qualifying).alias("absent_drivers"),
        )
        .filter(F.col("row_count").between(1, FIELD_SIZE - 1))
    )


def duplicate_entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find drivers with multiple rows in a session, distinguishing exact duplicates from conflicting rows."""
    versions = union_by_name(
        *(
            df.groupBy(*df.columns).count()
            for df in _load_labelled_datasets(SourceFolder(spark, source_dir))
        )
    )
    return (
        versions.groupBy("dataset", *ENTRY_KEY)
        .agg(
            (F.sum("count") - 1).alias("extra_rows"),
            F.count("*").alias("version_count"),
        )
        .filter(F.col("extra_rows") > 0)
        .withColumn("conflicting", F.col("version_count") > 1)
    )


def race_key_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report whether each race is in results, qualifying or both, and whether its whole season is in both."""
    tables = SourceFolder(spark, source_dir)
    found_in = (
        F.when(F.col("qualifying_rows") == 0, "results_only")
        .when(F.col("result_rows") == 0, "qualifying_only")
        .otherwise("both")
    )
    races = (
        _count_rows_by_side(tables, "race_id")
        .join(get_race_seasons(tables), "race_id")
        .withColumn("found_in", found_in)
    )
    races = materialize(races)
    seasons = races.groupBy(*SEASON_KEY).agg(
        F.bool_and(F.col("found_in") == "both").alias("season_aligned")
    )
    alignment = lookup(
        number_rows(races, SEASON_KEY, "race_id", "key_ord"), seasons, SEASON_KEY
    )
    return alignment.select(
        "race_id", *SEASON_KEY, "key_ord", "found_in", "season_aligned"
    )


def join_cardinality_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per season whether joining results to qualifying would fan out or leave rows unmatched.

    Cardinality is computed from per-key row counts, so the potentially exploding join is never run.
    """
    tables = SourceFolder(spark, source_dir)
    result_count = F.col("result_rows")
    match_count = F.col("qualifying_rows")
    return (
        _count_rows_by_side(tables, *ENTRY_KEY)
        .filter(result_count > 0)
        .join(get_race_seasons(tables), "race_id")
        .groupBy(*SEASON_KEY)
        .agg(
            F.sum(result_count).alias("rows_before"),
            F.sum(result_count * F.greatest(match_count, F.lit(1))).alias("rows_after"),
            F.sum(F.when(match_count == 0, result_count).otherwise(0)).alias(
                "unmatched_rows"
            ),
        )
        .withColumn("preserved", F.col("rows_after") == F.col("rows_before"))
    )


def _load_labelled_datasets(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Load results and qualifying without their row ids, labelled ``race``, ``sprint`` or ``qualifying``."""
    return (
        tables["keyed_results"]
        .drop("result_id")
        .withColumnRenamed("session_type", "dataset"),
        tables["keyed_qualifying"]
        .drop("qualify_id")
        .withColumn("dataset", F.lit("qualifying")),
    )


def _count_rows_by_side(tables: Tables, *keys: str) -> DataFrame:
    results = filter_by_session(tables["keyed_results"], RACE)
    return count_keys_by_side(
        keys, result_rows=results, qualifying_rows=tables["keyed_qualifying"]
    )
