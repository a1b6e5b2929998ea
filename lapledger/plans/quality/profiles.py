"""Data profiling for the source tables: null counts, value frequencies and distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.lap_times import SEGMENTS, parse_lap_seconds
from lapledger.functions.numbers import position_from_text
from lapledger.functions.outcomes import decode_outcome
from lapledger.functions.text import light_key
from lapledger.operators.conform import union_with_label
from lapledger.operators.profile import (
    QUARTILES,
    describe,
    profile_columns,
    value_counts,
)
from lapledger.rules import RACE
from lapledger.sources.tables import (
    SourceFolder,
    filter_by_session,
    deduplicate_sheet_lines,
)

_FACT_TABLES = (
    "named_results",
    "named_qualifying",
    "keyed_results",
    "keyed_qualifying",
)

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%. An accuracy of 2,000
# limits the relative rank error of each quartile to 0.05%.
_HLL_LG_CONFIG_K = 14
_QUARTILE_ACCURACY = 2_000


def profile_source_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the four raw fact tables: its type, nulls and missing-value markers."""
    tables = SourceFolder(spark, source_dir)
    return union_with_label(
        "table_name", {name: profile_columns(tables[name]) for name in _FACT_TABLES}
    )


def result_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each track, position, team and outcome value in the result sheets, ranked by descending frequency."""
    columns = ("track", "position_text", "team", "outcome")
    counts = value_counts(
        deduplicate_sheet_lines(
            SourceFolder(spark, source_dir)["named_results"], *columns
        ),
        columns,
    )
    return counts.select(
        "column_name",
        "count_rank",
        "column_value",
        F.col("row_count").alias("line_count"),
    )


def describe_result_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the time gaps and finishing positions of each season, with exact quartiles."""
    lines = deduplicate_sheet_lines(
        filter_by_session(SourceFolder(spark, source_dir)["named_results"], RACE),
        "position_text",
        "outcome",
    )
    measures = {
        "time_gap_sec": decode_outcome("outcome")["time_gap_sec"],
        "finish_position": position_from_text("position_text"),
    }
    unpivoted = lines.withColumns(measures).unpivot(
        "season", list(measures), "measure", "value"
    )
    return describe(unpivoted, ["measure", "season"], "value")


def approx_lap_time_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate qualifying lap time quartiles per track, as a baseline for outlier detection."""
    lines = deduplicate_sheet_lines(
        SourceFolder(spark, source_dir)["named_qualifying"].filter(
            all_not_null("track")
        ),
        "track",
        *SEGMENTS,
    )
    quartiles = F.percentile_approx(
        "seconds", list(QUARTILES.values()), _QUARTILE_ACCURACY
    )
    return (
        lines.withColumns({segment: parse_lap_seconds(segment) for segment in SEGMENTS})
        .select("track", F.explode(F.array(*SEGMENTS)).alias("seconds"))
        .filter(all_not_null("seconds"))
        .groupBy("track")
        .agg(
            F.count("*").alias("time_count"),
            *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        )
    )


def approx_distinct_entrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct driver and team counts per track, shuffling only HyperLogLog sketches."""
    return (
        SourceFolder(spark, source_dir)["named_results"]
        .filter(all_not_null("track"))
        .withColumn("driver_key", light_key("driver_name"))
        .groupBy("track")
        .agg(
            F.count("*").alias("loaded_rows"),
            _estimate_distinct_count("driver_key").alias("driver_estimate"),
            _estimate_distinct_count("team").alias("team_estimate"),
        )
    )


def _estimate_distinct_count(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _HLL_LG_CONFIG_K))
