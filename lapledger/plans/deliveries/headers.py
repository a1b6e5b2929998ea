"""Detect schema drift in the headers of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.csv_fields import field_values
from lapledger.functions.text import light_key, trimmed
from lapledger.operators.checks import LEFTOVER_COLUMN_PATTERN
from lapledger.operators.joins import lookup
from lapledger.runtime import materialize
from lapledger.sources.deliveries import extract_header_line
from lapledger.sources.tables import SourceFolder


def schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag files whose header differs from the baseline, lacks a track column or has leftover columns.

    The baseline is the first header of the same file kind and session type.
    """
    group_key = ["file_kind", "session_type"]
    files = SourceFolder(spark, source_dir)["season_files"]
    headers = materialize(
        files.select(
            "file_id", *group_key, extract_header_line("csv_text").alias("header")
        )
    )
    headers = headers.withColumn("names", field_values("header"))
    baselines = (
        headers.filter(all_not_null("header"))
        .groupBy(*group_key)
        .agg(F.min_by("names", "file_id").alias("first_names"))
    )
    column_names = F.coalesce("names", F.array())
    leftover_columns = F.filter(
        F.transform(column_names, trimmed),
        lambda name: name.rlike(LEFTOVER_COLUMN_PATTERN),
    )
    return lookup(headers, baselines, group_key).select(
        "file_id",
        F.array_size(column_names).alias("column_count"),
        column_names.eqNullSafe(F.col("first_names")).alias("matches_first"),
        F.array_contains(F.transform(column_names, light_key), "track").alias(
            "has_track"
        ),
        F.array_join(leftover_columns, "|").alias("stray_columns"),
    )
