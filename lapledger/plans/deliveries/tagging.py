"""Append driver ids to delivered CSV files, preserving their original format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.text import folded_key
from lapledger.plans.deliveries.ingest import get_file_bucket, load_delivered_files
from lapledger.plans.identity.drivers import group_drivers_by_key, match_names
from lapledger.runtime import materialize
from lapledger.sources.deliveries import (
    LAYOUTS,
    extract_header_line,
    parse_stored_files,
    filter_well_formed,
)
from lapledger.sources.output import OutputFolder
from lapledger.sources.plain_files import write_files
from lapledger.sources.tables import SourceFolder

_DRIVER_LAYOUT = {"driver_name": LAYOUTS["results"]["driver_name"]}

# File names are limited to 255 bytes, and a character can take up to four bytes.
_MAX_STEM_LENGTH = 57


def tag_files_with_driver_ids(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Copy each delivered file with a ``driver_id`` column appended, and return match counts per file.

    File names are not unique across deliveries, so copies go to ``tagged_files/<bucket>/<file_id>_<name>.csv``.
    If ``folder`` is given, files are read from its subfolders (one per series) instead of ``season_files``.
    """
    tables = SourceFolder(spark, source_dir)
    files = load_delivered_files(tables, folder)
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"(?i)\.csv\z", ""), r"[/\\:\p{Cntrl}]", "_"
    )
    path = F.format_string(
        "%s/%d_%s.csv",
        get_file_bucket("file_id"),
        "file_id",
        F.substring(stem, 1, _MAX_STEM_LENGTH),
    )
    match_counts = write_tagged_copies(
        files, tables["drivers"], path, OutputFolder(spark, output_dir), "tagged_files"
    )
    return (
        files.select("file_id", "file_name")
        .join(match_counts, "file_id", "left")
        .fillna(0)
    )


def write_tagged_copies(
    files: DataFrame,
    drivers: DataFrame,
    path: Column,
    output: OutputFolder,
    output_name: str,
) -> DataFrame:
    """Overwrite ``output_name`` with a tagged copy of each file at its ``path``, and return counts by ``file_id``.

    Copies preserve the original columns, quoting and row order. Name matching is accent-insensitive and
    does not apply overrides.
    """
    csv_files = files.filter(F.col("file_kind").isin(*LAYOUTS)).select(
        "file_id", path.alias("path"), "csv_text"
    )
    records = filter_well_formed(parse_stored_files(csv_files, _DRIVER_LAYOUT))
    tagged = match_names(records, group_drivers_by_key(drivers, folded_key), folded_key)
    separators = F.repeat(F.lit(","), 1 - F.col("surplus_fields"))
    line = F.concat_ws(
        "", "line", separators, F.col("driver_id").cast("string"), F.lit("\n")
    )
    tagged = materialize(
        tagged.select("file_id", "driver_id", "path", "row_ord", line.alias("text"))
    )

    header = F.concat(extract_header_line("csv_text"), F.lit(",driver_id\n"))
    headers = csv_files.select(
        "path", F.lit(-1).alias("piece_no"), header.alias("text")
    ).filter(all_not_null("text"))
    write_files(
        headers.union(tagged.select("path", "row_ord", "text")),
        output.emptied(output_name),
    )
    return tagged.groupBy("file_id").agg(
        F.count("*").alias("row_count"),
        F.count("driver_id").alias("matched_rows"),
        F.count_if(F.isnull("driver_id")).alias("unmatched_rows"),
        F.count_distinct("driver_id").alias("distinct_drivers"),
    )
