"""Export the result sheets as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.sources.csv_tables import read_csv, write_csv
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SourceFolder


def export_season_csv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    season: int | None = None,
) -> DataFrame:
    """Write the result lines as CSV, partitioned by season and session type, and read them back.

    If ``season`` is given, only that season's partitions are overwritten.
    """
    lines = SourceFolder(spark, source_dir)["named_results"].drop("published_at")
    if season is not None:
        lines = lines.filter(F.col("season") == season)
    output = OutputFolder(spark, output_dir)
    write_csv(
        output, "results_csv", lines.distinct(), ["season", "session_type"], whole=False
    )
    return read_csv(output, "results_csv", lines.schema)
