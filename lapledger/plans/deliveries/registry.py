"""Register a folder of raw CSV files as deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.functions.columns import all_not_null
from lapledger.operators.joins import anti_join, lookup
from lapledger.plans.deliveries.ingest import FILE_KEY, discover_files, with_file_ids
from lapledger.plans.deliveries.tagging import write_tagged_copies
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources import filesystem
from lapledger.sources.deliveries import extract_season
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import SOURCE_SCHEMAS, SourceFolder

# Matches the source table name so that delivery jobs can use the output folder as their source folder.
REGISTRY = "season_files.parquet"


def import_delivery_folder(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Discover the CSV files in a folder, register each once, and write a tagged copy under its original name.

    ``folder`` defaults to ``deliveries`` in the source folder and has one subfolder per series id. Files are stored
    unchanged in the output folder's ``season_files`` table, copies are written to ``tagged_deliveries``, and files
    of unknown kind or series are reported. Returns one row per registered file with total and matched row counts.
    """
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    discovered_files = discover_files(spark, folder or f"{tables.folder}/deliveries")
    is_recognised = all_not_null("series_id", "file_kind")
    files = _register_files(discovered_files.filter(is_recognised), output)
    path = F.concat_ws("/", "subfolder", "file_name")
    counts, _ = run_concurrently(
        spark,
        lambda: write_tagged_copies(
            files, tables["drivers"], path, output, "tagged_deliveries"
        ),
        lambda: output.report(
            unrecognised_files=discovered_files.filter(~is_recognised).select(
                "subfolder", "file_name", "byte_count"
            )
        ),
    )
    metadata_columns = (
        "file_id",
        "file_kind",
        "session_type",
        extract_season("file_name").alias("season"),
        "modified_at",
    )
    file_metadata = files.select(*FILE_KEY, *metadata_columns, "byte_count")
    summary = lookup(
        file_metadata,
        counts.select("file_id", "row_count", "matched_rows"),
        ["file_id"],
    )
    return summary.fillna(0, ["row_count", "matched_rows"])


def _register_files(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Synchronise the registry table with ``files`` and return the files with their ids.

    A file keeps its id if its name, modification time and content are unchanged. New files are appended; the table
    is only overwritten when a registered file has been modified or deleted.
    """
    schema = StructType.fromDDL(SOURCE_SCHEMAS["season_files"])
    if not filesystem.exists(output.spark, output.path_of(REGISTRY)):
        files = with_file_ids(files)
        output.write(REGISTRY, files.select(*schema.names))
        return files

    join_key = [*FILE_KEY, "modified_at", "digest"]
    digest = F.sha2("csv_text", 256)
    existing_files = materialize(
        output.read(REGISTRY, schema)
        .withColumn("digest", digest)
        .select(*join_key, "file_id")
    )
    files = files.withColumn("digest", digest)
    new_files = with_file_ids(
        anti_join(files, existing_files, join_key),
        (existing_files.agg(F.max("file_id")).first()[0] or 0) + 1,
    )
    registered_files = lookup(files, existing_files, join_key, "inner").unionByName(
        new_files
    )
    if not anti_join(existing_files, files, join_key).isEmpty():
        output.write(REGISTRY, registered_files.select(*schema.names))
    elif not new_files.isEmpty():
        output.writer(REGISTRY, new_files.select(*schema.names)).mode("append").save()
    return registered_files
