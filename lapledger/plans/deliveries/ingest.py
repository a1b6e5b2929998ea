"""Ingest delivered CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.functions.text import regexp_extract_or_null
from lapledger.operators.joins import anti_join, lookup
from lapledger.operators.ranking import with_row_numbers
from lapledger.rules import RACE, SHEET_KEY, SPRINT
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources import filesystem
from lapledger.sources.deliveries import (
    LAYOUTS,
    detect_file_kind,
    filter_malformed,
    parse_folder,
    parse_stored_files,
    extract_season,
    filter_well_formed,
)
from lapledger.sources.output import OutputFolder
from lapledger.sources.plain_files import read_files, write_files
from lapledger.sources.tables import SourceFolder

# Columns that uniquely identify a file within a delivery folder.
FILE_KEY = ("series_id", "file_name")

_NUM_BUCKETS = 16


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder with one subfolder per series into a materialised DataFrame with ``season_files`` metadata.

    ``file_kind`` is inferred from the header, ``session_type`` from the file name and ``series_id`` from the
    subfolder. ``file_kind`` and ``series_id`` are null if they cannot be inferred. ``file_id`` is not assigned yet.
    """
    files = (
        read_files(spark, folder)
        .withColumn("csv_text", F.col("content").cast("string"))
        .drop("content")
    )
    metadata_columns = {
        "series_id": regexp_extract_or_null(
            "subfolder", r"\A(?:0|-?[1-9][0-9]*)\z"
        ).try_cast("long"),
        "file_kind": detect_file_kind("csv_text"),
        "session_type": F.when(F.lower("file_name").contains(SPRINT), SPRINT).otherwise(
            RACE
        ),
    }
    return materialize(files.withColumns(metadata_columns))


def with_file_ids(files: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign a sequential ``file_id`` to discovered files in order of modification time."""
    file_ids = with_row_numbers(
        files.select(*FILE_KEY, "modified_at"),
        [],
        first_id,
        file_id=["modified_at", *FILE_KEY],
    )
    return lookup(files, materialize(file_ids.drop("modified_at")), FILE_KEY)


def load_delivered_files(tables: SourceFolder, folder: str | None) -> DataFrame:
    """Return the ``season_files`` table or, if ``folder`` is given, the files :func:`discover_files` recognises."""
    if folder is None:
        return tables["season_files"]
    return with_file_ids(
        discover_files(tables.spark, folder).filter(
            all_not_null("series_id", "file_kind")
        )
    )


def filter_files_by_kind(season_files: DataFrame, file_kind: str) -> DataFrame:
    """Return the delivered files of the given kind, with ``season`` extracted from the file name."""
    return season_files.filter(F.col("file_kind") == file_kind).withColumn(
        "season", extract_season("file_name")
    )


def get_file_bucket(id_column: str) -> Column:
    """Map a file id to one of a fixed number of bucket folders."""
    return F.hex(F.pmod(id_column, F.lit(_NUM_BUCKETS)))


def archive_raw_files(files: DataFrame, output: OutputFolder, name: str) -> str:
    """Write deliveries that are not yet archived to the raw archive as plain files, and return its path.

    Each file is named by its id and content hash, so a modified file is archived again.
    """
    output.claim(name)
    spark = output.spark
    archive_path = output.path_of(name)
    pending_files = files.filter(F.col("csv_text") != "").withColumn(
        "landed_as", _archive_file_name()
    )
    if filesystem.exists(spark, archive_path):
        archived_files = spark.read.load(
            archive_path, "binaryFile", recursiveFileLookup="true"
        )
        pending_files = anti_join(
            pending_files,
            archived_files.select(_basename(F.col("path")).alias("landed_as")),
            ["landed_as"],
        )
    path = F.concat_ws("/", get_file_bucket("file_id"), "landed_as").alias("path")
    write_files(
        pending_files.select(
            path, F.lit(0).alias("piece_no"), F.col("csv_text").alias("text")
        ),
        archive_path,
    )
    filesystem.touch(spark, f"{archive_path}/_SUCCESS")
    return archive_path


def store_records(
    records: DataFrame, files: DataFrame, file_kind: str, output: OutputFolder
) -> DataFrame:
    """Write parsed records to a table partitioned by season, adding their file's series, season and session type.

    Records with more fields than their header are quarantined. Their ``row_ord`` is not reused, so the gap
    remains visible.
    """
    valid_rows = lookup(
        filter_well_formed(records),
        files.select("file_id", *SHEET_KEY),
        ["file_id"],
        "inner",
    )
    table_name = f"delivered_{file_kind}"
    written, _ = run_concurrently(
        output.spark,
        lambda: output.write(
            table_name,
            valid_rows.select("file_id", "row_ord", *SHEET_KEY, *LAYOUTS[file_kind]),
            ["season"],
        ),
        lambda: output.quarantine(table_name, filter_malformed(records)),
    )
    return written


def ingest_result_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    archive: bool = True,
    folder: str | None = None,
) -> DataFrame:
    """Load delivered race and sprint result files into one table in line order, handling header variations.

    New rows of ``season_files`` are archived as plain files under ``landing``, and all files are read from there.
    Set ``archive=False`` to parse them directly from the table. If ``folder`` is given, files are read from its
    per-series subfolders instead.
    """
    return _ingest(
        SourceFolder(spark, source_dir),
        OutputFolder(spark, output_dir),
        "results",
        archive,
        folder,
    )


def ingest_qualifying_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    archive: bool = True,
    folder: str | None = None,
) -> DataFrame:
    """Load delivered qualifying files into one table in line order, accepting either Q or SQ segment headers.

    See :func:`ingest_result_files` for ``archive`` and ``folder``.
    """
    return _ingest(
        SourceFolder(spark, source_dir),
        OutputFolder(spark, output_dir),
        "qualifying",
        archive,
        folder,
    )


def _ingest(
    tables: SourceFolder,
    output: OutputFolder,
    file_kind: str,
    archive: bool,
    folder: str | None,
) -> DataFrame:
    files = filter_files_by_kind(load_delivered_files(tables, folder), file_kind)
    layout = LAYOUTS[file_kind]
    if archive and folder is None:
        archived_records = parse_folder(
            tables.spark,
            archive_raw_files(files, output, f"landing/{file_kind}"),
            layout,
            _basename,
        )
        current_files = files.select(_archive_file_name().alias("landed_as"), "file_id")
        records = lookup(
            archived_records.withColumnRenamed("file_id", "landed_as"),
            current_files,
            ["landed_as"],
            "inner",
        )
    else:
        records = materialize(
            parse_stored_files(files.select("file_id", "csv_text"), layout)
        )
    return store_records(records, files, file_kind, output)


def _archive_file_name() -> Column:
    return F.format_string("%d-%016x.csv", "file_id", F.xxhash64("csv_text"))


def _basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)
