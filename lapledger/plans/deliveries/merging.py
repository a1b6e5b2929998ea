"""Upsert delivered files into stored tables, replacing each sheet in full with its latest file."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.operators.conform import union_by_name
from lapledger.operators.dedupe import latest
from lapledger.operators.joins import count_keys_by_side, semi_join, anti_join, lookup
from lapledger.operators.race_ids import assign_by_fixed_blocks
from lapledger.operators.sequence import number_rows
from lapledger.plans.deliveries.ingest import filter_files_by_kind
from lapledger.plans.standard.dimensions import Dimensions
from lapledger.plans.standard.results import SHEET_RACE_RESULTS, standardize_results
from lapledger.plans.standard.schemas import RESULT_VALUE_COLUMNS, get_session_schema
from lapledger.plans.standard.storing import find_incomplete_rows
from lapledger.rules import ENTRY_KEY, RACE, ROW_KEY, SEASON_KEY, SHEET_KEY
from lapledger.runtime import run_concurrently, materialize
from lapledger.sources import filesystem
from lapledger.sources.deliveries import LAYOUTS, parse_stored_files, filter_well_formed
from lapledger.sources.keyed_table import KeyedTable
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import (
    SourceFolder,
    filter_by_session,
    deduplicate_sheet_lines,
)

# Sort key for the deliveries of a sheet; higher values are newer.
DELIVERY_ORDER = ("modified_at", "file_id")


def get_sheets_table(
    output: OutputFolder, file_kind: str, name: str | None = None
) -> KeyedTable:
    """Return the table of current sheet lines. ``file_id`` and ``modified_at`` identify the source delivery."""
    value_ddl = ", ".join(
        f"{column} {field.data_type.simpleString()}"
        for column, field in LAYOUTS[file_kind].items()
    )
    key_ddl = "series_id bigint, season int, session_type string, row_ord bigint"
    schema = f"{key_ddl}, file_id bigint, {value_ddl}, modified_at timestamp_ntz"
    return KeyedTable(
        output, name or f"{file_kind}_sheets", SHEET_KEY, schema, ["season"]
    )


def current_race_results(output: OutputFolder) -> KeyedTable:
    """Return the table of standardised race results with all deliveries applied."""
    schema = (
        get_session_schema("race_results")
        .add("file_id", "long")
        .add("modified_at", "timestamp_ntz")
    )
    return KeyedTable(output, "current_race_results", SEASON_KEY, schema, ["season"])


def filter_files_with_season(season_files: DataFrame, file_kind: str) -> DataFrame:
    """Return the files of the given kind whose name contains a season, which is needed to identify the sheet."""
    files = filter_files_by_kind(season_files, file_kind).filter(all_not_null("season"))
    return files.select(*SHEET_KEY, *DELIVERY_ORDER, "csv_text")


def parse_delivered_rows(files: DataFrame, file_kind: str) -> DataFrame:
    """Parse the files from :func:`filter_files_with_season` and materialise their well-formed rows.

    A file with no rows does not count as a delivery.
    """
    return materialize(
        filter_well_formed(parse_stored_files(files, LAYOUTS[file_kind])).drop(
            "line", "surplus_fields"
        )
    )


def filter_newer_deliveries(deliveries: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the files, or their rows, that are newer than the stored version of their sheet."""
    version = F.struct(*DELIVERY_ORDER)
    stored_versions = (
        table.read()
        .filter(all_not_null("file_id"))
        .select(*table.key, version.alias("stored"))
        .distinct()
    )
    return lookup(
        deliveries,
        stored_versions,
        table.key,
        "left_anti",
        where=version <= F.col("stored"),
    )


def keep_latest_delivery(rows: DataFrame, sheet_key: Sequence[str]) -> DataFrame:
    """Return the rows from the latest delivery of each sheet."""
    latest_files = latest(
        rows.select(*sheet_key, *DELIVERY_ORDER).distinct(), sheet_key, *DELIVERY_ORDER
    )
    return lookup(rows, latest_files.select("file_id"), ["file_id"], "left_semi")


def upsert_delivered_seasons(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered result files into the stored sheets, and return the merged table.

    The first run writes the source sheets and then replaces those that have a delivery. Later runs write only the
    sheets changed by a delivery or a late-arriving line, and always produce the same result as a full rebuild.
    """
    tables = SourceFolder(spark, source_dir)
    sheets_table = get_sheets_table(OutputFolder(spark, output_dir), "results")
    source_rows = number_rows(
        deduplicate_sheet_lines(tables["named_results"], *LAYOUTS["results"]),
        SHEET_KEY,
        "line_no",
    )

    def load_latest_deliveries() -> DataFrame:
        return keep_latest_delivery(
            parse_delivered_rows(
                filter_files_with_season(tables["season_files"], "results"), "results"
            ),
            SHEET_KEY,
        )

    if sheets_table.exists():
        delivered_rows = load_latest_deliveries()
        sheets_table.synchronize(
            union_by_name(
                anti_join(source_rows, delivered_rows, SHEET_KEY), delivered_rows
            )
        )
    else:
        sheets_table.upsert(
            run_concurrently(
                spark, load_latest_deliveries, lambda: sheets_table.upsert(source_rows)
            )[0]
        )
    return sheets_table.read().drop("modified_at")


def standardize_delivered_results(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert delivered race files to the standard schema and replace only their seasons in the stored results.

    Other seasons come from the ``build_race_results`` table, if it exists in the output folder. Every run resolves
    the deliveries against the current races, drivers, rosters and corrections, so fixes for reported issues are
    picked up. Only changed seasons are written. Returns the results for the seasons that come from deliveries.
    """
    tables = SourceFolder(spark, source_dir)
    output = OutputFolder(spark, output_dir)
    delivered_rows = parse_delivered_rows(
        filter_files_with_season(
            filter_by_session(tables["season_files"], RACE), "results"
        ),
        "results",
    )
    filtered_tables = {
        name: semi_join(tables[name], delivered_rows, SEASON_KEY)
        for name in ("races", "season_drivers")
    }
    dimensions = Dimensions(ChainMap(filtered_tables, tables))
    sheets = dimensions.materialize_with(
        keep_latest_delivery(delivered_rows, SEASON_KEY), "calendar", "teams"
    )
    rows = assign_by_fixed_blocks(sheets, dimensions.calendar).rows
    current_results = standardize_results(
        rows, dimensions.entrants(sheets), *DELIVERY_ORDER
    )
    if filesystem.exists(spark, output.path_of(SHEET_RACE_RESULTS)):
        base_results = output.read(
            SHEET_RACE_RESULTS, get_session_schema("race_results")
        )
        current_results = union_by_name(
            anti_join(base_results, sheets, SEASON_KEY), current_results
        )
    results_table = current_race_results(output)
    results_table.synchronize(current_results)

    standardized = (
        results_table.read()
        .filter(all_not_null("file_id"))
        .select(*ROW_KEY, "file_id", *ENTRY_KEY, *RESULT_VALUE_COLUMNS)
    )
    unmatched_rows = standardized.filter(F.isnull("race_id"))
    mismatched_sheets = count_keys_by_side(
        SEASON_KEY, row_count=unmatched_rows, race_count=tables["races"]
    ).filter("row_count > 0")
    output.report(
        delivered_misfit_sheets=mismatched_sheets,
        delivered_incomplete_rows=find_incomplete_rows(standardized),
    )
    return standardized
