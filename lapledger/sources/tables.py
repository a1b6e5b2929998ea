"""The source tables and their schemas.

Two sources describe the same races and share only ``series_id`` and ``season``. The *keyed* source
has integer ids and encodes null strings as ``\\N``. The *named* source has only names and line order.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from typing import Any

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapledger.functions.columns import all_not_null
from lapledger.operators.checks import require_schema
from lapledger.rules import LINE_KEY

# Input to the plans: a SourceFolder, or any mapping of the same table names to DataFrames.
Tables = Mapping[str, DataFrame]

SOURCE_SCHEMAS = {
    "races": """
        race_id bigint, series_id bigint, season int, round_no int, circuit_id bigint, race_name string,
        race_date date, start_time string, url string, quali_date string, sprint_date string""",
    "drivers": """
        driver_id bigint, driver_ref string, car_no int, driver_code string, forename string, surname string,
        dob date, nationality string, url string""",
    "keyed_results": """
        result_id bigint, race_id bigint, session_type string, driver_id bigint, constructor_id bigint, car_no int,
        grid int, finish_pos int, position_text string, position_order int, points double, laps int,
        time_text string, total_ms bigint, fastest_lap_time string, fastest_lap_speed double, status_code int""",
    "keyed_qualifying": """
        qualify_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, car_no int, quali_pos int,
        q1 string, q2 string, q3 string""",
    "named_results": """
        series_id bigint, season int, session_type string, line_no bigint, track string, position_text string,
        car_no int, driver_name string, team string, grid int, laps int, outcome string, points double,
        fastest_lap string, published_at timestamp_ntz""",
    "named_qualifying": """
        series_id bigint, season int, session_type string, line_no bigint, track string, position_text string,
        car_no int, driver_name string, team string, q1 string, q2 string, q3 string, laps int""",
    "season_drivers": """
        series_id bigint, season int, line_no bigint, driver_name string, abbreviation string, car_no int,
        team string, country string, birth_date string""",
    "season_files": """
        file_id bigint, series_id bigint, file_kind string, session_type string, file_name string,
        modified_at timestamp_ntz, csv_text string""",
    "weather_payloads": """
        payload_id bigint, lat double, lng double, obs_date date, fetched_at timestamp_ntz, http_status int,
        response string""",
    "corrections": """
        correction_id bigint, fix_kind string, driver_name string, driver_id bigint, series_id bigint, season int,
        line_no bigint, track string, position_text string, qualify_id bigint, result_id bigint, race_id bigint,
        block_size int""",
    "tyre_stints": """
        stint_id bigint, race_id bigint, driver_id bigint, stint_no int, compound string, first_lap int,
        last_lap int""",
    "venues": """
        race_name string, circuit_id bigint, circuit_name string, country string, lat double, lng double, alt int""",
    "track_aliases": "track_key string, race_key string",
}


class SourceFolder(Mapping[str, DataFrame]):
    """The source tables stored as ``<folder>/<name>.parquet``, each a file or a directory of files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path_of(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def path_of(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def fingerprint(self, table_names: Iterable[str]) -> str:
        """Hash the tables' file metadata to detect added, removed or rewritten files. No content is read."""
        files = self.spark.read.load(
            list(map(self.path_of, table_names)),
            "binaryFile",
            recursiveFileLookup="true",
        )
        return (
            files.agg(
                F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
            ).first()[0]
            or "EMPTY"
        )

    def check_schemas(self, table_names: Iterable[str]) -> None:
        """Fail if a stored table lacks a declared column, which would otherwise be read as nulls."""
        for name in table_names:
            actual_schema = self.spark.read.parquet(self.path_of(name)).schema
            require_schema(
                name,
                actual_schema,
                StructType.fromDDL(SOURCE_SCHEMAS[name]),
                exact=False,
            )


def create_inline_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from in-memory records, such as corrections; omitted columns are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(list(records), to_arrow_schema(struct_type)),
        struct_type,
    )


def filter_season_range(tables: Tables, first_season: int, last_season: int) -> Tables:
    """Return the tables with the calendar and the named source filtered to a season range at scan time."""
    seasonal_tables = ("races", "named_results", "named_qualifying", "season_drivers")
    return ChainMap(
        {
            name: tables[name].where(F.col("season").between(first_season, last_season))
            for name in seasonal_tables
        },
        tables,
    )


def nullify_columns(tables: Tables, *columns: str) -> Tables:
    """Return the tables with the given sheet columns set to null, to avoid reading, shuffling or storing them."""

    def nullify(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in df.dtypes
                if name in columns
            }
        )

    return ChainMap(
        {name: nullify(tables[name]) for name in ("named_results", "named_qualifying")},
        tables,
    )


def filter_by_session(df: DataFrame, session_type: str) -> DataFrame:
    """Filter rows to one session type (race or sprint)."""
    return df.where(F.col("session_type") == session_type)


def select_raw_lines(named_df: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and given columns of a named table, dropping null keys but keeping duplicates."""
    return named_df.where(all_not_null(*LINE_KEY)).select(*LINE_KEY, *columns)


def deduplicate_sheet_lines(named_df: DataFrame, *columns: str) -> DataFrame:
    """Select the line key and given columns of a named table, dropping null keys and duplicate rows."""
    return select_raw_lines(named_df, *columns).distinct()


def get_corrections(tables: Tables, fix_kind: str, *columns: str) -> DataFrame:
    """Return the manual corrections of one kind, with ``correction_id``, which defines their order."""
    return (
        tables["corrections"]
        .where(F.col("fix_kind") == fix_kind)
        .select("correction_id", *columns)
    )
