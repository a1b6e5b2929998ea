"""Ingest the CSV files published by the two sources into source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from lapledger.functions.columns import any_null, all_not_null, quoted
from lapledger.functions.text import NULL_MARKER, null_if_marker
from lapledger.operators.checks import (
    with_row_assertion,
    require_no_violations,
    require_unique,
)
from lapledger.operators.conform import (
    conform_to_schema,
    select_allowed_columns,
    union_by_name,
)
from lapledger.rules import LINE_KEY, SEASON_KEY, SHEET_KEY
from lapledger.runtime import materialize
from lapledger.sources.deliveries import (
    LAYOUTS,
    NULL_MARKERS,
    Field,
    Layout,
    parse_folder,
    extract_season,
)
from lapledger.sources.filesystem import exists
from lapledger.sources.tables import SOURCE_SCHEMAS, SourceFolder

# Maps the keyed source's CSV headers to our column names, where they differ.
_SHARED_HEADERS = {
    "raceId": "race_id",
    "driverId": "driver_id",
    "constructorId": "constructor_id",
    "number": "car_no",
}
KEYED_HEADERS = {
    "races": {
        **_SHARED_HEADERS,
        "year": "season",
        "round": "round_no",
        "circuitId": "circuit_id",
        "name": "race_name",
        "date": "race_date",
        "time": "start_time",
    },
    "drivers": {**_SHARED_HEADERS, "driverRef": "driver_ref", "code": "driver_code"},
    "keyed_results": {
        **_SHARED_HEADERS,
        "resultId": "result_id",
        "position": "finish_pos",
        "positionText": "position_text",
        "positionOrder": "position_order",
        "time": "time_text",
        "milliseconds": "total_ms",
        "fastestLapTime": "fastest_lap_time",
        "fastestLapSpeed": "fastest_lap_speed",
        "statusId": "status_code",
    },
    "keyed_qualifying": {
        **_SHARED_HEADERS,
        "qualifyId": "qualify_id",
        "position": "quali_pos",
    },
}

_NAMED_LAYOUTS = {
    "named_results": {
        **LAYOUTS["results"],
        "fastest_lap": Field(StringType(), ("fastest lap",)),
    },
    "named_qualifying": LAYOUTS["qualifying"],
    "season_drivers": {
        name: LAYOUTS["results"][name] for name in ("driver_name", "car_no", "team")
    },
}

# All other tables are keyed by their first column. Result ids may overlap between races and sprints.
_COMPOSITE_KEYS = {
    "named_results": LINE_KEY,
    "named_qualifying": LINE_KEY,
    "season_drivers": (*SEASON_KEY, "line_no"),
    "keyed_results": ("result_id", "session_type"),
}


def import_csv(
    spark: SparkSession,
    table: str,
    path: str,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read CSV files and conform them to a source table's schema; ``path`` is a file, directory or glob.

    ``constants`` supplies columns missing from the files, usually ``series_id`` and ``session_type``. Files from
    the named source may each have a different header; the season comes from the file name and ``line_no``
    from the line order. Files for any other table must have the same header.
    """
    schema = StructType.fromDDL(SOURCE_SCHEMAS[table])
    if table in _NAMED_LAYOUTS:
        df = _read_season_files(spark, path, _NAMED_LAYOUTS[table])
    else:
        df = _read_uniform_files(spark, path)
    literal_columns = {name: F.lit(value) for name, value in (constants or {}).items()}
    return conform_to_schema(
        df.withColumns(literal_columns), schema, KEYED_HEADERS.get(table)
    )


def append_csv(
    tables: SourceFolder,
    table: str,
    path: str,
    constants: Mapping[str, object] | None = None,
) -> None:
    """Append the output of :func:`import_csv` to a source table, failing on null or duplicate keys.

    Downstream jobs rely on unique ids and a single version of each line. Load revised sheets into ``season_files``.
    """
    spark = tables.spark
    new_df = materialize(import_csv(spark, table, path, constants))
    keys = _COMPOSITE_KEYS.get(table, new_df.columns[:1])
    keys_df = select_allowed_columns(new_df, {*keys, *SHEET_KEY})
    require_no_violations(
        keys_df.filter(any_null(*keys_df.columns)),
        f"Rows for {table} lack a key; supply it as a constant",
    )
    existing_dfs = [tables[table]] if exists(spark, tables.path_of(table)) else []
    require_unique(
        union_by_name(
            new_df.select(*keys), *(df.select(*keys).distinct() for df in existing_dfs)
        ),
        keys,
    )
    new_df.write.mode("append").parquet(tables.path_of(table))


def _read_season_files(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    records_df = parse_folder(spark, path, layout).withColumn(
        "season", extract_season(F.substring_index("file_id", "/", -1))
    )
    records_df = with_row_assertion(
        records_df, all_not_null("season"), "A file name holds no season"
    )
    records_df = with_row_assertion(
        records_df,
        F.col("surplus_fields") <= 0,
        "A line has more fields than its header",
    )
    return records_df.withColumns(
        {"line_no": F.col("row_ord") + 2, "published_at": F.localtimestamp()}
    )


def _read_uniform_files(spark: SparkSession, path: str) -> DataFrame:
    raw_df = spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    null_markers = (*NULL_MARKERS, NULL_MARKER)
    return raw_df.select(
        *(
            null_if_marker(quoted(name), null_markers).alias(name)
            for name in raw_df.columns
        )
    )
