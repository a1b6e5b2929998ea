"""Parse delivered season CSV files, whose headers vary from file to file.

Spark's CSV reader maps the columns of all files by position, so it silently swaps values when the
header order drifts, and it does not preserve line order. Files are therefore read as *records*: text
lines with a ``row_ord``, whose fields are resolved by name against their own file's header.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType

from lapledger.functions.columns import prevent_filter_pushdown
from lapledger.functions.csv_fields import field_values
from lapledger.functions.text import light_key, regexp_extract_or_null, null_if_marker
from lapledger.operators.conform import cast_or_null
from lapledger.runtime import materialize, hash_repartition, get_max_window_rows

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "None")


@dataclass(frozen=True)
class Field:
    """A column's data type and its accepted lowercase header names."""

    data_type: DataType
    headers: tuple[str, ...]


Layout = Mapping[str, Field]

_ENTRANT_FIELDS = {
    "track": Field(StringType(), ("track",)),
    "position_text": Field(StringType(), ("position",)),
    "car_no": Field(IntegerType(), ("no",)),
    "driver_name": Field(StringType(), ("driver",)),
    "team": Field(StringType(), ("team",)),
}

# Expected layout for each file_kind.
LAYOUTS: dict[str, Layout] = {
    "results": {
        **_ENTRANT_FIELDS,
        "grid": Field(IntegerType(), ("starting grid",)),
        "laps": Field(IntegerType(), ("laps",)),
        "outcome": Field(StringType(), ("time/retired", "total time/gap/retirement")),
        "points": Field(DoubleType(), ("points",)),
    },
    "qualifying": {
        **_ENTRANT_FIELDS,
        "q1": Field(StringType(), ("q1", "sq1")),
        "q2": Field(StringType(), ("q2", "sq2")),
        "q3": Field(StringType(), ("q3", "sq3")),
        "laps": Field(IntegerType(), ("laps",)),
    },
}


def extract_season(file_name: Column | str) -> Column:
    """Extract the season from the first four consecutive digits in a file name; null if there are none."""
    return regexp_extract_or_null(file_name, "[0-9]{4}").cast("int")


def extract_header_line(csv_text: Column | str) -> Column:
    """Extract the first non-empty line of the CSV text; null if there is none."""
    return regexp_extract_or_null(
        csv_text, r"\A\x{FEFF}?+(?:\r?\n|\r\z)*+([^\n]+?)\r?(?:\n|\z)", 1
    )


def detect_file_kind(csv_text: Column | str) -> Column:
    """Infer ``file_kind`` from the header; null if it has neither a Q1 time column nor an outcome column."""
    header_names = F.transform(field_values(extract_header_line(csv_text)), light_key)
    discriminator_columns = {"qualifying": "q1", "results": "outcome"}
    headers_by_kind = {
        kind: F.lit(list(LAYOUTS[kind][column].headers))
        for kind, column in discriminator_columns.items()
    }
    return F.coalesce(
        *(
            F.when(F.arrays_overlap(header_names, headers), kind)
            for kind, headers in headers_by_kind.items()
        )
    )


def parse_stored_files(files_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse records from a DataFrame that holds each file's ``file_id`` and full contents (``csv_text``).

    Each record has the file's other columns, ``row_ord``, the layout's columns, the raw ``line``, and
    ``surplus_fields``: its field count minus the header's, negative for a short line. Lines are
    repartitioned before their fields are parsed, so a large file does not cause a straggler task.
    """
    file_lines_df = files_df.withColumn(
        "_lines", prevent_filter_pushdown(_lines("csv_text"))
    ).drop("csv_text")
    file_lines_df = _resolve_column_indexes(file_lines_df, F.get("_lines", 0), layout)
    data_lines = F.slice("_lines", 2, F.greatest(F.array_size("_lines"), F.lit(1)))
    lines_df = file_lines_df.select(
        "*", F.posexplode(data_lines).alias("row_ord", "line")
    ).drop("_lines")
    return _extract_fields(
        hash_repartition(
            lines_df,
            "file_id",
            F.expr(f"row_ord div {get_max_window_rows(files_df.sparkSession)}"),
        ),
        layout,
    )


def parse_folder(
    spark: SparkSession,
    input_dir: str,
    layout: Layout,
    get_file_id: Callable[[Column], Column] = lambda path: path,
) -> DataFrame:
    """Recursively parse all files in a directory into records, as in :func:`parse_stored_files`.

    ``get_file_id`` derives the ``file_id`` column from the file path. Large files are read as parallel input
    splits; lines are numbered within each split, then offset by the line count of the preceding splits.
    """
    raw_df = spark.read.text(input_dir, lineSep="\n", recursiveFileLookup=True)
    # Materialize to force a single scan, because splits and generated ids may differ between scans.
    lines_df = materialize(
        raw_df.select(
            get_file_id(F.col("_metadata.file_path")).alias("file_id"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_scanned"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        ).filter(F.col("line") != "")
    )
    file_window = Window.partitionBy("file_id").orderBy("_split")
    splits_df = (
        lines_df.groupBy("file_id", "_split")
        .agg(
            F.count("*").alias("_count"), F.min_by("line", "_scanned").alias("_opening")
        )
        .select(
            "file_id",
            "_split",
            (F.sum("_count").over(file_window) - F.col("_count")).alias(
                "_lines_before"
            ),
            F.first("_opening").over(file_window).alias("_header"),
        )
    )
    split_window = Window.partitionBy("file_id", "_split").orderBy("_scanned")
    records_df = (
        lines_df.withColumn("_place", F.row_number().over(split_window) - 1)
        .join(
            _resolve_column_indexes(splits_df, F.col("_header"), layout),
            ["file_id", "_split"],
        )
        .withColumn("row_ord", F.col("_lines_before") + F.col("_place") - 1)
        .filter(F.col("row_ord") >= 0)
        .drop("_split", "_scanned", "_place", "_lines_before", "_header")
    )
    return _extract_fields(records_df, layout)


def filter_well_formed(records_df: DataFrame) -> DataFrame:
    """Return records with no more fields than their header. Extra fields make the whole record unreliable."""
    return records_df.filter(F.col("surplus_fields") <= 0)


def filter_malformed(records_df: DataFrame) -> DataFrame:
    """Return records with more fields than their header, which :func:`filter_well_formed` excludes."""
    return records_df.filter(F.col("surplus_fields") > 0).select(
        "file_id", "row_ord", "surplus_fields", "line"
    )


def _lines(csv_text: Column | str) -> Column:
    text_without_bom = F.regexp_replace(csv_text, r"^\x{FEFF}", "")
    return F.array_remove(F.split(text_without_bom, r"\r?\n|\r\z"), "")


def _resolve_column_indexes(
    files_df: DataFrame, header: Column, layout: Layout
) -> DataFrame:
    """Compute the header's field count and the index of each layout column once per file."""

    def find_index(field: Field) -> Column:
        positions = F.array(
            *(F.array_position("_names", name) for name in field.headers)
        )
        return (F.array_min(F.array_remove(positions, 0)) - 1).cast("int")

    return (
        files_df.withColumn("_names", F.transform(field_values(header), light_key))
        .withColumns(
            {
                "_width": F.array_size("_names"),
                "_indexes": F.array(*map(find_index, layout.values())),
            }
        )
        .drop("_names")
    )


def _extract_fields(records_df: DataFrame, layout: Layout) -> DataFrame:
    def parse_field(index: int, field: Field) -> Column:
        return cast_or_null(
            null_if_marker(F.get("_fields", F.col("_indexes")[index]), NULL_MARKERS),
            field.data_type,
        )

    return (
        records_df.withColumn("_fields", prevent_filter_pushdown(field_values("line")))
        .withColumns(
            {
                name: parse_field(index, field)
                for index, (name, field) in enumerate(layout.items())
            }
        )
        .withColumn("surplus_fields", F.array_size("_fields") - F.col("_width"))
        .withColumn("row_ord", F.col("row_ord").cast("long"))
        .drop("_fields", "_indexes", "_width")
    )
