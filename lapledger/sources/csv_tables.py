"""Write and read tables as CSV with options that preserve values on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lapledger.sources.output import OutputFolder

# Use standard CSV quoting. Spark's defaults would escape with backslashes and trim surrounding whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Keep files small: values may contain newlines, so each file is unsplittable and read by a single task.
_RECORDS_PER_FILE = 1_000_000


def write_csv(
    output: OutputFolder,
    name: str,
    df: DataFrame,
    partition_by: Sequence[str],
    whole: bool = True,
) -> None:
    """Write partitioned CSV, overwriting the entire export if ``whole``, otherwise only the partitions in ``df``.

    Nulls and empty strings are both written as empty fields.
    """
    writer = output.writer(name, df, partition_by, whole).format("csv")
    writer.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_RECORDS_PER_FILE
    ).save()


def read_csv(output: OutputFolder, name: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_csv`, failing if a header or record does not match the schema."""
    reader = output.spark.read.options(
        **_CSV_OPTIONS, multiLine="true", enforceSchema="false", mode="FAILFAST"
    )
    return reader.csv(output.path_of(name), schema).select(*schema.names)
