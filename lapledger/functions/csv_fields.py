"""Parse CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions.columns import as_column

# Possessive quantifiers keep matching linear-time and avoid a stack overflow on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def field_values(line: Column | str) -> Column:
    """Split a CSV line into an array of field values. Lines without quotes use a plain comma split."""
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote_field)).otherwise(
        F.split(line, ",")
    )


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(field)
