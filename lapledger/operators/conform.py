"""Handle schema drift by conforming DataFrames to a common schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from lapledger.functions.columns import quoted
from lapledger.functions.numbers import decimal_number, whole_number


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Union DataFrames, recording each row's source key (such as its season) in ``label_col``."""
    labelled_dfs = (
        df.select(F.lit(key).alias(label_col), *_quoted_columns_except(df, label_col))
        for key, df in dfs.items()
    )
    return union_by_name(*labelled_dfs)


def select_allowed_columns(df: DataFrame, allowed: Collection[str]) -> DataFrame:
    """Select the allowed columns in their existing order, ignoring any that are missing."""
    return df.drop(*(name for name in df.columns if name not in allowed))


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set or null out columns on the rows that match ``condition``, leaving other rows unchanged."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def cast_or_null(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``. Integers may be written as ``12.0``; unparseable values become null."""
    if isinstance(data_type, IntegralType):
        return whole_number(text, data_type.simpleString())
    if isinstance(data_type, FractionalType):
        return decimal_number(text).try_cast(data_type)
    return text.try_cast(data_type)


def conform_to_schema(
    df: DataFrame, schema: StructType, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename, reorder and cast columns to match ``schema`` exactly.

    Headers are trimmed and matched case-insensitively, directly or through ``aliases`` (header to column name);
    the leftmost match is used. Extra columns are dropped, and missing columns are filled with nulls.
    """
    target_names = {header.lower(): name for header, name in (aliases or {}).items()}
    source_fields = {}
    for field in df.schema:
        header = field.name.strip().lower()
        source_fields.setdefault(target_names.get(header, header).lower(), field)

    def conform_column(name: str, data_type: DataType) -> Column:
        source = source_fields.get(name.lower())
        if source is None:
            return F.lit(None).cast(data_type)
        value = F.col(quoted(source.name))
        if source.dataType == data_type:
            return value
        return (
            cast_or_null(value, data_type)
            if isinstance(source.dataType, StringType)
            else value.try_cast(data_type)
        )

    return df.select(
        *(
            conform_column(field.name, field.dataType).alias(field.name)
            for field in schema
        )
    )


def _quoted_columns_except(df: DataFrame, excluded: str) -> list[str]:
    return [quoted(name) for name in df.columns if name != excluded]
