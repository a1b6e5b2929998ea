"""Deduplicate rows by key.

These use aggregations rather than window functions, so duplicates are reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the last row per key, preserving nulls. Rows that tie on ``order_by`` must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], *order_by: str) -> DataFrame:
    """Return the first row per key, preserving nulls. Rows that tie on ``order_by`` must be exact duplicates."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    # One aggregate per column lets Catalyst prune the unused ones and hash-aggregate the numeric ones.
    sort_key = F.col(order_by[0]) if len(order_by) == 1 else F.struct(*order_by)
    return df.groupBy(*keys).agg(
        *(
            agg_func(name, sort_key).alias(name)
            for name in df.columns
            if name not in keys
        )
    )
