"""Lookup joins and key comparisons.

None of these functions force a broadcast join. Spark broadcasts a side only when its size is under
the session's threshold, and uses a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.operators.conform import union_with_label

# Adds lookup columns to a DataFrame of keys, preserving its existing columns.
Resolver = Callable[[DataFrame], DataFrame]


def lookup(
    rows: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join the dimension's columns onto ``rows``, replacing columns of the same name.

    The dimension must have at most one match per row; ``where`` adds an extra join condition.
    Null keys do not match unless ``match_nulls`` is set.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides of the join
    come directly from a shuffle. A dimension just aggregated on the join keys would skip its shuffle;
    null-safe equality forces one, at no cost when the dimension is broadcast. It also stops a downstream
    aggregation from reusing the join's partitioning, which would disable skew join optimisation.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    if not match_nulls:
        dimension = dimension.filter(all_not_null(*keys))
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    if where is not None:
        condition.append(where)
    dimension = dimension.withColumnsRenamed(aliases)
    replaced_cols = [] if how in ("left_semi", "left_anti") else dimension.columns
    return (
        rows.drop(*replaced_cols)
        .join(dimension, condition, how)
        .drop(*aliases.values())
    )


def lookup_within_block(
    rows: DataFrame, dimension: DataFrame, block_col: str, keys: Sequence[str]
) -> DataFrame:
    """Run a left :func:`lookup` on ``block_col`` and ``keys`` while partitioning by ``block_col`` only.

    Each row is compared with every dimension row in its block, so one side must have few rows per block.
    """
    aliases = {key: f"_lookup_{key}" for key in (block_col, *keys)}
    # Use between: Spark would treat an equality as a join key and shuffle the rows by it.
    key_conditions = (
        F.col(key).between(F.col(aliases[key]), F.col(aliases[key])) for key in keys
    )
    dimension = dimension.withColumnsRenamed(aliases)
    condition = [F.col(block_col) == F.col(aliases[block_col]), *key_conditions]
    return (
        rows.drop(*dimension.columns)
        .join(dimension, condition, "left")
        .drop(*aliases.values())
    )


def lookup_by_block(
    rows: DataFrame,
    block_expr: Column,
    *lookups: tuple[DataFrame | Resolver, Sequence[str]],
) -> DataFrame:
    """Apply several left lookups, each a (dimension or resolver, keys) pair, with a single shuffle of ``rows``.

    Rows are partitioned by ``block_expr``, and each partition receives the dimension rows it needs. Blocks must be
    small and should co-locate rows with equal keys. Each lookup rescans ``rows``, so materialise it first.
    """
    num_partitions = max(rows.rdd.getNumPartitions(), 1)
    bucketed = rows.withColumn(
        "_place", F.pmod(F.hash(block_expr), F.lit(num_partitions))
    )
    # DataFrames co-partitioned by partition id can join on that id and additional keys without another shuffle.
    joined = bucketed.repartitionById(num_partitions, "_place")
    for source, keys in lookups:
        aliases = {key: f"_lookup_{key}" for key in ("_place", *keys)}
        distinct_keys = bucketed.select(*aliases).distinct()
        lookup_df = (
            source(distinct_keys)
            if callable(source)
            else lookup(distinct_keys, source, keys, "inner")
        )
        lookup_df = lookup_df.withColumnsRenamed(aliases).repartitionById(
            num_partitions, aliases["_place"]
        )
        condition = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
        joined = (
            joined.drop(*lookup_df.columns)
            .join(lookup_df.hint("shuffle_hash"), condition, "left")
            .drop(*aliases.values())
        )
    return joined.drop("_place")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or does not exist in ``other``."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def fill_missing(
    rows: DataFrame, fallback: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` from ``fallback``, which must have one row per key."""
    joined = lookup(
        rows, fallback.select(*keys, F.col(column).alias("_fallback")), keys
    )
    return joined.withColumn(column, F.coalesce(column, "_fallback")).drop("_fallback")


def replace_aliases(rows: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace exact matches in one pass using an (alias, value) mapping table; other values are unchanged."""
    joined = lookup(rows, aliases.toDF(column, "_replacement"), [column])
    return joined.withColumn(column, F.coalesce("_replacement", column)).drop(
        "_replacement"
    )


def count_keys_by_side(keys: Sequence[str], **sides: DataFrame) -> DataFrame:
    """Return one row per distinct key, with a row count column for each side.

    The counts give the set differences in both directions and the join cardinality, using a single
    shuffle of pre-aggregated keys.
    """
    unioned = union_with_label(
        "_side", {name: side.select(*keys) for name, side in sides.items()}
    )
    return unioned.groupBy(*keys).agg(
        *(F.count_if(F.col("_side") == name).alias(name) for name in sides)
    )
