"""Self-joins within groups, for reports with one row per pair of members."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup


def pair_within_groups(
    df: DataFrame, group_cols: Sequence[str], member_col: str, tile_size: int = 256
) -> DataFrame:
    """Return one row per pair in a group, with non-group columns suffixed ``_a`` (the lower member) and ``_b``.

    To avoid skew, a group larger than ``tile_size`` is hashed into tiles of about that size, and each
    pair of tiles gets its own join key. Aggregate the result immediately, so that the pairs are
    partially aggregated as they are produced and never shuffled.
    """
    large_groups = (
        df.groupBy(*group_cols)
        .agg(F.ceil(F.count("*") / tile_size).alias("_tiles"))
        .filter(F.col("_tiles") > 1)
    )
    tiled = lookup(df, large_groups, group_cols).fillna({"_tiles": 1})
    value_cols = [name for name in df.columns if name not in group_cols]

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return tiled.select(
            *group_cols,
            F.pmod(F.xxhash64(member_col), "_tiles").alias(f"_tile_{suffix}"),
            F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias(
                f"_tile_{other_suffix}"
            ),
            *(F.col(name).alias(f"{name}_{suffix}") for name in value_cols),
        )

    pairs = (
        build_join_side("a", "b")
        .hint("merge")
        .join(build_join_side("b", "a"), [*group_cols, "_tile_a", "_tile_b"])
    )
    return pairs.filter(F.col(f"{member_col}_a") < F.col(f"{member_col}_b")).drop(
        "_tile_a", "_tile_b"
    )
