"""Row numbering and ranking by any sort order, for groups of any size.

Each operator first computes the group sizes. If none exceeds ``spark.lapledger.windowRows``, it uses a
plain window. Otherwise the rows are range-partitioned, which spreads a large group across tasks, and
processed by the chunked operators in :mod:`lapledger.operators.sequence`. The size check triggers a
Spark action, so materialise an expensive input first.

Both paths return the same rows and treat a null key as a regular group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.sequence import with_preceding_totals
from lapledger.runtime import materialize, get_max_window_rows

SortOrder = Sequence[Column | str]


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], start: int = 0, **orders: SortOrder
) -> DataFrame:
    """Add a row number column per keyword argument, numbering each group from ``start`` in that sort order.

    Sort orders must have no ties.
    """
    if _fits_plain_window(df, group_cols):
        window = Window.partitionBy(*group_cols)
        row_number = F.row_number()
        return df.withColumns(
            {
                name: row_number.over(window.orderBy(*order)).cast("long") + (start - 1)
                for name, order in orders.items()
            }
        )
    for name, order in orders.items():
        df = _distributed_preceding_sum(
            df, group_cols, order, F.lit(1), name
        ).withColumn(name, F.col(name) + start)
    return df


def with_positions(
    df: DataFrame, group_cols: Sequence[str], **orders: SortOrder
) -> DataFrame:
    """Add classification positions as 1-based integers, using :func:`with_row_numbers`."""
    numbered = with_row_numbers(df, group_cols, start=1, **orders)
    return numbered.withColumns({name: F.col(name).cast("int") for name in orders})


def with_rank(
    df: DataFrame, group_cols: Sequence[str], score_col: str, output_col: str
) -> DataFrame:
    """Rank the rows of each group by descending ``score_col``. Ties share a rank and leave gaps, as in SQL ``RANK``."""
    if _fits_plain_window(df, group_cols):
        return df.withColumn(
            output_col,
            F.rank().over(Window.partitionBy(*group_cols).orderBy(F.desc(score_col))),
        )
    score_counts = df.groupBy(*group_cols, score_col).agg(
        F.count("*").alias("_holders")
    )
    ranks = _distributed_preceding_sum(
        score_counts, group_cols, [F.desc(score_col)], F.col("_holders"), output_col
    )
    ranks = ranks.select(
        *group_cols, score_col, (F.col(output_col) + 1).cast("int").alias(output_col)
    )
    return lookup(df, ranks, [*group_cols, score_col], match_nulls=True)


def with_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``weight`` per group, excluding the current row. ``order`` must have no ties."""
    if _fits_plain_window(df, group_cols):
        preceding_rows = (
            Window.partitionBy(*group_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.withColumn(
            output_col, F.coalesce(F.sum(weight).over(preceding_rows), F.lit(0))
        )
    return _distributed_preceding_sum(df, group_cols, order, weight, output_col)


def with_group_aggregates(
    df: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add one column per keyword argument with that aggregate computed over the row's whole group."""
    if _fits_plain_window(df, group_cols):
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*group_cols))
                for name, expr in aggregates.items()
            }
        )
    aggregated = df.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(df, aggregated, group_cols, match_nulls=True)


def _fits_plain_window(df: DataFrame, group_cols: Sequence[str]) -> bool:
    max_group_size = (
        df.groupBy(*group_cols)
        .agg(F.count("*").alias("_size"))
        .agg(F.max("_size"))
        .first()[0]
    )
    return (max_group_size or 0) <= get_max_window_rows(df.sparkSession)


def _distributed_preceding_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: SortOrder,
    weight: Column,
    output_col: str,
) -> DataFrame:
    # Range boundaries are sampled, so the positions are only stable once materialised.
    indexed = materialize(
        df.repartitionByRange(*group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumn("_position", F.monotonically_increasing_id())
    )
    # A struct is never null and compares its null fields as equal, so groups with null keys are preserved.
    keyed = indexed.withColumn(
        "_group", F.struct(*group_cols) if group_cols else F.lit(0)
    )
    return with_preceding_totals(
        keyed, ["_group"], "_position", {output_col: weight}
    ).drop("_position", "_group")
