"""Window operators for rows ordered by an integer position, such as a line number.

A plain window processes each group in a single task, and one sheet can hold a large share of all rows.
To avoid that skew, these operators split each group into chunks of ``spark.lapledger.windowRows``
positions, run the window within each chunk, and carry only a summary from one chunk to the next.

Positions may have gaps of any size, but fixed-width chunking yields many chunks unless most gaps are small.
Sparse (``scattered``) positions, such as ids, are instead range-partitioned into one chunk per shuffle partition,
at the cost of materialising the rows once. ``spark.lapledger.scatteredPositions`` enables this for all positions.
Rows with a null group key or position cannot be ordered and are dropped. With ``distinct``,
rows are deduplicated within each chunk, which avoids an extra full shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.columns import all_not_null
from lapledger.runtime import (
    SCATTERED_POSITIONS_SETTING,
    materialize,
    get_shuffle_partitions,
    get_max_window_rows,
)

_CHUNK_COLUMN = "_chunk"


def with_preceding_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    sums: Mapping[str, Column],
    *,
    minimums: Mapping[str, Column] | None = None,
    tiebreak: Sequence[Column | str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Add running sums and minimums per group, excluding the current row.

    On the first row of a group the sums are 0 and the minimums are null.
    """
    minimums = minimums or {}
    agg_funcs = {name: F.sum for name in sums} | {name: F.min for name in minimums}
    exprs = {**sums, **minimums}
    carry_cols = {name: f"_carried_{name}" for name in agg_funcs}
    chunked = _with_chunk(df, group_cols, position_col, distinct=distinct)
    chunk_keys = [*group_cols, _CHUNK_COLUMN]

    group_window = Window.partitionBy(*group_cols).orderBy(_CHUNK_COLUMN)
    preceding_chunks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = (
        chunked.groupBy(*chunk_keys)
        .agg(
            *(
                agg_func(exprs[name]).alias(carry_cols[name])
                for name, agg_func in agg_funcs.items()
            )
        )
        .withColumns(
            {
                carry_cols[name]: agg_func(carry_cols[name]).over(preceding_chunks)
                for name, agg_func in agg_funcs.items()
            }
        )
    )

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(position_col, *tiebreak)
    preceding_rows = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return (
        chunked.withColumns(
            {
                name: agg_func(exprs[name]).over(preceding_rows)
                for name, agg_func in agg_funcs.items()
            }
        )
        .join(_exclude_first_chunk(carryover, group_cols), chunk_keys, "left")
        .withColumns(
            {
                name: F.coalesce(name, zero) + F.coalesce(carry_cols[name], zero)
                for name in sums
            }
            | {name: F.least(name, carry_cols[name]) for name in minimums}
        )
        .select(*df.columns, *agg_funcs)
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    output_col: str = "row_ord",
    *,
    tiebreak: Sequence[Column | str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Number the rows of each group from 0, without gaps."""
    return with_preceding_totals(
        df,
        group_cols,
        position_col,
        {output_col: F.lit(1)},
        tiebreak=tiebreak,
        distinct=distinct,
    )


def with_trailing_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    window_size: int,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add rolling sums over up to ``window_size`` preceding rows per group; null on a group's first row.

    Positions must be unique within a group. Only the first rows of a chunk have frames that cross
    its boundary, and those frames reach only the last rows of earlier chunks, so a second, small
    window processes just these boundary rows.
    """
    chunk_window = Window.partitionBy(*group_cols, _CHUNK_COLUMN).orderBy(position_col)
    group_window = Window.partitionBy(*group_cols).orderBy(position_col)
    flagged = _with_chunk(df, group_cols, position_col).withColumns(
        {
            "_opens": F.row_number().over(chunk_window) <= window_size,
            "_closes": F.lead(position_col, window_size).over(chunk_window).isNull(),
        }
    )
    interior_rows = flagged.withColumns(
        {
            name: F.sum(expr).over(chunk_window.rowsBetween(-window_size, -1))
            for name, expr in sums.items()
        }
    ).filter(~F.col("_opens"))
    leading_rows = (
        flagged.filter(F.col("_opens") | F.col("_closes"))
        .withColumns(
            {
                name: F.sum(expr).over(group_window.rowsBetween(-window_size, -1))
                for name, expr in sums.items()
            }
        )
        .filter("_opens")
    )
    return interior_rows.unionByName(leading_rows).select(*df.columns, *sums)


def aggregate_preceding_values(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Return one row per group and position, aggregating non-null ``value_col`` values at earlier positions.

    ``total`` and ``count`` cover all earlier positions. ``recent_total`` and ``recent_count`` cover the last
    ``window_size`` positions with a non-null value. The input is shuffled once.
    """
    chunk_keys = [*group_cols, _CHUNK_COLUMN]
    sum_cols = ("total", "count")
    chunked = _with_chunk(
        df.select(*group_cols, position_col, value_col), group_cols, position_col
    ).filter(all_not_null(_CHUNK_COLUMN))
    position_totals = chunked.repartition(*chunk_keys).groupBy(
        *chunk_keys, position_col
    )
    position_totals = position_totals.agg(
        F.sum(value_col).alias("total"), F.count(value_col).alias("count")
    )
    position_struct = F.when(F.col("count") > 0, F.struct(position_col, *sum_cols))

    def take_latest(entries: Column) -> Column:
        return F.slice(F.sort_array(entries, asc=False), 1, window_size)

    group_window = Window.partitionBy(*group_cols).orderBy(_CHUNK_COLUMN)
    preceding_chunks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    # Range frames over a running non-null count skip any number of chunks or positions that contain only nulls.
    recent_chunks = (
        Window.partitionBy(*group_cols)
        .orderBy("_filled")
        .rangeBetween(-window_size, -1)
    )
    carryover = (
        position_totals.groupBy(*chunk_keys)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            take_latest(F.collect_list(position_struct)).alias("_last"),
        )
        .withColumn("_filled", F.count("total").over(preceding_chunks))
        .select(
            *chunk_keys,
            *(
                F.sum(name).over(preceding_chunks).alias(f"_carried_{name}")
                for name in sum_cols
            ),
            take_latest(F.flatten(F.collect_list("_last").over(recent_chunks))).alias(
                "_last"
            ),
        )
    )
    preceding_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy(position_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    recent_rows = (
        Window.partitionBy(*chunk_keys)
        .orderBy("_filled")
        .rangeBetween(-window_size, -1)
    )
    local_totals = position_totals.withColumn(
        "_filled", F.count("total").over(preceding_rows)
    ).select(
        *chunk_keys,
        position_col,
        "_filled",
        *(F.sum(name).over(preceding_rows).alias(name) for name in sum_cols),
        *(F.sum(name).over(recent_rows).alias(f"recent_{name}") for name in sum_cols),
    )

    def sum_ignoring_nulls(*terms: Column | str) -> Column:
        return sum(F.coalesce(term, F.lit(0)) for term in terms)

    carried_entries = [
        F.when(F.col("_filled") + i < window_size, F.get("_last", i))
        for i in range(window_size)
    ]
    return local_totals.join(
        _exclude_first_chunk(carryover, group_cols), chunk_keys, "left"
    ).select(
        *group_cols,
        position_col,
        *(
            sum_ignoring_nulls(name, f"_carried_{name}").alias(name)
            for name in sum_cols
        ),
        *(
            sum_ignoring_nulls(
                f"recent_{name}", *(entry[name] for entry in carried_entries)
            ).alias(f"recent_{name}")
            for name in sum_cols
        ),
    )


def label_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    scattered: bool = False,
    distinct: bool = False,
) -> DataFrame:
    """Add 0-based ``row_ord`` and ``run_no`` columns, starting a new run whenever ``value_col`` changes.

    The comparison is null-safe, and a value that reappears later starts a new run. Positions must be
    unique within a group.
    """
    chunk_keys = [*group_cols, _CHUNK_COLUMN]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(position_col)
    row_index = F.row_number().over(chunk_window).cast("long") - 1
    flagged = _with_chunk(
        df, group_cols, position_col, scattered, distinct
    ).withColumns(
        {
            "_place": row_index,
            "_change": (
                (row_index > 0)
                & ~F.lag(value_col).over(chunk_window).eqNullSafe(F.col(value_col))
            ).cast("long"),
        }
    )

    group_window = Window.partitionBy(*group_cols).orderBy(_CHUNK_COLUMN)
    changes_at_boundary = (F.row_number().over(group_window) > 1) & ~F.lag(
        "_last"
    ).over(group_window).eqNullSafe(F.col("_first"))
    chunk_offsets = (
        flagged.groupBy(*chunk_keys)
        .agg(
            F.count("*").alias("_rows"),
            F.sum("_change").alias("_changes"),
            F.min_by(value_col, position_col).alias("_first"),
            F.max_by(value_col, position_col).alias("_last"),
        )
        .withColumn("_at_start", changes_at_boundary.cast("long"))
        .select(
            *chunk_keys,
            (F.sum("_rows").over(group_window) - F.col("_rows")).alias("_first_ord"),
            (
                F.sum(F.col("_changes") + F.col("_at_start")).over(group_window)
                - F.col("_changes")
            ).alias("_first_run"),
        )
    )
    return (
        flagged.withColumn("_run", F.sum("_change").over(chunk_window))
        .join(_exclude_first_chunk(chunk_offsets, group_cols), chunk_keys, "left")
        .select(
            *df.columns,
            (F.coalesce("_first_ord", F.lit(0)) + F.col("_place")).alias("row_ord"),
            (F.coalesce("_first_run", F.lit(0)) + F.col("_run")).alias("run_no"),
        )
    )


def find_runs(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    value_col: str,
    scattered: bool = False,
) -> DataFrame:
    """Return one row per run of equal consecutive values, with ``start_ord``, ``end_ord`` and ``run_size``."""
    return (
        label_runs(
            df.select(*group_cols, position_col, value_col),
            group_cols,
            position_col,
            value_col,
            scattered,
        )
        .groupBy(*group_cols, "run_no", value_col)
        .agg(
            F.min("row_ord").alias("start_ord"),
            F.max("row_ord").alias("end_ord"),
            F.count("*").alias("run_size"),
        )
    )


def label_marker_blocks(
    df: DataFrame, group_cols: Sequence[str], position_col: str, is_marker: Column
) -> DataFrame:
    """Add ``row_ord`` and ``block_no``, starting a new block at each row where ``is_marker`` is true.

    Rows before the first marker of their group get a null ``block_no``.
    """
    start_flag = F.when(is_marker, 1).otherwise(0)
    numbered = with_preceding_totals(
        df, group_cols, position_col, {"row_ord": F.lit(1), "block_no": start_flag}
    )
    return numbered.withColumn(
        "block_no", F.nullif(F.col("block_no") + start_flag - 1, F.lit(-1))
    )


def find_first_occurrences(
    df: DataFrame, group_cols: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Return the distinct non-null values of each group with the position of their first occurrence."""
    return (
        df.filter(all_not_null(value_col))
        .groupBy(*group_cols, value_col)
        .agg(F.min(position_col).alias(position_col))
    )


def _with_chunk(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    scattered: bool = False,
    distinct: bool = False,
) -> DataFrame:
    # Spark would infer this filter only on the summary side of the join. Applying it to both sides
    # keeps their plans identical, so they can reuse the upstream shuffles.
    valid_df = df.filter(all_not_null(*group_cols, position_col))
    spark = df.sparkSession
    if (
        scattered
        or spark.conf.get(SCATTERED_POSITIONS_SETTING, "false").lower() == "true"
    ):
        valid_df = valid_df.distinct() if distinct else valid_df
        # Range boundaries are sampled, so the chunks are only stable once materialised.
        partitioned = valid_df.repartitionByRange(
            get_shuffle_partitions(spark), *group_cols, position_col
        )
        return materialize(
            partitioned.withColumn(_CHUNK_COLUMN, F.spark_partition_id())
        )
    chunked = valid_df.withColumn(
        _CHUNK_COLUMN, F.expr(f"`{position_col}` div {get_max_window_rows(spark)}")
    )
    return (
        chunked.filter(all_not_null(_CHUNK_COLUMN))
        .repartition(*group_cols, _CHUNK_COLUMN)
        .distinct()
        if distinct
        else chunked
    )


def _exclude_first_chunk(summaries: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop each group's first chunk, which has no carryover, leaving only multi-chunk groups to join."""
    has_previous_chunk = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(_CHUNK_COLUMN)) > 1
    )
    return (
        summaries.withColumn("_follows", has_previous_chunk)
        .filter("_follows")
        .drop("_follows")
    )
