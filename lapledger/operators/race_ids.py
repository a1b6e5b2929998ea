"""Infer race ids from the row order of a sheet.

The named source lists races as consecutive blocks of rows, without ids. Each strategy aligns those
blocks with a season's races. One missing row would shift every later block onto the wrong race, so
a sheet that fails validation gets no ids and is reported; other sheets are unaffected.

The input is scanned twice, to compute sheet sizes and to assign ids, so materialise it first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.sequence import with_preceding_totals
from lapledger.rules import FIELD_SIZE, SEASON_KEY
from lapledger.runtime import materialize

# Bin size in rows. Binning turns the range join between rows and variable-size blocks into an equi-join.
_CELL_LINES = 64

# Joins the races to the rows on the given keys, like ``lookup``. It may add more columns in the same step.
JoinFunction = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


class RaceIdAssignment(NamedTuple):
    """The input rows with ``race_id``, and one row per invalid sheet with its actual and expected counts."""

    rows: DataFrame
    misfits: DataFrame


def assign_by_fixed_blocks(
    df: DataFrame,
    calendar: DataFrame,
    block_size: int = FIELD_SIZE,
    sheet_keys: Sequence[str] = SEASON_KEY,
    attach: JoinFunction = lookup,
) -> RaceIdAssignment:
    """Assign each block of ``block_size`` consecutive ``row_ord`` values to the next race by ``season_ord``.

    A sheet is valid when every race has a full block and no rows are left over.
    """
    sheet_sizes = df.groupBy(*sheet_keys).agg(
        F.count("*").alias("row_count"), F.max("row_ord").alias("last_row_ord")
    )
    expected_rows = F.col("race_count") * block_size
    is_valid = (F.col("row_count") == expected_rows) & (
        F.col("last_row_ord") == expected_rows - 1
    )
    df = df.withColumn("season_ord", F.expr(f"row_ord div {block_size}"))
    return _assign_race_ids(df, sheet_sizes, is_valid, calendar, sheet_keys, attach)


def assign_by_runs(
    df: DataFrame,
    calendar: DataFrame,
    sheet_keys: Sequence[str] = SEASON_KEY,
    attach: JoinFunction = lookup,
) -> RaceIdAssignment:
    """Assign each run to the race whose ``season_ord`` equals its ``run_no`` from ``label_runs``.

    A sheet is valid when its run count equals the season's race count.
    """
    sheet_sizes = df.groupBy(*sheet_keys).agg((F.max("run_no") + 1).alias("run_count"))
    is_valid = F.col("run_count") == F.col("race_count")
    return _assign_race_ids(
        df.withColumnRenamed("run_no", "season_ord"),
        sheet_sizes,
        is_valid,
        calendar,
        sheet_keys,
        attach,
    )


def assign_by_sized_blocks(
    df: DataFrame, blocks: DataFrame, sheet_keys: Sequence[str] = SEASON_KEY
) -> RaceIdAssignment:
    """Assign the next ``block_size`` values of ``row_ord`` to each race in ``blocks``, in ``season_ord`` order.

    A sheet is valid when it ends exactly on a block boundary. Unused races are allowed.
    """
    sheet_sizes = df.groupBy(*sheet_keys).agg(F.count("*").alias("row_count"))
    ranges = with_preceding_totals(
        blocks, sheet_keys, "season_ord", {"_start": F.col("block_size")}
    )
    ranges = materialize(
        lookup(
            ranges.withColumn("_end", F.col("_start") + F.col("block_size")),
            sheet_sizes,
            sheet_keys,
            "inner",
        )
    )
    sheet_stats = ranges.groupBy(*sheet_keys).agg(
        F.count("*").alias("race_count"),
        F.max("_end").alias("expected_rows"),
        F.bool_or(F.col("_end") == F.col("row_count")).alias("_fits"),
    )
    binned_ranges = (
        lookup(
            ranges,
            sheet_stats.filter("_fits").select(*sheet_keys),
            sheet_keys,
            "left_semi",
        )
        .filter(F.col("_end") <= F.col("row_count"))
        .withColumn(
            "_cell",
            F.expr(
                f"explode(sequence(_start div {_CELL_LINES}, (_end - 1) div {_CELL_LINES}))"
            ),
        )
        .select(*sheet_keys, "_cell", "_start", "_end", "race_id")
    )
    assigned = lookup(
        df.withColumn("_cell", F.expr(f"row_ord div {_CELL_LINES}")),
        binned_ranges,
        [*sheet_keys, "_cell"],
        where=(F.col("row_ord") >= F.col("_start"))
        & (F.col("row_ord") < F.col("_end")),
    )
    audit = sheet_sizes.join(sheet_stats, list(sheet_keys), "left").fillna(
        {"race_count": 0, "expected_rows": 0, "_fits": False}
    )
    return RaceIdAssignment(
        assigned.drop("_cell", "_start", "_end"),
        audit.filter(~F.col("_fits")).drop("_fits"),
    )


def _assign_race_ids(
    df: DataFrame,
    sheet_sizes: DataFrame,
    is_valid: Column,
    calendar: DataFrame,
    sheet_keys: Sequence[str],
    attach: JoinFunction,
) -> RaceIdAssignment:
    """Assign ids from the calendar filtered to valid sheets, so rows join on a race key, never on a whole sheet."""
    race_counts = calendar.groupBy(*sheet_keys).agg(F.count("*").alias("race_count"))
    audit = sheet_sizes.join(race_counts, list(sheet_keys), "left").fillna(
        {"race_count": 0}
    )
    races = calendar.select(*sheet_keys, "season_ord", "race_id")
    races = lookup(
        races, audit.filter(is_valid).select(*sheet_keys), sheet_keys, "left_semi"
    )
    return RaceIdAssignment(
        attach(df, races, [*sheet_keys, "season_ord"]).drop("season_ord"),
        audit.filter(~is_valid),
    )
