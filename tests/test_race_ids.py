"""Tests for assigning race IDs by line order. Series 1 is always valid; errors in other series must not affect it."""

from lapledger.operators.race_ids import (
    assign_by_fixed_blocks,
    assign_by_runs,
    assign_by_sized_blocks,
)
from tests.support import rows_of, table


def make_sheets(spark, column, values_by_series):
    records = [
        (series, 2024, value)
        for series, values in values_by_series.items()
        for value in values
    ]
    return table(spark, f"series_id bigint, season int, {column} bigint", records)


def calendar(spark, series_ids, sizes=(2, 2)):
    races = [
        (series, 2024, n, series * 10 - n, size)
        for series in series_ids
        for n, size in enumerate(sizes)
    ]
    return table(
        spark,
        "series_id bigint, season int, season_ord bigint, race_id bigint, block_size int",
        races,
    )


def collect_ids_by_series(df, order_col):
    ids = {}
    for series, _, race_id in rows_of(df, "series_id", order_col, "race_id"):
        ids.setdefault(series, []).append(race_id)
    return ids


def test_assign_by_fixed_blocks(spark):
    lines_df = make_sheets(
        spark,
        "row_ord",
        {1: range(4), 2: range(3), 3: range(6), 4: [0, 1, 3, 4], 5: range(2)},
    )
    assigned_df, mismatches_df = assign_by_fixed_blocks(
        lines_df, calendar(spark, [1, 2, 3, 4]), block_size=2
    )
    unassigned = {
        series: [None] * size for series, size in {2: 3, 3: 6, 4: 4, 5: 2}.items()
    }
    assert collect_ids_by_series(assigned_df, "row_ord") == {
        1: [10, 10, 9, 9],
        **unassigned,
    }
    assert rows_of(mismatches_df, "series_id", "row_count", "race_count") == [
        (2, 3, 2),
        (3, 6, 2),
        (4, 4, 2),
        (5, 2, 0),
    ]


def test_assign_by_runs(spark):
    lines_df = make_sheets(spark, "run_no", {1: [0, 0, 0, 1], 2: [0], 3: [0, 1, 2]})
    assigned_df, mismatches_df = assign_by_runs(
        lines_df.withColumn("line", lines_df.run_no), calendar(spark, [1, 2, 3])
    )
    assert collect_ids_by_series(assigned_df, "line") == {
        1: [10, 10, 10, 9],
        2: [None],
        3: [None] * 3,
    }
    assert rows_of(mismatches_df, "series_id", "run_count", "race_count") == [
        (2, 1, 2),
        (3, 3, 2),
    ]


def test_assign_by_sized_blocks_allows_unused_races(spark, any_window_size):
    lines_df = make_sheets(
        spark, "row_ord", {1: range(203), 2: range(4), 3: range(209), 4: range(1)}
    )
    assigned_df, mismatches_df = assign_by_sized_blocks(
        lines_df, calendar(spark, [1, 2, 3], sizes=(3, 200, 1, 1, 3))
    )
    assert collect_ids_by_series(assigned_df, "row_ord") == {
        1: [10] * 3 + [9] * 200,
        2: [None] * 4,
        3: [None] * 209,
        4: [None],
    }
    assert rows_of(mismatches_df, "series_id", "row_count", "expected_rows") == [
        (2, 4, 208),
        (3, 209, 208),
        (4, 1, 0),
    ]
