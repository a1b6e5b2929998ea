"""Compare the ordering operators with plain Python, for both unchunked and chunked groups."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from lapledger.operators.ranking import with_row_numbers, with_rank
from lapledger.operators.sequence import (
    find_runs,
    label_marker_blocks,
    number_rows,
    with_preceding_totals,
    with_trailing_totals,
)
from tests.support import rows_of, table

pytestmark = pytest.mark.usefixtures("any_window_size")


def make_groups():
    """Generate (position, value) groups covering negative positions, small and large gaps, nulls and long runs."""
    rng = random.Random(3)
    groups = {}
    for group, size in enumerate([1, 2, 9, 60]):
        positions = sorted(rng.sample([*range(-20, 70), 10**15, 10**15 + 1], size))
        groups[group] = [
            (position, rng.choice([None, 1, 1, 1, 1, 2, 5])) for position in positions
        ]
    return groups


GROUPS = make_groups()


@pytest.fixture
def rows(spark):
    records = [
        (group, position, value)
        for group, members in GROUPS.items()
        for position, value in members
    ]
    random.Random(4).shuffle(records)
    return table(spark, "g int, pos bigint, v int", records).repartition(3)


def rows_with_preceding_values():
    """Yield each row with the values of the preceding rows in its group."""
    for group, members in GROUPS.items():
        for index, (position, value) in enumerate(members):
            yield group, position, value, [
                preceding_value for _, preceding_value in members[:index]
            ]


def test_preceding_totals(rows):
    totals_df = with_preceding_totals(
        rows,
        ["g"],
        "pos",
        {"n": F.lit(1), "total": F.col("v")},
        minimums={"low": F.col("v")},
    )
    assert rows_of(totals_df) == [
        (
            group,
            position,
            value,
            len(preceding),
            sum(filter(None, preceding)),
            min(filter(None, preceding), default=None),
        )
        for group, position, value, preceding in rows_with_preceding_values()
    ]


@pytest.mark.parametrize("length", [1, 5])
def test_trailing_totals_span_multiple_chunks(rows, length):
    assert rows_of(
        with_trailing_totals(rows, ["g"], "pos", length, {"total": F.col("v")})
    ) == [
        (group, position, value, sum(filter(None, preceding[-length:])) or None)
        for group, position, value, preceding in rows_with_preceding_values()
    ]


def test_global_row_numbering_applies_tiebreak(rows):
    numbered_df = number_rows(rows, [], "pos", tiebreak=[F.desc("g")])
    sorted_keys = sorted(
        (position, -group) for group, position, _, _ in rows_with_preceding_values()
    )
    assert rows_of(numbered_df, "row_ord", "pos", "g") == [
        (n, pos, -group) for n, (pos, group) in enumerate(sorted_keys)
    ]


def test_find_runs_groups_consecutive_equal_values(rows):
    expected = []
    for group, members in GROUPS.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(value for _, value in members)):
            size = len(list(run))
            expected.append((group, run_no, value, start, start + size - 1, size))
            start += size
    assert rows_of(find_runs(rows, ["g"], "pos", "v")) == expected


def test_rows_before_first_marker_have_null_block(rows):
    expected = []
    for group, position, value, preceding in rows_with_preceding_values():
        marker_count = [*preceding, value].count(5)
        expected.append(
            (
                group,
                position,
                value,
                len(preceding),
                marker_count - 1 if marker_count else None,
            )
        )
    assert rows_of(label_marker_blocks(rows, ["g"], "pos", F.col("v") == 5)) == expected


def test_row_numbers_support_arbitrary_orderings(rows):
    numbered_df = with_row_numbers(
        rows,
        ["g"],
        start=1,
        by_value=[F.desc_nulls_last("v"), "pos"],
        backwards=[F.desc("pos")],
    )
    expected = []
    for group, position, value, preceding in rows_with_preceding_values():
        by_value = sorted(
            GROUPS[group], key=lambda member: (-(member[1] or 0), member[0])
        )
        expected.append(
            (
                group,
                position,
                value,
                by_value.index((position, value)) + 1,
                len(by_value) - len(preceding),
            )
        )
    assert rows_of(numbered_df) == expected


def test_ties_share_a_rank(rows):
    assert rows_of(with_rank(rows, ["g"], "v", "standing")) == [
        (
            group,
            position,
            value,
            1 + sum((other or 0) > (value or 0) for _, other in GROUPS[group]),
        )
        for group, position, value, _ in rows_with_preceding_values()
    ]


def test_number_rows_with_distinct_removes_duplicates(spark):
    lines_df = table(
        spark, "sheet int, line int", [(1, line) for line in (2, 2, 3, 9, 9, 9, 40)]
    )
    numbered_df = number_rows(lines_df, ["sheet"], "line", distinct=True)
    assert rows_of(numbered_df) == [(1, 2, 0), (1, 3, 1), (1, 9, 2), (1, 40, 3)]
