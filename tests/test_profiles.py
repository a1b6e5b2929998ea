"""Check the profiling jobs that have no reference SQL against exact values."""

import math
from collections import defaultdict

import pyarrow.parquet

from lapledger.plans.quality.profiles import (
    approx_distinct_entrants,
    approx_lap_time_quartiles,
    profile_source_columns,
)
from tests.support import sort_rows, rows_of


def test_source_profile_counts_every_stored_value(spark, data_dir):
    expected = []
    for name in (
        "named_results",
        "named_qualifying",
        "keyed_results",
        "keyed_qualifying",
    ):
        for column, values in (
            pyarrow.parquet.read_table(data_dir / "sf0.001" / f"{name}.parquet")
            .to_pydict()
            .items()
        ):
            null_count = values.count(None)
            expected.append(
                (
                    name,
                    column,
                    null_count,
                    len(values) - null_count,
                    values.count("") + values.count("\\N"),
                )
            )
    assert rows_of(
        profile_source_columns(spark, str(data_dir / "sf0.001")).drop("data_type")
    ) == sort_rows(expected)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, league
):
    for line_no in [*range(30_000), *range(5_000)]:
        league.add_line(
            line_no,
            track="Busy",
            driver_name=f"Name {line_no}",
            team=f"Team {line_no % 900}",
        )
    for line_no, name in enumerate(["Ann", " ANN\t", "", None], start=30_000):
        league.add_line(line_no, track="Quiet", driver_name=name)
    league.add_line(40_000, driver_name="No Track")
    busy_row, quiet_row = rows_of(approx_distinct_entrants(spark, league.save()))
    assert quiet_row == ("Quiet", 4, 2, 0)
    assert (
        busy_row[1] == 35_000
        and abs(busy_row[2] - 30_000) <= 1_500
        and abs(busy_row[3] - 900) <= 45
    )


def test_lap_time_quartiles_are_within_one_percent_rank_error(spark, league):
    times_by_track = defaultdict(list)
    for line_no in range(20_004):
        track = {0: "Single", 1: "Few", 2: "Few", 3: "Few"}.get(line_no, "Busy")
        seconds = line_no * 7919 % 50_000 / 8
        league.add_line(
            line_no,
            "named_qualifying",
            track=track,
            q1=f"1:{seconds}",
            q2="DNF",
            q3="58.1",
        )
        times_by_track[track].append(60 + seconds)
    league.pending["named_qualifying"] += league.pending["named_qualifying"][:100]
    league.add_line(30_000, "named_qualifying", track="No Times", q1="DNS")

    estimates = rows_of(approx_lap_time_quartiles(spark, league.save()))
    assert [row[:2] for row in estimates] == [
        ("Busy", 20_000),
        ("Few", 3),
        ("Single", 1),
    ]
    for track, count, *quartiles in estimates:
        sorted_times = sorted(times_by_track[track])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = math.ceil((quantile + 0.01) * count)
            assert sorted_times[min_rank - 1] <= estimate <= sorted_times[max_rank - 1]
