"""Tests for physical plan properties that only matter at scale."""

import pytest
from pyspark.sql import functions as F

from lapledger.operators.joins import lookup
from lapledger.operators.ranking import with_row_numbers, with_rank, with_preceding_sum
from lapledger.operators.ratings import meeting_levels
from lapledger.operators.sequence import label_runs, number_rows
from lapledger.plans.cleaning.named import build_complete_race_sheets
from lapledger.plans.features.entries import qualify_start_finish
from lapledger.plans.identity.lineage import find_team_rename_links, team_name_lineage
from lapledger.plans.quality.keyed import irregular_keyed_runs
from lapledger.rules import SHEET_KEY
from lapledger.runtime import SCATTERED_POSITIONS_SETTING, WINDOW_ROWS_SETTING
from lapledger.sources.output import OutputFolder
from lapledger.sources.tables import (
    SourceFolder,
    deduplicate_sheet_lines,
    filter_season_range,
)
from lapledger.streaming.runner import (
    TriggerConfig,
    rebind_to_session,
    deduplicate_stream,
    run_streams,
)
from tests.support import (
    assert_matches_reference_sql,
    get_physical_plan,
    rows_of,
    settings,
)

SMALL_SKEW_LIMITS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(90_000, numPartitions=16).withColumn(
        "k", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def measure_largest_task_share(df):
    """Return the largest partition's share of rows. Hashing all columns stops Catalyst pruning the work under test."""
    partitions_df = df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("size"), F.max(F.hash(*df.columns))
    )
    sizes = [partition.size for partition in partitions_df.collect()]
    return max(sizes) / sum(sizes)


def count_single_partition_rows(df):
    """Count the rows written by single-partition shuffles. The DataFrame must already have been collected."""

    def walk(node):
        if (
            node.nodeName() == "Exchange"
            and node.outputPartitioning().numPartitions() == 1
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        for child in (
            [node.plan()] if node.nodeName().endswith("QueryStage") else children
        ):
            yield from walk(child)

    return sum(walk(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_lookup_splits_hot_key_when_joining_unmaterialized_aggregate(spark, skewed):
    with settings(spark, SMALL_SKEW_LIMITS):
        counts_df = skewed.groupBy("k").count()
        assert measure_largest_task_share(skewed.join(counts_df, "k", "left")) > 0.33
        assert measure_largest_task_share(lookup(skewed, counts_df, ["k"])) < 0.1


def test_lookup_splits_hot_key_in_stateful_stream_micro_batches(
    spark, skewed, tmp_path, out
):
    skewed.write.parquet(str(tmp_path / "feed"))
    stream_df = deduplicate_stream(
        spark.readStream.schema(skewed.schema).parquet(str(tmp_path / "feed")), ["id"]
    )
    shares = []

    def measure_skew(batch_df, _):
        shares.append(
            measure_largest_task_share(
                lookup(
                    rebind_to_session(spark, batch_df),
                    skewed.groupBy("k").count(),
                    ["k"],
                )
            )
        )

    with settings(spark, SMALL_SKEW_LIMITS):
        run_streams(
            OutputFolder(spark, out),
            TriggerConfig(),
            measured=stream_df.writeStream.foreachBatch(measure_skew),
        )
    assert len(shares) == 1 and shares[0] < 0.1


def test_row_numbering_distributes_skewed_group_across_tasks(spark, skewed):
    with settings(spark, {**SMALL_SKEW_LIMITS, WINDOW_ROWS_SETTING: 1_000}):
        assert measure_largest_task_share(number_rows(skewed, ["k"], "id")) < 0.1
        assert (
            measure_largest_task_share(
                with_row_numbers(skewed, ["k"], place=[F.col("id").cast("string")])
            )
            < 0.1
        )


def test_ranking_with_null_group_key_is_unaffected_by_chunking(spark):
    df = spark.range(30).selectExpr("id", "nullif(id % 3, 0) AS k", "id % 4 AS score")

    def collect_rankings():
        results = with_row_numbers(df, ["k"], n=["id"]), with_rank(
            df, ["k"], "score", "n"
        )
        return list(
            map(
                rows_of,
                (*results, with_preceding_sum(df, ["k"], ["id"], F.col("score"), "n")),
            )
        )

    with settings(spark, {WINDOW_ROWS_SETTING: 4}):
        chunked_rankings = collect_rankings()
    assert chunked_rankings == collect_rankings() and list(
        map(len, chunked_rankings)
    ) == [30, 30, 30]


def test_sparse_ids_are_not_shuffled_to_single_partition(spark, tmp_path):
    df = spark.range(60_001, numPartitions=16).selectExpr(
        "id * 1000000 AS qualify_id", "id div 20 AS race_id"
    )
    df.write.parquet(str(tmp_path / "keyed_qualifying.parquet"))
    with settings(spark, SMALL_SKEW_LIMITS):
        runs_df = irregular_keyed_runs(spark, str(tmp_path))
        assert rows_of(runs_df) == [(60_000, 60_000, 1, 3_000)]
        assert 0 < count_single_partition_rows(runs_df) <= 32
        with settings(spark, {SCATTERED_POSITIONS_SETTING: True}):
            assert (
                measure_largest_task_share(label_runs(df, [], "qualify_id", "race_id"))
                < 0.1
            )


def test_level_pairs_of_large_race_are_distributed_across_tasks(spark):
    levels_df = spark.range(5_000).select(
        F.lit(1).alias("race_id"), F.col("id").alias("level")
    )
    with settings(spark, SMALL_SKEW_LIMITS):
        pairs_df = meeting_levels(levels_df, ["race_id"], tiled=True)
        assert measure_largest_task_share(pairs_df) < 0.1
        assert (
            pairs_df.agg(F.sum(F.col("level") * F.col("rival_level"))).first()[0]
            == sum(range(5_000)) ** 2
        )


def test_placeholder_driver_names_do_not_cause_quadratic_team_links(spark, league):
    entries = [
        (season, f"Team {season} {n}", name)
        for season in (2023, 2024)
        for n in range(100)
        for name in "xy"
    ]
    entries += [
        (2023, "Old", "x"),
        (2023, "Old", "ann"),
        (2024, "New", "x"),
        (2024, "New", "ann"),
        (2024, "Lone", "y"),
    ]
    for line_no, (season, team, name) in enumerate(entries):
        league.add(
            "season_drivers",
            series_id=1,
            season=season,
            line_no=line_no,
            team=team,
            driver_name=name,
        )
    roster_df = SourceFolder(spark, league.save())["season_drivers"]
    assert (
        find_team_rename_links(
            roster_df.select(
                "series_id", "season", "team", roster_df.driver_name.alias("name_key")
            )
        ).count()
        == 200
    )
    assert_matches_reference_sql(
        team_name_lineage(spark, league.save()), league.folder, "team_name_lineage"
    )


def test_row_numbering_scans_and_deduplicates_input_once(spark, data_dir):
    lines_df = deduplicate_sheet_lines(
        SourceFolder(spark, data_dir / "sf0.001")["named_results"], "track"
    )
    with settings(spark, {WINDOW_ROWS_SETTING: 7}):
        numbered_df = number_rows(lines_df, SHEET_KEY, "line_no")
        numbered_df.collect()
    assert get_physical_plan(numbered_df).count("FileScan") == 1


def test_entries_prune_columns_and_join_qualifying_without_extra_shuffle(
    spark, data_dir
):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1_000,
        },
    ):
        plan = get_physical_plan(qualify_start_finish(spark, str(data_dir / "sf0.001")))
    assert "EqualTo(session_type,race)" in plan
    assert "time_text" not in plan and "SortAggregate" not in plan
    assert plan.count("Exchange") == 4


def test_season_range_filter_is_pushed_down_to_scan(spark, data_dir):
    tables = filter_season_range(SourceFolder(spark, data_dir / "sf0.001"), 2025, 2025)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        scans = [
            line
            for line in get_physical_plan(
                build_complete_race_sheets(tables)
            ).splitlines()
            if "named_results" in line
        ]
    assert scans and all("GreaterThanOrEqual(season,2025)" in scan for scan in scans)
