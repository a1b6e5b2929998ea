import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.llm.neighbour_graph import GraphSettings, build_neighbour_graph
from lapledger.llm.neighbour_search import (
    SearchSettings,
    nearest_neighbours,
    route_requests,
)
from tests.llm.corpora import with_clashing_columns
from tests.support import rows_of, table


def vectors(spark, rows):
    return with_clashing_columns(
        table(spark, "vec_id bigint, embedding array<float>", rows)
    )


def test_recall_against_brute_force_for_indexed_and_new_queries(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(3050, 12)) * rng.uniform(0.7, 1.3, (3050, 1))).astype(
        np.float32
    )
    vectors_df = vectors(spark, enumerate(points.tolist()))
    settings = GraphSettings(degree=12, first_circle=64, block_nodes=1000)
    graph = build_neighbour_graph(vectors_df.filter("vec_id < 3000"), settings)
    actual = rows_of(
        nearest_neighbours(
            graph, vectors_df.filter("vec_id >= 2950"), 10, SearchSettings(beam=40)
        )
    )

    scores = points.astype(np.float64) @ points[:3000].astype(np.float64).T
    np.fill_diagonal(scores, -np.inf)
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(2950, 3050) for rank in range(1, 11)
    ]
    assert all(
        score == pytest.approx(scores[query, neighbour], 1e-12)
        for query, _, neighbour, score in actual
    )
    hits = [
        neighbour in np.argsort(-scores[query])[:10]
        for query, _, neighbour, _ in actual
    ]
    assert min(np.mean(hits[:500]), np.mean(hits[500:])) >= 0.9


def test_beam_width_increases_until_target_recall_is_reached(spark, caplog):
    points = np.random.default_rng(2).normal(size=(600, 48)).astype(np.float32)
    vectors_df = vectors(spark, enumerate(points.tolist()))
    graph = build_neighbour_graph(vectors_df, GraphSettings(degree=6))
    with caplog.at_level("INFO", "lapledger.llm"):
        actual = rows_of(
            nearest_neighbours(
                graph,
                vectors_df.filter("vec_id < 40"),
                settings=SearchSettings(beam=21),
            )
        )
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert len(caplog.records) > 1
    assert (
        np.mean(
            [
                neighbour in np.argsort(-scores[query])[:20]
                for query, _, neighbour, _ in actual
            ]
        )
        >= 0.9
    )


def test_falls_back_to_exact_search_when_max_beam_misses_target_recall(spark):
    # Integer coordinates produce many tied scores.
    points = np.random.default_rng(4).integers(-3, 4, size=(600, 48)).astype(np.float64)
    vectors_df = vectors(spark, enumerate(points.tolist()))
    graph = build_neighbour_graph(vectors_df, GraphSettings(degree=2, block_nodes=200))
    settings = SearchSettings(
        beam=11, max_beam=11, min_change=0.5, sampled_queries=10, task_probes=25
    )
    actual = rows_of(
        nearest_neighbours(graph, vectors_df.filter("vec_id < 40"), 10, settings)
    )
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert actual == [
        (query, rank, neighbour, scores[query, neighbour])
        for query in range(40)
        for rank, neighbour in enumerate(
            np.argsort(-scores[query], kind="stable")[:10], 1
        )
    ]


def test_hot_node_requests_are_spread_across_tasks_without_changing_results(spark):
    points = np.abs(np.random.default_rng(3).normal(size=(200, 6))).astype(np.float32)
    points[0] *= 100
    vectors_df = vectors(spark, enumerate(points.tolist()))
    graph = build_neighbour_graph(vectors_df, GraphSettings(degree=6, block_nodes=100))
    actual = rows_of(
        nearest_neighbours(graph, vectors_df, 3, SearchSettings(task_probes=90))
    )
    scores = points.astype(np.float64) @ points.astype(np.float64).T
    np.fill_diagonal(scores, -np.inf)
    assert [row[2] for row in actual] == np.argsort(-scores)[:, :3].ravel().tolist()

    probes_df = spark.range(6000).selectExpr("id AS probe", "array(1F) AS vector")
    routed_df = route_requests(
        graph,
        probes_df.selectExpr("probe", "0 AS block", "array(0L) AS others"),
        probes_df,
        100,
    )
    counts_df = routed_df.groupBy(F.spark_partition_id()).agg(
        F.count("probe").alias("requests")
    )
    total, max_per_partition = counts_df.agg(
        F.sum("requests"), F.max("requests")
    ).first()
    assert total == 6000 and max_per_partition < 600


def test_handles_ties_duplicates_and_invalid_rows(spark):
    rows = [(vec_id, [1.0, 0.0]) for vec_id in range(10, 500)]
    rows += [
        (1, [1.0, 5.0]),
        (1, [1.0, 5.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0]),
        (None, [9.0, 9.0]),
    ]
    rows += [
        (4, None),
        (5, [0.0, 0.0]),
        (6, [None, 9.0]),
        (7, [np.nan, 9.0]),
        (8, [np.inf, 9.0]),
        (9, []),
    ]
    vectors_df = vectors(spark, rows)
    result_df = nearest_neighbours(
        build_neighbour_graph(vectors_df),
        vectors_df.filter("vec_id BETWEEN 4 AND 10"),
        k=4,
    )
    assert rows_of(result_df) == [
        (10, 1, 3, 2.0),
        (10, 2, 1, 1.0),
        (10, 3, 11, 1.0),
        (10, 4, 12, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no_rows", "one_row"])
def test_returns_empty_result_without_candidates(spark, rows):
    assert nearest_neighbours(
        build_neighbour_graph(vectors(spark, rows)), vectors(spark, rows)
    ).isEmpty()


def test_large_graph_is_sharded_and_all_shards_are_searched(spark, caplog):
    points = np.random.default_rng(5).normal(size=(2000, 12)).astype(np.float32)
    vectors_df = vectors(spark, enumerate(points.tolist()))
    graph = build_neighbour_graph(
        vectors_df,
        GraphSettings(degree=12, first_circle=64, block_nodes=300, shard_nodes=700),
    )
    endpoint_shards = (
        F.pmod(F.xxhash64(endpoint), F.lit(3)) for endpoint in ("node", "other")
    )
    assert rows_of(graph.edges.select(*endpoint_shards).distinct()) == [
        (0, 0),
        (1, 1),
        (2, 2),
    ]
    assert graph.edges.select("node").distinct().count() == 2000

    actual = rows_of(
        nearest_neighbours(
            graph,
            vectors_df.filter("vec_id % 20 = 0"),
            10,
            SearchSettings(beam=30, max_beam=30),
        )
    )
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert len(actual) == 1000 and "scanning all vectors" not in caplog.text
    assert (
        np.mean(
            [
                neighbour in np.argsort(-scores[query])[:10]
                for query, _, neighbour, _ in actual
            ]
        )
        >= 0.9
    )
