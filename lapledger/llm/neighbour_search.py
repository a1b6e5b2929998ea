"""Batched greedy beam search over a nearest-neighbour graph.

Each query is sent to every shard of the graph. Within a shard, the search keeps a beam of the best nodes seen so far,
expands them best-first, and returns only the top few to be merged. A search therefore needs a single exchange,
regardless of beam width or path length. Identical queries are deduplicated, and each shard is replicated to as many
tasks as its request volume requires.

The beam width needed for a given recall depends on the data. Ground truth is therefore computed by brute force for a
bounded sample of queries, and the beam is widened until the sample reaches the target recall. If the widest beam still
falls short, all queries fall back to exact search.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import from_list_array
from lapledger.llm.blocks import stream_sorted_groups
from lapledger.llm.corpus import map_batches, stored
from lapledger.llm.neighbour_graph import (
    NeighbourGraph,
    to_padded_matrix,
    top_k_per_key,
    block_id_for_key,
    distinct_vectors,
    top_k_indices_per_group,
)
from lapledger.operators.joins import lookup
from lapledger.runtime import run_concurrently

_log = logging.getLogger(__name__)

# Fraction of the beam expanded in each search step.
_STEP_SHARE = 1 / 8
_MATRIX_CELLS = 1 << 20
_SCORE_SCHEMA = "probe bigint, node bigint, score double"


@dataclass(frozen=True)
class SearchSettings:
    """Beam search settings. A search stops once its results, and all but ``min_change`` of its beam, are expanded.

    The beam width starts at ``beam`` and doubles, up to ``max_beam``, while recall on a sample of ``sampled_queries``
    queries is below ``recall``. If the target is still not met at ``max_beam``, all queries fall back to an exact
    scan. Each shard replica serves up to roughly ``task_probes`` queries; that setting does not affect the
    results.
    """

    beam: int = 256
    max_beam: int = 8192
    min_change: float = 0.15
    recall: float = 0.93
    sampled_queries: int = 200
    task_probes: int = 1 << 14


def nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``vec_id`` and ``embedding``; invalid rows are dropped, as they are when building the graph. Results
    exclude the query's own id. Scores are exact, in double precision, and ties go to the smaller id. The search starts
    from evenly spaced entry points, plus the query's own node if it is indexed. The measured recall is logged.
    """
    probes, query_to_probe = distinct_vectors(queries)
    probes = probes.withColumnRenamed("node", "probe")
    sample = stored(
        probes.orderBy(F.xxhash64("probe")).limit(settings.sampled_queries),
        "sampled-queries",
    )
    adjacency = graph.edges.groupBy("node").agg(F.collect_set("other").alias("others"))
    nodes_with_edges, ground_truth = run_concurrently(
        queries.sparkSession,
        partial(stored, graph.nodes.join(adjacency, "node", "left"), "graph-edges"),
        partial(_compute_ground_truth, graph, sample, k + 1),
    )
    search = partial(
        _search_shards,
        replace(graph, nodes=nodes_with_edges),
        k + 1,
        settings.task_probes,
    )
    beam = max(settings.beam, k + 1)
    while True:
        beam_search = partial(_beam_search_requests, beam, settings.min_change)
        recall = _recall(search(sample, beam_search), ground_truth)
        _log.info(
            "A beam of %d finds %.3f of the sampled queries' neighbours", beam, recall
        )
        if recall >= settings.recall:
            return _build_query_results(
                graph, search(probes, beam_search), query_to_probe, k
            )
        if beam >= min(settings.max_beam, graph.size):
            _log.warning(
                "The widest beam reaches a recall of only %.3f; scanning all vectors instead",
                recall,
            )
            return _build_query_results(
                graph, search(probes, _brute_force_search), query_to_probe, k
            )
        beam *= 2


def _search_shards(
    graph: NeighbourGraph,
    count: int,
    task_probes: int,
    probes: DataFrame,
    answer: Callable[..., Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Run the search function ``answer`` on every shard and return the overall top ``count`` nodes for each probe."""
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(graph.shards - 1))).alias("block")
    fanout = probes.select(
        "probe", shard_ids, F.array().cast("array<bigint>").alias("others")
    )
    exact_matches = probes.join(graph.nodes, "vector").select(
        "probe", block_id_for_key("node", graph.shards), F.array("node")
    )
    routed = route_requests(
        graph,
        fanout.union(exact_matches),
        probes,
        task_probes if probes.count() > task_probes else None,
    )
    return top_k_per_key(
        _score_requests(routed, partial(answer, count)), "probe", count, "node"
    )


def _compute_ground_truth(
    graph: NeighbourGraph, sample: DataFrame, count: int
) -> DataFrame:
    """Return the number of true neighbours and their lowest score (``bar``) for each probe in a bounded sample."""
    probes = sample.toArrow()
    ids = probes["probe"].to_numpy()
    vectors = to_padded_matrix(probes["vector"]).astype(np.float64)

    def scan_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = to_padded_matrix(batch["vector"])
            dim = min(nodes.shape[1], vectors.shape[1])
            scores = vectors[:, :dim] @ nodes[:, :dim].T
            top_idx = np.argpartition(-scores, min(count, len(nodes)) - 1)[:, :count]
            columns = (
                np.repeat(ids, top_idx.shape[1]),
                batch["node"].take(top_idx.ravel()),
                np.take_along_axis(scores, top_idx, 1),
            )
            yield pa.record_batch(
                list(map(np.ravel, columns)), ["probe", "node", "score"]
            )

    nearest = top_k_per_key(
        map_batches(graph.nodes, scan_nodes, _SCORE_SCHEMA), "probe", count, "node"
    ).groupBy("probe")
    return stored(
        nearest.agg(F.count("*").alias("wanted"), F.min("score").alias("bar")),
        "true-neighbours",
    )


def _recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours found. Ties with the last one, within rounding error, count as hits."""
    is_hit = "rank <= wanted AND score >= bar - 1e-12 * abs(bar)"
    expected = ground_truth.agg(F.sum("wanted")).first()[0]
    return (
        lookup(results, ground_truth, ["probe"], "inner").filter(is_hit).count()
        / expected
        if expected
        else 1.0
    )


def route_requests(
    graph: NeighbourGraph,
    targets: DataFrame,
    probes: DataFrame,
    task_probes: int | None,
) -> DataFrame:
    """Route each ``probe`` to a replica (``copy``) of every target shard (``block``), with entry points in ``others``.

    Each replica is held in a single partition, with its nodes sorted before its share of the requests. The primary
    replica uses the shard's own partition, and extra replicas use consecutive additional partitions. No extra replicas
    are created without ``task_probes``.
    """
    extra_needed = F.floor(F.approx_count_distinct("probe") / F.lit(task_probes))
    hot_shards = (
        targets.groupBy("block").agg(extra_needed.alias("spares")).filter("spares > 0")
    )
    hot_shards = (
        stored(hot_shards, "busy-blocks") if task_probes else hot_shards.limit(0)
    )
    num_extra_partitions = (
        (hot_shards.agg(F.sum("spares")).first()[0] or 0) if task_probes else 0
    )
    extra_replicas = F.coalesce("spares", F.lit(0))

    nodes = graph.nodes.select("*", block_id_for_key("node", graph.shards))
    nodes = lookup(nodes, hot_shards, ["block"]).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), extra_replicas))
    )
    requests = targets.groupBy("probe", "block").agg(
        F.flatten(F.collect_list("others")).alias("others")
    )
    requests = lookup(requests, hot_shards, ["block"]).withColumn(
        "turn", F.pmod(F.xxhash64("block", "probe"), extra_replicas + 1)
    )
    rows = nodes.unionByName(
        lookup(requests, probes, ["probe"], "inner"), allowMissingColumns=True
    )
    rows = rows.withColumn("copy", F.col("turn") * graph.shards + F.col("block")).drop(
        "spares"
    )

    extra_partition_id = graph.shards + F.pmod(
        F.hash("block") + F.col("turn"), F.lit(max(num_extra_partitions, 1))
    )
    partition_id = (
        F.when(F.col("turn") == 0, F.col("block"))
        .otherwise(extra_partition_id)
        .cast("int")
    )
    return rows.repartitionById(
        graph.shards + num_extra_partitions, partition_id
    ).sortWithinPartitions("copy", F.asc_nulls_last("node"))


def _score_requests(
    routed: DataFrame, answer: Callable[..., Iterator[pa.RecordBatch]]
) -> DataFrame:
    """Score the routed requests against their shards using the search function ``answer``."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for replica in stream_sorted_groups(batches, "copy"):
            yield from _process_shard_requests(answer, replica)

    return map_batches(routed, score_partition, _SCORE_SCHEMA)


@dataclass(frozen=True)
class _Shard:
    """Sorted node ids and their vectors. Each ``edges`` row holds a node's neighbour indices, padded with its own."""

    ids: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> _Shard:
        ids, (neighbours, offsets) = nodes["node"].to_numpy(), from_list_array(
            nodes["others"]
        )
        degrees = np.diff(offsets)
        edges = np.repeat(
            np.arange(len(ids), dtype=np.int32)[:, None], degrees.max(), axis=1
        )
        edges[np.arange(edges.shape[1]) < degrees[:, None]] = np.searchsorted(
            ids, neighbours
        )
        return cls(ids, to_padded_matrix(nodes["vector"]), edges)


def _process_shard_requests(
    answer: Callable[..., Iterator[pa.RecordBatch]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a shard's nodes, which must arrive first and sorted, then stream its requests through ``answer``."""
    node_batches, shard = [], None
    for batch in batches:
        if num_nodes := len(batch) - batch["node"].null_count:
            node_batches.append(batch.slice(0, num_nodes))
        if node_batches and num_nodes < len(batch):
            node_batches, shard = [], _Shard.of(pa.Table.from_batches(node_batches))
        if shard:
            yield from answer(shard, batch.slice(num_nodes))


def _beam_search_requests(
    beam: int, min_change: float, count: int, shard: _Shard, requests: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield each request's top scores, searching from its entry points plus roughly ``beam`` evenly spaced nodes."""
    probes, (entry_ids, offsets) = to_padded_matrix(requests["vector"]).astype(
        np.float64
    ), from_list_array(requests["others"])
    dim = min(probes.shape[1], shard.vectors.shape[1])
    stride = max(1, len(shard.ids) // beam)
    vectors = np.ascontiguousarray(shard.vectors[:, :dim])
    entry_points = np.split(np.searchsorted(shard.ids, entry_ids), offsets[1:-1])
    top_idx, scores = [], []
    for probe_id, vector, entry_idx in zip(
        requests["probe"].to_numpy(), probes[:, :dim], entry_points
    ):
        start_idx = np.append(
            entry_idx, np.arange(probe_id % stride, len(shard.ids), stride)
        )
        top_idx.append(
            _beam_search(
                vectors, shard.edges, vector, start_idx, beam, min_change, count
            )
        )
        scores.append(
            np.einsum("ij,j->i", vectors[top_idx[-1]].astype(np.float64), vector)
        )
    probe_ids = np.repeat(requests["probe"].to_numpy(), list(map(len, top_idx)))
    yield pa.record_batch(
        {
            "probe": probe_ids,
            "node": shard.ids[np.concatenate(top_idx)],
            "score": np.concatenate(scores),
        }
    )


def _beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    probe: np.ndarray,
    frontier: np.ndarray,
    beam: int,
    min_change: float,
    count: int,
) -> np.ndarray:
    """Search greedily from ``frontier`` and return the indices of the top ``count`` nodes. No node is scored twice."""
    is_unvisited = np.ones(len(vectors), bool)
    last_position = np.empty(len(vectors), np.int32)
    nodes = np.zeros(0, np.int64)
    scores = np.zeros(0)
    is_open = np.zeros(0, bool)
    min_score = -np.inf
    while True:
        frontier = frontier.compress(is_unvisited.take(frontier))
        last_position[frontier] = positions = np.arange(len(frontier), dtype=np.int32)
        frontier = frontier.compress(last_position.take(frontier) == positions)
        is_unvisited[frontier] = False
        products = vectors.take(frontier, axis=0) @ probe
        candidate_idx = np.flatnonzero(products >= min_score)
        nodes = np.append(nodes, frontier[candidate_idx])
        scores = np.append(scores, products[candidate_idx])
        top_idx = np.lexsort((nodes, -scores))[:beam]
        nodes = nodes[top_idx]
        scores = scores[top_idx]
        is_open = np.append(is_open, np.ones(len(candidate_idx), bool))[top_idx]
        if len(nodes) == beam:
            min_score = scores[-1]
        open_idx = np.flatnonzero(is_open)
        if len(open_idx) <= min_change * beam and not is_open[:count].any():
            return nodes[:count]
        expand_idx = open_idx[: max(1, int(beam * _STEP_SHARE))]
        is_open[expand_idx] = False
        frontier = edges[nodes[expand_idx]].ravel().astype(np.int64)


def _brute_force_search(
    count: int, shard: _Shard, requests: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Scan the whole shard and yield each request's top scores. Ties go to the smaller node id."""
    ids = shard.ids
    vectors = shard.vectors.astype(np.float64)
    count = min(count, len(ids))
    chunk_size = max(1, _MATRIX_CELLS // len(ids))
    for chunk_start in range(0, len(requests), chunk_size):
        chunk = requests.slice(chunk_start, chunk_size)
        probes = to_padded_matrix(chunk["vector"]).astype(np.float64)
        dim = min(probes.shape[1], vectors.shape[1])
        scores = probes[:, :dim] @ vectors[:, :dim].T
        probe_idx, node_idx = np.nonzero(
            scores >= np.partition(scores, -count)[:, [-count]]
        )
        top_idx = top_k_indices_per_group(probe_idx, scores[probe_idx, node_idx], count)
        probe_idx = probe_idx[top_idx]
        node_idx = node_idx[top_idx]
        columns = [
            chunk["probe"].take(probe_idx),
            ids[node_idx],
            scores[probe_idx, node_idx],
        ]
        yield pa.record_batch(columns, ["probe", "node", "score"])


def _build_query_results(
    graph: NeighbourGraph, results: DataFrame, query_to_probe: DataFrame, k: int
) -> DataFrame:
    """Map nodes back to rows and probes to queries, fetching ``k + 1`` matches so the self-match can be dropped."""
    rows = top_k_per_key(
        graph.rows.withColumn("score", F.lit(0)), "node", k + 1, "vec_id"
    ).select("node", "vec_id")
    matches = lookup(results.filter(F.col("rank") <= k + 1), rows, ["node"], "inner")
    matches = top_k_per_key(matches, "probe", k + 1, "vec_id").groupBy("probe")
    matches = matches.agg(
        F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found")
    )
    query_matches = lookup(
        query_to_probe.toDF("query_id", "probe"), matches, ["probe"], "inner"
    )
    neighbours = F.slice(
        F.filter("found", lambda row: row["vec_id"] != F.col("query_id")), 1, k
    )
    ranked = query_matches.select("query_id", F.posexplode(neighbours))
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score"
    )
