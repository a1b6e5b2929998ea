"""Nearest-neighbour graph construction using NN-descent with inner-product similarity.

Implements the method from Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures" (2011): a neighbour of a neighbour is likely to be a neighbour. Each iteration joins the edges
to the vectors so that a node's whole *neighbourhood* (the ``circle`` column) is co-located in one task. Its members
are compared pairwise, and every node keeps its best neighbours so far. The initial neighbourhoods are random.

Neighbourhood size is bounded because only the top reverse edges of a hub node are used. Neighbourhoods are processed
in blocks, and a vector is shuffled to a block only once, no matter how many of its neighbourhoods contain it.

Large tables are hash-partitioned into *shards* of bounded size, with no cross-shard edges. Each vector is sent only
to the few blocks in its shard, so the cost is linear in table size and a task can traverse a shard without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from lapledger.llm.blocks import iter_sorted_groups
from lapledger.llm.corpus import map_batches, stored
from lapledger.operators.joins import lookup
from lapledger.runtime import iteration_store

_ADJACENCY_LIST_SCHEMA = "node bigint, others array<bigint>, scores array<double>"
_MAX_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class GraphSettings:
    """Graph size and convergence settings. Iteration stops when the fraction of new edges is below ``min_change``."""

    degree: int = 32
    first_circle: int = 1024
    max_iterations: int = 12
    min_change: float = 0.25
    block_nodes: int = 8192
    shard_nodes: int = 65_536


@dataclass(frozen=True)
class NeighbourGraph:
    """An index backed by materialized tables. Identical vectors share a node, identified by their smallest ``vec_id``.

    ``nodes`` has ``node`` and ``vector``, ``rows`` has ``vec_id`` and ``node``, ``edges`` has ``node`` and ``other``.
    ``shards`` is the shard count; both endpoints of an edge are always in the same shard.
    """

    nodes: DataFrame
    rows: DataFrame
    edges: DataFrame
    size: int
    shards: int


def build_neighbour_graph(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> NeighbourGraph:
    """Index all valid (``vec_id``, ``embedding``) rows. See :func:`distinct_vectors` for the validity rules."""
    nodes, rows = distinct_vectors(vectors)
    num_nodes = nodes.count()
    parallelism = min(
        vectors.sparkSession.sparkContext.defaultParallelism,
        num_nodes // settings.first_circle,
    )
    num_shards = max(1, math.ceil(num_nodes / settings.shard_nodes))
    # Block and shard ids are the same hash modulo their counts, so a multiple of num_shards nests blocks in shards.
    num_blocks = num_shards * max(
        1, round(max(parallelism, num_nodes / settings.block_nodes) / num_shards)
    )

    store = iteration_store(vectors.sparkSession)

    def refine_graph(members: DataFrame, graph: DataFrame | None) -> DataFrame:
        memberships = members.groupBy(
            "node", block_id_for_key("circle", num_blocks)
        ).agg(F.collect_set("circle").alias("circles"))
        partitioned = repartition_by_block(
            lookup(
                memberships,
                _with_score_threshold(nodes, graph, settings.degree),
                ["node"],
                "inner",
            ),
            num_blocks,
        )
        adjacency = map_batches(
            partitioned,
            partial(_propose_neighbours, settings.degree),
            _ADJACENCY_LIST_SCHEMA,
        )
        adjacency = adjacency.withColumn("is_new", F.lit(True))
        if graph is not None:
            adjacency = adjacency.unionByName(
                graph.drop("changes").withColumn("is_new", F.lit(False))
            )
        adjacency = repartition_by_block(
            adjacency.select("*", block_id_for_key("node", num_blocks)), num_blocks
        )
        return store(
            map_batches(
                adjacency,
                partial(_merge_neighbour_lists, settings.degree),
                f"{_ADJACENCY_LIST_SCHEMA}, changes bigint",
            )
        )

    num_buckets = 1 + num_nodes // num_shards // settings.first_circle
    buckets = (
        2 * F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(num_buckets)) + seed
        for seed in range(2)
    )
    initial_neighbourhoods = F.array(
        *(
            bucket * num_shards + block_id_for_key("node", num_shards)
            for bucket in buckets
        )
    )
    graph = refine_graph(
        nodes.select("node", F.explode(initial_neighbourhoods).alias("circle")), None
    )
    for _ in range(settings.max_iterations if num_buckets > 1 else 0):
        graph = refine_graph(
            _add_reverse_edges(graph, settings.degree).toDF("circle", "node"), graph
        )
        if (
            graph.agg(F.sum("changes")).first()[0] or 0
        ) < settings.min_change * settings.degree * num_nodes:
            break
    return NeighbourGraph(
        nodes,
        rows,
        _add_reverse_edges(graph, 2 * settings.degree),
        num_nodes,
        num_shards,
    )


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct valid vectors (``node``, ``vector``) and a mapping from ``vec_id`` to ``node``.

    A row is invalid if its id or vector is null, or if the vector is all zeros or has a null or non-finite
    component. Repeated rows are deduplicated. Vectors of different lengths are treated as zero-padded.
    """
    dtype = "float" if dict(vectors.dtypes)["embedding"] == "array<float>" else "double"
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(f"array<{dtype}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    rows = rows.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    nodes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "vectors")
    return nodes, lookup(rows, nodes, ["vector"], "inner").select("vec_id", "node")


def block_id_for_key(key: str, num_blocks: int) -> Column:
    """Hash a node or neighbourhood key to its ``block`` id."""
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int").alias("block")


def repartition_by_block(
    df: DataFrame, num_blocks: int, *sort_cols: Column
) -> DataFrame:
    """Put each block in its own partition. Hash partitioning on so few keys would cause skew and idle tasks."""
    return df.repartitionById(num_blocks, "block").sortWithinPartitions(
        "block", *sort_cols
    )


def top_k_per_key(df: DataFrame, key: str, k: int, tiebreaker: str) -> DataFrame:
    """Return the top ``k`` rows by ``score`` for each ``key``, with their ``rank``. The limit also applies map-side."""
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("score"), tiebreaker)
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded to the length of the longest vector."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def top_k_indices_per_group(
    group_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each group's top ``k`` scores, stably sorted by group and then by descending score."""
    order = np.lexsort((-scores, group_ids))
    offsets = run_offsets(group_ids[order])
    return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]


def _add_reverse_edges(graph: DataFrame, reverse_degree: int) -> DataFrame:
    edges = graph.select(
        "node",
        F.inline(
            F.arrays_zip(F.col("others").alias("other"), F.col("scores").alias("score"))
        ),
    )
    return edges.select("node", "other").union(
        top_k_per_key(edges, "other", reverse_degree, "node").select("other", "node")
    )


def _with_score_threshold(
    nodes: DataFrame, graph: DataFrame | None, degree: int
) -> DataFrame:
    """Add a ``floor`` column with the score threshold that a new neighbour must exceed."""
    if graph is None:
        return nodes.withColumn("floor", F.lit(-np.inf))
    thresholds = graph.select("node", F.get("scores", degree - 1).alias("floor"))
    return lookup(nodes, thresholds, ["node"]).withColumn(
        "floor", F.coalesce("floor", F.lit(-np.inf))
    )


def _propose_neighbours(
    degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score all pairs in each neighbourhood and yield each node's top candidates above its score threshold."""
    for block in iter_sorted_groups(batches, "block"):
        block = block.sort_by("node")
        ids = block["node"].to_numpy()
        vectors = to_padded_matrix(block["vector"])
        thresholds = block["floor"].to_numpy()
        pairs, scores = [], []
        for members in _group_neighbourhoods_by_size(
            *from_list_array(block["circles"])
        ):
            member_vectors = vectors[members].astype(np.float64)
            products = member_vectors @ member_vectors.transpose(0, 2, 1)
            np.einsum("cii->ci", products)[:] = -np.inf
            is_candidate = products > thresholds[members][:, :, None]
            if members.shape[1] > 2 * degree:
                np.put_along_axis(
                    is_candidate,
                    np.argpartition(products, -degree)[:, :, :-degree],
                    False,
                    axis=2,
                )
            flat_idx = np.flatnonzero(is_candidate)
            neighbourhood, src, dst = np.unravel_index(flat_idx, products.shape)
            pairs.append(
                members[neighbourhood, src] << 32 | members[neighbourhood, dst]
            )
            scores.append(products.take(flat_idx))
        pairs, first_idx = np.unique(np.concatenate(pairs), return_index=True)
        yield _build_top_k_lists(
            ids[pairs >> 32],
            ids[pairs & 0xFFFFFFFF],
            np.concatenate(scores)[first_idx],
            degree,
        )[0]


def _group_neighbourhoods_by_size(
    neighbourhoods: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield matrices of equal-sized neighbourhoods, with one neighbourhood's member indices per row."""
    order = np.argsort(neighbourhoods, kind="stable")
    members = offsets_to_row_indices(offsets)[order]
    bounds = run_offsets(neighbourhoods[order])
    for size in np.unique(np.diff(bounds)):
        starts = bounds[:-1][np.diff(bounds) == size]
        chunk_size = max(1, _MAX_MATRIX_CELLS // size**2)
        for chunk_start in range(0, len(starts), chunk_size):
            yield members[
                starts[chunk_start : chunk_start + chunk_size, None] + np.arange(size)
            ]


def _merge_neighbour_lists(
    degree: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each node's existing adjacency list with its candidates and count the new edges."""
    for block in iter_sorted_groups(batches, "block"):
        (neighbours, offsets), scores = (
            from_list_array(block["others"]),
            from_list_array(block["scores"])[0],
        )
        nodes, is_new = (
            np.repeat(block[name].to_numpy(False), np.diff(offsets))
            for name in ("node", "is_new")
        )
        order = np.lexsort((is_new, neighbours, nodes))
        first_idx = order[run_offsets(nodes[order], neighbours[order])[:-1]]
        adjacency, top_idx = _build_top_k_lists(
            nodes[first_idx], neighbours[first_idx], scores[first_idx], degree
        )
        changes = np.add.reduceat(
            is_new[first_idx][top_idx].astype(np.int64),
            adjacency["others"].offsets[:-1],
        )
        yield adjacency.append_column("changes", pa.array(changes))


def _build_top_k_lists(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, degree: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return one row per node with its top-scoring edges, along with the input indices of those edges."""
    top_idx = top_k_indices_per_group(nodes, scores, degree)
    offsets = run_offsets(nodes[top_idx])
    columns = [
        nodes[top_idx[offsets[:-1]]],
        to_list_array(neighbours[top_idx], offsets),
        to_list_array(scores[top_idx], offsets),
    ]
    return pa.record_batch(columns, ["node", "others", "scores"]), top_idx
