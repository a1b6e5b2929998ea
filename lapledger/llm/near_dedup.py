"""Near-duplicate detection using a chosen-path set similarity join.

Implements the join from Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each tree
node picks two MinHash functions at random and, for each function, routes every document to the child for its MinHash
value. Similar documents are likely to share at least one path, and independent trees raise that probability to the
target recall. Identical sets are deduplicated first. Nodes are split with shuffles until they fit in a task, and
locally from then on. Below the first level, one byte of each MinHash value (the *sketch*) is enough to distinguish
the documents in a node. Splitting stops in two cases:

* A **small** node is compared pairwise: sketches filter the candidates, which are then verified on full sets.
* A **dense** node has a high mean similarity, so splitting it would barely reduce its size. It is partitioned into
  blocks that are each compared with its most central member, which connects most members in linear time. Only the
  unmatched members are then compared with the rest, tile by tile, with an exact bound pruning impossible matches.

Comparisons emit one edge per document rather than all matching pairs, and each task holds a group of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    offsets_to_row_indices,
    run_offsets,
    to_binary_array,
    to_list_array,
)
from lapledger.llm.blocks import TextBlock, iter_sorted_groups, iter_text_blocks
from lapledger.llm.corpus import (
    select_id_and_text,
    map_batches,
    prefilter_by_keys,
    stored,
)
from lapledger.llm.set_similarity import (
    BRANCHING_FACTOR,
    NUM_MINHASHES,
    compute_child_nodes,
    merge_clusters,
    estimate_node_similarity,
    shingle_sets,
    signatures,
    cluster_by_jaccard,
    cluster_by_sketch,
)
from lapledger.operators.components import connected_components
from lapledger.operators.conform import union_by_name
from lapledger.operators.joins import semi_join, lookup
from lapledger.runtime import hash_repartition

_EDGES_PER_TASK = 1_000_000
# Clusters up to this fraction of a task's load are merged across nodes by representative, to be compared only once.
_MERGED_LOAD = 0.5
_NOVELTY_BANDS = 4
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Similarity criteria, target recall for pairs exactly at the threshold, and per-task size limits."""

    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.99999
    leaf_documents: int = 1024
    leaf_shingles: int = 1_000_000
    subtree_documents: int = 16_384

    def __post_init__(self) -> None:
        if not (1 / BRANCHING_FACTOR < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "threshold must be above 0.5 and at most 1, and recall between 0 and 1"
            )

    @property
    def trees(self) -> int:
        """The number of trees needed to keep the chance of missing a pair within half the false-negative budget.

        The paths shared by a pair form a branching process with extinction probability ((1 - t) / t) ** 2.
        """
        miss_prob = ((1 - self.threshold) / self.threshold) ** 2
        return math.ceil(math.log((1 - self.recall) / 2, miss_prob)) if miss_prob else 1

    @property
    def dense_similarity(self) -> float:
        """The minimum mean similarity of a dense node. Other nodes shrink quickly, so tree depth is logarithmic."""
        return 2 / 3 * self.threshold

    @property
    def min_matches(self) -> int:
        """The highest cutoff on matching sketch bytes that stays within the other half of the false-negative budget."""
        hit, miss = self.threshold, 1 - self.threshold
        pmf = (
            math.comb(NUM_MINHASHES, n) * hit**n * miss ** (NUM_MINHASHES - n)
            for n in range(NUM_MINHASHES)
        )
        return sum(tail <= (1 - self.recall) / 2 for tail in accumulate(pmf))


def near_duplicate_groups(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of shingles,
    or by its whole word sequence if that is shorter than one shingle. Two documents are connected if the Jaccard index
    of their full sets is at least the threshold. ``component_id`` is the smallest id in the connected component, and
    only the document with that id is ``kept``.

    Rows with a null id, null text or no words match nothing and are kept. Duplicate rows get identical results.
    If an id has multiple texts, matches on any of them count for that id.
    """
    docs = select_id_and_text(docs)
    schema = "doc_id bigint, n_shingles bigint, digest binary, sketch binary, children array<bigint>"
    hashed = stored(map_batches(docs, partial(_sign, settings), schema), "signatures")
    load = F.greatest(
        F.lit(1 / settings.leaf_documents),
        F.first("n_shingles") / settings.leaf_shingles,
    ).alias("load")
    by_digest = hashed.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("digest")
    shared_cols = (F.first(name).alias(name) for name in ("sketch", "children"))
    distinct_sets = stored(
        by_digest.agg(F.min("doc_id").alias("doc_id"), load, *shared_cols), "sets"
    )

    edges = _verify_candidates(
        docs,
        stored(_build_candidate_clusters(distinct_sets, settings), "candidates"),
        settings,
    )
    roots = connected_components(_contract_edges(edges)).toDF("original", "root")
    originals = distinct_sets.select("digest", F.col("doc_id").alias("original"))
    rows = lookup(
        hashed.select("doc_id", "n_shingles", "digest"),
        originals,
        ["digest"],
        where=F.isnotnull("doc_id"),
    )
    component_id = F.coalesce("root", "original", "doc_id").alias("component_id")
    rows = lookup(rows, roots, ["original"]).select(
        "doc_id", "n_shingles", component_id
    )
    return rows.withColumn("kept", F.equal_null("doc_id", "component_id"))


def _sign(
    settings: SimilarityJoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_rows(matrix: np.ndarray) -> pa.Array:
        return to_binary_array(
            matrix.ravel().view(np.uint8), np.arange(len(matrix) + 1) * matrix[0].nbytes
        )

    for rows, texts in iter_text_blocks(batches):
        shingles, offsets = shingle_sets(texts, settings.shingle_words)
        digests, minhashes = signatures(shingles, offsets)
        children = _child_node_lists(
            np.tile(np.arange(settings.trees), (len(minhashes), 1)), minhashes
        )
        columns = [
            rows["doc_id"],
            np.diff(offsets),
            pack_rows(digests),
            pack_rows(minhashes.astype(np.uint8)),
            children,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "n_shingles", "digest", "sketch", "children"]
        )


def _child_node_lists(nodes: np.ndarray, minhashes: np.ndarray) -> pa.ListArray:
    children = compute_child_nodes(nodes, minhashes)
    return to_list_array(
        children.ravel(), np.arange(len(children) + 1) * children.shape[1]
    )


def _sketches_to_matrix(sketches: pa.Array) -> np.ndarray:
    return TextBlock.of(sketches).data.reshape(-1, NUM_MINHASHES)


def _build_candidate_clusters(
    sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return ``doc_id`` and ``load`` for each member of a ``cell``: a candidate cluster or an ``is_dense`` node."""

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            sketches = _sketches_to_matrix(batch["sketch"])
            similarity = estimate_node_similarity(nodes, sketches)
            columns = [
                batch["key"],
                pa.array(similarity, mask=similarity == 0),
                _child_node_lists(nodes[:, None], sketches),
            ]
            yield pa.record_batch(columns, ["key", "similarity", "children"])

    sets = sets.withColumn("key", F.xxhash64("digest"))
    parents = sets.withColumn("similarity", F.lit(0.0))
    subtrees = []
    dense = []
    fits_in_task = F.col("size") <= settings.subtree_documents
    # No single task sees all of a large node, so its density is based on the per-task estimates for its parent.
    is_dense = F.coalesce(
        F.avg("similarity") >= settings.dense_similarity, F.lit(False)
    )
    while True:
        members = parents.select(
            F.explode("children").alias("node"), "key", "similarity"
        )
        nodes = members.groupBy("node").agg(
            F.count("*").alias("size"), is_dense.alias("is_dense")
        )
        nodes = stored(nodes.filter("size > 1"), "nodes")
        members = lookup(
            lookup(members, nodes, ["node"], "inner"),
            sets.drop("children"),
            ["key"],
            "inner",
        )
        subtrees.append(members.filter(fits_in_task))
        if nodes.filter(~fits_in_task).isEmpty():
            break
        dense.append(
            members.filter(~fits_in_task & F.col("is_dense")).selectExpr(
                "node AS cell", "doc_id", "load", "is_dense"
            )
        )
        schema = "key bigint, similarity double, children array<bigint>"
        parents = stored(
            map_batches(
                members.filter(~fits_in_task & ~F.col("is_dense")), split_nodes, schema
            ),
            "paths",
        )

    sorted_members = F.sort_array(
        F.collect_list(F.struct("doc_id", "load", "sketch"))
    ).alias("members")
    grouped = (
        hash_repartition(union_by_name(*subtrees), "node")
        .groupBy("node")
        .agg(sorted_members)
    )
    schema = "cell bigint, doc_id bigint, load double, is_dense boolean"
    return union_by_name(
        map_batches(grouped, partial(_cluster_subtrees, settings), schema), *dense
    )


def _cluster_subtrees(
    settings: SimilarityJoinSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each batch's subtrees breadth-first and cluster their small nodes by sketch."""
    for batch in batches:
        ids, loads, sketches = batch["members"].flatten().flatten()
        ids = ids.to_numpy()
        loads = loads.to_numpy()
        sketches = _sketches_to_matrix(sketches)
        nodes = np.repeat(batch["node"].to_numpy(), batch["members"].value_lengths())
        rows = np.arange(len(ids))
        while len(rows):
            node_idx = np.unique(nodes, return_inverse=True)[1]
            sizes = np.bincount(node_idx)[node_idx]
            is_small = (np.bincount(node_idx, loads[rows])[node_idx] <= 1) | (
                sizes <= 2
            )
            is_dense = ~is_small & (
                estimate_node_similarity(nodes, sketches[rows])
                >= settings.dense_similarity
            )

            small_rows = rows[is_small]
            labels = cluster_by_sketch(
                sketches[small_rows], run_offsets(nodes[is_small]), settings.min_matches
            )
            is_large = np.bincount(labels, loads[small_rows])[labels] > _MERGED_LOAD
            has_match = np.bincount(labels)[labels] > 1
            clusters = (
                (ids[small_rows[labels]] + nodes[is_small] * is_large)[has_match],
                small_rows[has_match],
                False,
            )
            for cells, member_rows, dense_flag in (
                clusters,
                (nodes[is_dense], rows[is_dense], True),
            ):
                columns = [
                    cells,
                    ids[member_rows],
                    loads[member_rows],
                    np.full(len(member_rows), dense_flag),
                ]
                yield pa.record_batch(columns, ["cell", "doc_id", "load", "is_dense"])

            split_idx = np.flatnonzero(~is_small & ~is_dense)
            children = compute_child_nodes(
                nodes[split_idx, None], sketches[rows[split_idx]]
            ).ravel()
            order = np.argsort(children, kind="stable")
            nodes = children[order]
            rows = rows[split_idx[order // BRANCHING_FACTOR]]


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return materialized ``doc_id`` to ``root`` edges connecting all candidates whose full sets are similar."""
    texts = prefilter_by_keys(docs, candidates)
    clusters = candidates.filter("NOT is_dense").select("cell", "doc_id")
    dense = candidates.filter("is_dense")
    if dense.isEmpty():
        return _compare(texts, clusters, settings)

    members = _crowds(dense).withColumn("cell", F.xxhash64("centre", "block"))
    blocks = members.select(
        "cell", F.explode(F.array("doc_id", "centre")).alias("doc_id")
    )
    edges = _compare(texts, clusters.union(blocks), settings)

    centre_roots = edges.select("cell", F.col("doc_id").alias("centre"), "root")
    unmatched = lookup(
        lookup(members, edges, ["cell", "doc_id"]),
        centre_roots,
        ["cell", "centre", "root"],
        "left_anti",
    )
    unmatched = _assign_blocks(unmatched.select("centre", "doc_id", "load"))
    # A single unmatched block is compared with each member only once, which costs no more than computing the bound.
    if not unmatched.filter("block > 0").isEmpty():
        unmatched, members = _prune_by_novelty_band(
            unmatched,
            members,
            _compute_novelty(docs, members, settings),
            settings.threshold,
        )

    def assign_tiles(side: DataFrame, other: DataFrame, *tile_keys: str) -> DataFrame:
        max_blocks = other.groupBy("centre").agg(F.max("block").alias("last"))
        tiles = lookup(side, max_blocks, ["centre"], "inner").withColumn(
            "other", F.explode(F.sequence(F.lit(0), "last"))
        )
        return tiles.select(F.xxhash64("centre", *tile_keys).alias("cell"), "doc_id")

    tiles = assign_tiles(unmatched, members, "block", "other").union(
        assign_tiles(members, unmatched, "other", "block")
    )
    return edges.union(_compare(prefilter_by_keys(docs, members), tiles, settings))


def _crowds(dense: DataFrame) -> DataFrame:
    """Merge dense nodes that share a ``centre``, defined as the member that appears in the most dense nodes."""
    with_counts = lookup(dense, dense.groupBy("doc_id").count(), ["doc_id"])
    centres = with_counts.groupBy("cell").agg(
        F.max_by("doc_id", F.struct("count", "doc_id")).alias("centre")
    )
    return _assign_blocks(
        lookup(dense, centres, ["cell"]).select("centre", "doc_id", "load").distinct()
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition the members of each dense group into as many blocks as their total load requires."""
    block_counts = members.groupBy("centre").agg(F.ceil(F.sum("load")).alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return stored(
        lookup(members, block_counts, ["centre"])
        .withColumn("block", block)
        .drop("blocks"),
        "blocks",
    )


def _compute_novelty(
    docs: DataFrame, members: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Compute each member's ``novelty``: the ratio of shingles unique to it to shingles shared with other members.

    Members with no unique shingles and ids with multiple texts are omitted.
    """

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_blocks(batches):
            shingles, offsets = shingle_sets(texts, settings.shingle_words)
            distinct, first_idx, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            doc_idx = offsets_to_row_indices(offsets)[first_idx]
            doc_freqs = counts * rows["versions"].to_numpy()[doc_idx]
            columns = [
                distinct.view(np.int64),
                doc_freqs,
                rows["doc_id"].take(doc_idx),
                np.diff(offsets)[doc_idx],
            ]
            yield pa.record_batch(columns, ["shingle", "holders", "doc_id", "size"])

    texts = semi_join(prefilter_by_keys(docs, members), members, ["doc_id"])
    versions = texts.groupBy("doc_id").agg(F.collect_set("text").alias("texts"))
    texts = versions.select(
        "doc_id", F.size("texts").alias("versions"), F.explode("texts").alias("text")
    )
    freqs = map_batches(
        texts,
        count_doc_frequencies,
        "shingle bigint, holders bigint, doc_id bigint, size bigint",
    )
    doc_cols = (F.min(name).alias(name) for name in ("doc_id", "size"))
    unique_shingles = (
        freqs.groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), *doc_cols)
        .filter("holders = 1")
    )
    novelty = F.count("*") / F.greatest(F.col("size") - F.count("*"), F.lit(1))
    return stored(
        unique_shingles.groupBy("doc_id", "size")
        .agg(novelty.alias("novelty"))
        .drop("size"),
        "novelties",
    )


def _prune_by_novelty_band(
    unmatched: DataFrame, members: DataFrame, novelties: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Bucket each dense group's unmatched documents by novelty, pairing each band only with members it could match.

    A shingle unique to one document adds to a pair's union but not its intersection, so the Jaccard index is at most
    1 / (1 + the sum of both novelties). This avoids comparing pages that share only a template.
    """
    max_novelty = 1 / threshold - 1 + _ROUNDING_TOLERANCE
    novelty = F.coalesce("novelty", F.lit(0.0))
    unmatched = lookup(unmatched, novelties, ["doc_id"]).filter(novelty <= max_novelty)
    unmatched = unmatched.withColumn(
        "band", F.floor(novelty / max_novelty * _NOVELTY_BANDS)
    )
    bands = unmatched.groupBy("centre", "band").agg(F.min(novelty).alias("least"))
    members = (
        lookup(members, novelties, ["doc_id"])
        .join(bands, "centre")
        .filter(novelty + F.col("least") <= max_novelty)
    )
    band_cols = F.xxhash64("centre", "band").alias("centre"), "doc_id", "load"
    return _assign_blocks(unmatched.select(*band_cols)), _assign_blocks(
        members.select(*band_cols)
    )


def _compare(
    texts: DataFrame, cells: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Cluster each cell by exact Jaccard index and materialize each member's ``root``, its cluster's smallest id."""
    threshold = Fraction(settings.threshold).limit_denominator(1_000_000)

    def cluster_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in iter_sorted_groups(batches, "cell"):
            labels = cluster_by_jaccard(
                *shingle_sets(TextBlock.of(cell["text"]), settings.shingle_words),
                threshold,
            )
            yield cell.select(["cell", "doc_id"]).append_column(
                "root", cell["doc_id"].take(labels)
            )

    # Each document is in only a few cells, so a single shuffle on doc_id handles both deduplication and the join.
    versions = texts.groupBy("doc_id").agg(F.collect_set("text").alias("texts"))
    members = (
        cells.groupBy("doc_id")
        .agg(F.collect_set("cell").alias("cells"))
        .join(versions, "doc_id")
    )
    members = members.select(
        "doc_id", F.explode("cells").alias("cell"), F.explode("texts").alias("text")
    )
    members = hash_repartition(members, "cell").sortWithinPartitions("cell", "doc_id")
    return stored(
        map_batches(members, cluster_cells, "cell bigint, doc_id bigint, root bigint"),
        "links",
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each bounded partition into equivalent star graphs, so connected components needs fewer iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        endpoints = np.concatenate(
            [
                np.zeros((2, 0), np.int64),
                *(np.stack(batch.columns) for batch in batches),
            ],
            axis=1,
        )
        ids, endpoint_idx = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {
                "doc_id": ids,
                "root": ids[merge_clusters(np.arange(len(ids)), *endpoint_idx)],
            }
        )

    edges = edges.filter("doc_id != root").select("doc_id", "root")
    return map_batches(
        edges.repartition(1 + edges.count() // _EDGES_PER_TASK),
        contract_partition,
        "doc_id bigint, root bigint",
    )
