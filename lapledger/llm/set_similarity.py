"""MinHash signatures for shingle sets, and all-pairs comparison of small groups within a single task."""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from lapledger.llm.arrays import (
    distinct_per_row,
    mix64,
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    iter_row_slices,
)
from lapledger.llm.blocks import TextBlock
from lapledger.llm.words import shingle_hashes, tokenize_on_whitespace

NUM_MINHASHES = 128
BRANCHING_FACTOR = 2

_PERMUTATIONS = mix64(np.arange(NUM_MINHASHES, dtype=np.uint64)) | np.uint64(1)
_PAIR_BATCH_SIZE = 1 << 14
_MAX_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: TextBlock, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets."""
    return distinct_per_row(*shingle_hashes(tokenize_on_whitespace(texts), width))


def signatures(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a 128-bit digest and a signature of 32-bit MinHash values for each set. Empty sets get zeros."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    digests = np.zeros((len(offsets) - 1, 2), np.uint64)
    digests[non_empty] = np.stack(
        [np.add.reduceat(shingles, starts), np.add.reduceat(mix64(shingles), starts)],
        axis=1,
    )
    minhashes = np.zeros((len(offsets) - 1, NUM_MINHASHES), np.uint32)
    permuted = np.empty_like(shingles)
    minima = [
        np.minimum.reduceat(np.multiply(shingles, factor, out=permuted), starts)
        for factor in _PERMUTATIONS
    ]
    minhashes[non_empty] = mix64(np.stack(minima, axis=1)).astype(np.uint32)
    return digests, minhashes


def compute_child_nodes(nodes: np.ndarray, minhashes: np.ndarray) -> np.ndarray:
    """Compute the child nodes that each set is routed to, given its row of ``nodes`` and ``minhashes``.

    A node's id selects its MinHash functions, one from each segment of the signature.
    """
    nodes = nodes.view(np.uint64)
    segment_size = NUM_MINHASHES // BRANCHING_FACTOR
    children = []
    for branch in range(BRANCHING_FACTOR):
        branch_hash = mix64(mix64(nodes) + np.uint64(branch))
        minhash_indices = branch * segment_size + (
            branch_hash % np.uint64(segment_size)
        ).astype(np.intp)
        children.append(
            mix64(branch_hash + np.take_along_axis(minhashes, minhash_indices, axis=1))
        )
    return np.concatenate(children, axis=1).view(np.int64)


def estimate_node_similarity(nodes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Estimate the mean pairwise similarity within each row's node, or 0 if the node has only one row.

    Each row is compared with just one other, at a circular offset of half the node's size.
    """
    order = np.argsort(nodes, kind="stable")
    offsets = run_offsets(nodes[order])
    node_indices = offsets_to_row_indices(offsets)
    sizes = np.diff(offsets)
    paired_rows = order[
        offsets[node_indices] + concat_ranges(sizes // 2, sizes) % sizes[node_indices]
    ]
    matches = (
        (sketches[order] == sketches[paired_rows])
        .view(np.uint8)
        .sum(axis=1, dtype=np.uint8)
    )
    means = np.empty(len(nodes))
    means[order] = (
        np.bincount(node_indices, matches) / (sizes * NUM_MINHASHES) * (sizes > 1)
    )[node_indices]
    return means


def cluster_by_sketch(
    sketches: np.ndarray, offsets: np.ndarray, min_matches: int
) -> np.ndarray:
    """Label each sketch with the smallest row index in its connected component.

    Two sketches are linked if they are in the same group and match in at least ``min_matches`` bytes.
    """
    labels = np.arange(len(sketches))
    pair_counts = np.repeat(offsets[1:], np.diff(offsets)) - labels - 1
    for start, end in iter_row_slices(sizes_to_offsets(pair_counts), _PAIR_BATCH_SIZE):
        rows = np.arange(start, end)
        src = np.repeat(rows, pair_counts[rows])
        dst = concat_ranges(rows + 1, pair_counts[rows])
        is_cross_cluster = labels[src] != labels[dst]
        src = src[is_cross_cluster]
        dst = dst[is_cross_cluster]
        is_similar = (sketches[src] == sketches[dst]).view(np.uint8).sum(
            axis=1, dtype=np.uint8
        ) >= min_matches
        labels = merge_clusters(labels, src[is_similar], dst[is_similar])
    return labels


def cluster_by_jaccard(
    shingles: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Label each set with the smallest row index in its connected component.

    Two sets are linked if their Jaccard similarity is at least ``threshold``. Intersection sizes are computed
    exactly, by multiplying the incidence matrix of the shared shingles by its transpose.
    """
    sizes = np.diff(offsets)
    order = np.argsort(shingles)
    counts = np.diff(run_offsets(shingles[order]))
    rows = offsets_to_row_indices(offsets)[order][np.repeat(counts > 1, counts)]
    bounds = sizes_to_offsets(counts[counts > 1])
    columns = offsets_to_row_indices(bounds)
    labels = np.arange(len(sizes))
    block_size = max(1, _MAX_MATRIX_CELLS // len(sizes))
    for row_start in range(0, len(sizes), block_size):
        intersection = np.zeros(
            (len(sizes[row_start : row_start + block_size]), len(sizes)), np.int64
        )
        for col_start in range(0, len(bounds) - 1, block_size):
            col_end = min(col_start + block_size, len(bounds) - 1)
            incidence = np.zeros((len(sizes), col_end - col_start), np.float32)
            incidence[
                rows[bounds[col_start] : bounds[col_end]],
                columns[bounds[col_start] : bounds[col_end]] - col_start,
            ] = 1
            intersection += (
                incidence[row_start : row_start + block_size] @ incidence.T
            ).astype(np.int64)
        union = sizes[row_start : row_start + block_size, None] + sizes - intersection
        src, dst = np.nonzero(
            (intersection * threshold.denominator >= union * threshold.numerator)
            & (intersection > 0)
        )
        labels = merge_clusters(labels, row_start + src, dst)
    return labels


def merge_clusters(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the clusters connected by the edges ``(src, dst)``, keeping the smallest label in each component."""
    while (is_cross_cluster := labels[src] != labels[dst]).any():
        src = labels[src[is_cross_cluster]]
        dst = labels[dst[is_cross_cluster]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while ((parent_labels := labels[labels]) != labels).any():
            labels = parent_labels
    return labels
