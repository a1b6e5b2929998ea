"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree. A leaf is a run of pre-tokens, and every node stores the character and token
counts of its subtree: node 1 is the root and node ``n`` has the children ``2n`` and ``2n + 1``. An edit finds the
leaves that overlap it or its boundary context, re-encodes only their text, and updates their ancestors' sums.

The trees are ordinary rows, so they can be stored as a table and edited again in a later job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.columns import as_column
from lapledger.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    concat_ranges,
    to_list_array,
)
from lapledger.llm.blocks import TextBlock, iter_text_blocks
from lapledger.llm.bpe import ENCODING_BLOCK_BYTES, Vocabulary, broadcast_vocabulary
from lapledger.llm.corpus import select_id_and_text, map_batches
from lapledger.llm.pretokens import CONTEXT_CHARS, pretokenize
from lapledger.operators.joins import lookup

LEAF_PIECES = 16
EDITS_TYPE = "array<struct<start: bigint, end: bigint, replacement: string>>"

_TREE_COLUMNS = [
    "doc_id",
    "text",
    "char_sums",
    "token_sums",
    "n_tokens",
    "n_chars_encoded",
]
_TREE_SCHEMA = """
    doc_id bigint, text string, char_sums array<int>, token_sums array<int>, n_tokens bigint, n_chars_encoded bigint"""


def build_token_trees(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Build the segment tree (``char_sums``, ``token_sums``) and token count ``n_tokens`` for each row of ``docs``.

    ``n_chars_encoded`` is the number of characters encoded. Null text becomes an empty string and invalid UTF-8
    is replaced; null and duplicate ids pass through.
    """
    vocabulary_broadcast = broadcast_vocabulary(docs.sparkSession, rank_file)

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_blocks(batches, block_bytes=ENCODING_BLOCK_BYTES):
            sums, offsets = _build_tree_sums(texts, vocabulary_broadcast.value)
            char_counts, token_counts = sums[:, offsets[:-1] + 1].astype(np.int64)
            trees = [to_list_array(values, offsets) for values in sums]
            yield pa.record_batch(
                [*batch.columns, *trees, token_counts, char_counts], _TREE_COLUMNS
            )

    sanitized_docs = select_id_and_text(docs).withColumn(
        "text", F.make_valid_utf8(F.coalesce("text", F.lit("")))
    )
    return map_batches(sanitized_docs, build_partition, _TREE_SCHEMA)


def attach_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """Add an ``edits`` column from a table of ``doc_id``, ``edit_no``, ``start``, ``end`` and ``replacement``.

    Edits are deduplicated and sorted by ``edit_no``, with ties broken by position. A document's edits are collected
    into a single row, so apply a history that is far longer than the text in several ranges of ``edit_no``.
    """
    sorted_edits = F.sort_array(
        F.collect_set(F.struct("edit_no", "start", "end", "replacement"))
    )
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.transform(sorted_edits, lambda edit: edit.dropFields("edit_no"))
    )
    return lookup(trees, edits_by_doc.toDF("doc_id", "edits"), ["doc_id"])


def apply_edits(
    trees: DataFrame, edits: Column | str = "edits", rank_file: str | None = None
) -> DataFrame:
    """Apply each row's array of edits in order, and return the edited texts with their updated trees.

    An edit replaces the character range ``[start, end)`` in the result of the previous edit.
    Positions are clamped to the text. A null ``start`` skips the edit, a null ``end`` or one before ``start``
    inserts, and a null ``replacement`` deletes. ``n_tokens_before`` is the token count before the edits, and
    ``n_chars_encoded`` counts the re-encoded characters. ``rank_file`` must be the one used to build the trees.
    """
    vocabulary_broadcast = broadcast_vocabulary(trees.sparkSession, rank_file)

    def edit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_blocks(batches, block_bytes=4 * ENCODING_BLOCK_BYTES):
            sums = (_as_lists(batch[name]) for name in ("char_sums", "token_sums"))
            documents = list(map(_Document, batch["text"].to_pylist(), *sums))
            _apply_edits_batched(
                documents, batch["edits"].to_pylist(), vocabulary_broadcast.value
            )
            columns = [
                batch["doc_id"],
                pa.array([document.text for document in documents], pa.string()),
                pa.array(
                    [document.chars for document in documents], pa.list_(pa.int32())
                ),
                pa.array(
                    [document.tokens for document in documents], pa.list_(pa.int32())
                ),
                pa.array([document.tokens[1] for document in documents]),
                pa.array([document.chars_encoded for document in documents]),
                batch["n_tokens"],
            ]
            yield pa.record_batch(columns, [*_TREE_COLUMNS, "n_tokens_before"])

    valid_edits = F.filter(
        as_column(edits).cast(EDITS_TYPE), lambda edit: edit["start"].isNotNull()
    )
    trees_with_edits = trees.select(
        *_TREE_COLUMNS, F.coalesce(valid_edits, F.array()).alias("edits")
    )
    return map_batches(
        trees_with_edits, edit_partition, f"{_TREE_SCHEMA}, n_tokens_before bigint"
    )


def _build_tree_sums(
    texts: TextBlock, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Build a block's trees bottom-up, and return their character and token sums and per-tree offsets."""
    pieces = pretokenize(texts)
    _, token_bounds = vocabulary.encode(texts, pieces)
    leaf_counts = -(-np.diff(pieces.offsets) // LEAF_PIECES)
    widths = 1 << np.ceil(np.log2(np.maximum(leaf_counts, 1))).astype(np.int64)
    offsets = sizes_to_offsets(2 * widths)
    first_pieces = np.repeat(
        pieces.offsets[:-1], leaf_counts
    ) + LEAF_PIECES * concat_ranges(0, leaf_counts)
    leaf_bounds = np.append(first_pieces, pieces.offsets[-1])
    sums = np.zeros((2, offsets[-1]), np.int32)
    sums[:, concat_ranges(offsets[:-1] + widths, leaf_counts)] = np.diff(
        [pieces.char_bounds[leaf_bounds], token_bounds[leaf_bounds]]
    )
    while (widths := widths // 2).any():
        bases = np.repeat(offsets[:-1], widths)
        nodes = concat_ranges(widths, widths)
        sums[:, bases + nodes] = (
            sums[:, bases + 2 * nodes] + sums[:, bases + 2 * nodes + 1]
        )
    return sums, offsets


def _as_lists(column: pa.ListArray) -> list[list[int]]:
    values, offsets = from_list_array(column)
    return [values[start:end].tolist() for start, end in pairwise(offsets.tolist())]


def _apply_edits_batched(
    documents: list[_Document], edits: list[list[dict]], vocabulary: Vocabulary
) -> None:
    """Apply one edit per document at each step, encoding that step's edited regions in a single batch."""
    active = list(zip(documents, edits))
    for step in count():
        active = [
            (document, doc_edits)
            for document, doc_edits in active
            if step < len(doc_edits)
        ]
        if not active:
            return
        regions = [document.splice(**doc_edits[step]) for document, doc_edits in active]
        texts = TextBlock.of([region.text for region in regions])
        pieces = pretokenize(texts)
        token_bounds = vocabulary.encode(texts, pieces)[1].tolist()
        region_starts = pieces.offsets[:-1]
        region_ends = np.searchsorted(
            pieces.char_bounds,
            pieces.char_bounds[region_starts] + [region.size for region in regions],
        )
        char_bounds = pieces.char_bounds.tolist()
        for (document, _), region, first, last in zip(
            active, regions, region_starts.tolist(), region_ends.tolist()
        ):
            document.refill(
                region.leaves,
                char_bounds[first : last + 1],
                token_bounds[first : last + 1],
            )


@dataclass(frozen=True)
class _EditRegion:
    """The edited text of a leaf range: ``size`` characters, followed by lookahead context for the last pre-token."""

    leaves: range
    text: str
    size: int


@dataclass
class _Document:
    text: str
    chars: list[int]
    tokens: list[int]
    chars_encoded: int = 0

    def splice(
        self, start: int, end: int | None, replacement: str | None
    ) -> _EditRegion:
        """Apply an edit and return the region to re-encode, padded so its ends remain pre-token boundaries."""
        size = len(self.text)
        start = min(max(start, 0), size)
        end = min(max(end or 0, start), size)
        first_leaf, begin = self._leaf_at(max(start - CONTEXT_CHARS, 0))
        last_leaf, last_begin = self._leaf_at(
            max(min(end + CONTEXT_CHARS, size - 1), 0)
        )
        self.text = self.text[:start] + (replacement or "") + self.text[end:]
        stop = last_begin + self.chars[last_leaf] + len(self.text) - size
        region = _EditRegion(
            range(first_leaf, last_leaf + 1),
            self.text[begin : stop + CONTEXT_CHARS],
            stop - begin,
        )
        self.chars_encoded += len(region.text)
        return region

    def refill(
        self, leaves: range, char_bounds: list[int], token_bounds: list[int]
    ) -> None:
        """Distribute a region's new pre-tokens evenly across its leaves, splitting leaves that would overflow."""
        num_pieces = len(char_bounds) - 1
        num_leaves = (
            len(leaves)
            if num_pieces <= 4 * LEAF_PIECES * len(leaves)
            else num_pieces // LEAF_PIECES
        )
        leaf_bounds = [num_pieces * i // num_leaves for i in range(num_leaves + 1)]
        for sums, bounds in ((self.chars, char_bounds), (self.tokens, token_bounds)):
            first = leaves.start
            last = leaves.stop - 1
            width = len(sums) // 2
            sums[first : last + 1] = [
                bounds[end] - bounds[start] for start, end in pairwise(leaf_bounds)
            ]
            if num_leaves != len(leaves):
                leaf_sums = sums[width:]
                first = 1 << (len(leaf_sums) - 1).bit_length()
                last = 2 * first - 1
                sums[:] = [0] * first + leaf_sums + [0] * (first - len(leaf_sums))
            while first > 1:
                first, last = first // 2, last // 2
                for node in range(first, last + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position``, and that leaf's start offset."""
        node, begin, char_sums = 1, 0, self.chars
        while 2 * node < len(char_sums):
            node *= 2
            if position >= begin + char_sums[node]:
                begin += char_sums[node]
                node += 1
        return node, begin
