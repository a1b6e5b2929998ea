"""Byte-level BPE encoding and decoding with a rank file, without special tokens.

Both are row-wise transformations with no shuffle. Each text block is pre-tokenized into pieces by
:mod:`.pretokens`. Each distinct piece is looked up in a bounded cache, and BPE merges run only on cache misses.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from lapledger.llm.arrays import (
    from_list_array,
    sizes_to_offsets,
    concat_ranges,
    iter_row_slices,
    to_binary_array,
    to_list_array,
)
from lapledger.llm.blocks import TextBlock, iter_text_blocks
from lapledger.llm.corpus import select_id_and_text, map_batches
from lapledger.llm.pretokens import Pretokens, pretokenize

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Use large blocks to amortize the fixed per-block cost of the cache lookup.
ENCODING_BLOCK_BYTES = 2 << 20

_MAX_RANK_FILE_BYTES = 32 << 20
_CACHED_PIECES = 100_000
_SHORT_PIECE_BYTES = 48
_BLOCK_TOKENS = 1 << 18
_NO_RANK = np.iinfo(np.int32).max


def encode_texts(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id``, ``token_ids`` and ``token_ends``.

    ``token_ends`` holds each token's end byte offset in the UTF-8 text, so any token span can be mapped back to its
    text or decoded independently. Null or empty text produces no tokens; null and duplicate ids pass through.
    ``rank_file`` defaults to the multilingual rank file in the ``TOKENIZER_DIR`` directory.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, rank_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_blocks(batches, block_bytes=ENCODING_BLOCK_BYTES):
            pieces = pretokenize(texts)
            ids, piece_offsets = vocab_broadcast.value.encode(texts, pieces)
            offsets = piece_offsets[pieces.offsets]
            ends = np.cumsum(vocab_broadcast.value.token_sizes[ids]) - np.repeat(
                texts.offsets[:-1], np.diff(offsets)
            )
            columns = [
                rows["doc_id"],
                to_list_array(ids, offsets),
                to_list_array(ends.astype(np.int32), offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "token_ids", "token_ends"])

    return map_batches(
        select_id_and_text(docs),
        encode_batches,
        "doc_id bigint, token_ids array<int>, token_ends array<int>",
    )


def decode_tokens(encoded_df: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode each row of ``encoded_df``, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes.

    The result is binary because a token sequence may end inside a multi-byte character. Null ``token_ids`` decode
    to empty bytes; a list containing a null or an out-of-vocabulary id decodes to null.
    """
    vocab_broadcast = broadcast_vocabulary(encoded_df.sparkSession, rank_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
            for start, end in iter_row_slices(sizes_to_offsets(sizes), _BLOCK_TOKENS):
                rows = batch.slice(start, end - start)
                yield rows.append_column(
                    "decoded", vocab_broadcast.value.decode(rows["token_ids"])
                )

    tokens_df = encoded_df.select(
        encoded_df["doc_id"].cast("long"), encoded_df["token_ids"].cast("array<int>")
    )
    return map_batches(
        tokens_df, decode_batches, "doc_id bigint, token_ids array<int>, decoded binary"
    )


def broadcast_vocabulary(
    spark: SparkSession, rank_file: str | None = None
) -> Broadcast[Vocabulary]:
    """Validate the rank file's size and broadcast its vocabulary to the executors."""
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    if path.stat().st_size > _MAX_RANK_FILE_BYTES:
        raise ValueError(
            f"{path} is too large for a rank file: over {_MAX_RANK_FILE_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(_parse_ranks(path.read_bytes()))


@lru_cache(maxsize=1)
def _parse_ranks(content: bytes) -> Vocabulary:
    lines = (line.split() for line in content.splitlines() if line.strip())
    return Vocabulary({base64.b64decode(token): int(rank) for token, rank in lines})


class Vocabulary:
    """BPE vocabulary. A token's rank is both its id and its merge priority: the lowest-ranked pair merges first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = dict(ranks)
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = [
            token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)
        ]
        self.token_sizes = np.array(list(map(len, tokens)))
        self._is_token = np.isin(np.arange(len(tokens)), list(token_by_rank))
        self._token_starts = sizes_to_offsets(self.token_sizes)
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (np.iinfo(np.int64).max, _NO_RANK)]
        ).T.copy()
        self._byte_pair_ranks = self._rank_of(
            self._byte_ids[:, None], self._byte_ids[None, :]
        )
        # A piece that is already a token skips merging, so vocabulary tokens are never evicted from the cache.
        self._cached_pieces = pa.array(list(ranks), pa.binary())
        self._cached_ids = to_list_array(
            np.array(list(ranks.values()), np.int32), np.arange(len(ranks) + 1)
        )

    def encode(
        self, texts: TextBlock, pieces: Pretokens
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode all pieces and return the flattened token ids with per-piece offsets."""
        cache_size = len(self._cached_pieces)
        # Dictionary codes are assigned in order of first appearance, so codes >= ``cache_size`` are cache misses.
        dict_array = pa.concat_arrays(
            [self._cached_pieces, to_binary_array(texts.data, pieces.byte_bounds)]
        ).dictionary_encode()
        codes = dict_array.indices.to_numpy()[cache_size:]
        ids = pa.concat_arrays(
            [self._cached_ids, self._merge(dict_array.dictionary[cache_size:])]
        )

        counts = np.bincount(codes, minlength=len(ids))[len(self._ranks) :]
        counts[
            np.diff(TextBlock.of(dict_array.dictionary).offsets)[len(self._ranks) :]
            > _SHORT_PIECE_BYTES
        ] = -1
        most_frequent = np.argsort(-counts, kind="stable")[
            : min(_CACHED_PIECES, np.count_nonzero(counts >= 0))
        ]
        keep_indices = np.concatenate(
            [np.arange(len(self._ranks)), len(self._ranks) + most_frequent]
        )
        self._cached_pieces, self._cached_ids = dict_array.dictionary.take(
            keep_indices
        ), ids.take(keep_indices)
        return from_list_array(ids.take(codes))

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains an invalid id."""
        ids, offsets = from_list_array(token_ids)
        in_range = (ids >= 0) & (ids < len(self._is_token))
        ids = np.where(in_range, ids, 0).astype(np.int64)
        invalid_counts = np.diff(
            sizes_to_offsets(~(in_range & self._is_token[ids]))[offsets]
        )
        sizes = self.token_sizes[ids]
        decoded = to_binary_array(
            self._token_bytes[concat_ranges(self._token_starts[ids], sizes)],
            sizes_to_offsets(sizes)[offsets],
        )
        return decoded.take(pa.array(np.arange(len(decoded)), mask=invalid_counts > 0))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self._pairs, keys)
        return np.where(
            self._pairs[indices] == keys, self._pair_ranks[indices], _NO_RANK
        )

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        is_long = np.diff(TextBlock.of(pieces).offsets) > _SHORT_PIECE_BYTES
        short_ids = self._merge_short(TextBlock.of(pieces.filter(~is_long)))
        long_ids = pa.array(
            map(self._merge_long, pieces.filter(is_long).to_pylist()), short_ids.type
        )
        return pa.concat_arrays([short_ids, long_ids]).take(
            np.argsort(np.argsort(is_long, kind="stable"), kind="stable")
        )

    def _merge_short(self, pieces: TextBlock) -> pa.ListArray:
        """Apply vectorized BPE to short pieces, merging each piece's leftmost lowest-ranked pair per iteration."""
        offsets = pieces.offsets
        ids = self._byte_ids[pieces.data]
        ranks = self._byte_pair_ranks[pieces.data, np.roll(pieces.data, -1)]
        while True:
            ranks[offsets[1:] - 1] = _NO_RANK
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 != _NO_RANK
            if not can_merge.any():
                return to_list_array(ids.astype(np.int32), offsets)
            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_indices] = ranks[merge_indices]
            keep_indices = np.delete(np.arange(len(ids)), merge_indices + 1)
            ids = ids[keep_indices]
            ranks = ranks[keep_indices]
            offsets = offsets - sizes_to_offsets(can_merge)
            merge_indices -= np.arange(len(merge_indices))
            stale_indices = np.concatenate([merge_indices - 1, merge_indices])
            ranks[stale_indices] = self._rank_of(
                ids[stale_indices], ids.take(stale_indices + 1, mode="wrap")
            )

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply BPE to a single piece in O(n log n) time using a min-heap of candidate pairs."""
        size, get_rank = len(piece), self._ranks.get
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(piece[pos : pos + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = token_ends[start]
            if not middle or token_ends[middle] != end:
                continue
            token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
            for left, right in ((prev_starts[start], end), (start, token_ends[end])):
                if (
                    left >= 0
                    and right <= size
                    and (rank := get_rank(piece[left:right])) is not None
                ):
                    heapq.heappush(heap, (rank, left, right))
        return [
            get_rank(piece[pos:end]) for pos, end in enumerate(token_ends[:size]) if end
        ]
