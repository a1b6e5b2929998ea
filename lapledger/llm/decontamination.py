"""Detect benchmark contamination using sliding-window SimHash and multi-index Hamming search.

Items are bucketed into size classes 20% apart, and every window of the class's size is fingerprinted for each item.
Every document window is also fingerprinted at each size in use; prefix sums make the cost independent of window
size. Fingerprints within the search radius nearly match in at least one of four blocks (Norouzi et al., "Fast Search
in Hamming Space with Multi-Index Hashing", 2012), so table lookups find them all. Each candidate aligns the whole
item with the document and is verified by the exact weighted similarity of their shingles.

An edit can move a fingerprint outside any practical radius, and a short document may have no window of the class's
size. A second pass therefore computes an upper bound on each window's similarity from the shingles it shares with an
item, and verifies those that could beat the current best match. The results equal those of a brute-force comparison.

The corpus is scanned once without a shuffle. The benchmark is split into size-bounded partitions. A single partition
is broadcast; multiple partitions are written to the shared directory, and each task reads them one at a time.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import sizes_to_offsets, concat_ranges
from lapledger.llm.blocks import TextBlock, iter_text_blocks
from lapledger.llm.corpus import select_id_and_text, map_batches
from lapledger.llm.shingle_index import ShingleIndex
from lapledger.llm.words import Words, tokenize_alphanumeric
from lapledger.runtime import new_shared_path, hash_repartition
from lapledger.sources.filesystem import qualify_path
from lapledger.sources.plain_files import resolve_arrow_filesystem

_FINGERPRINT_BLOCKS = 4
_BLOCK_VALUES = 1 << 16
# SimHash uses a one-byte counter per bit, which caps the window size. Longer items are found through their sub-windows.
_MAX_WINDOW_WORDS = 255
_SLICE_WORDS = 1 << 15
# Approximate corpus bytes a task buffers per pass over the benchmark, to amortize the cost of indexing each partition.
_BUFFER_BYTES = 1 << 23
_MATCH_COLUMNS = {
    "item_id": pa.int64(),
    "first_word": pa.int64(),
    "similarity": pa.float64(),
}


@dataclass(frozen=True)
class MatchSettings:
    """Match criteria and search parameters. With ``size_step=1``, each item's window size equals its length.

    ``radius`` and ``size_step`` only tune the fingerprint search; they do not affect the matches or their similarity.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    min_line_words: int = 13
    radius: int = 7
    size_step: float = 1.2
    part_bytes: int = 1 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``first_word`` and ``similarity`` for each input row and item it contains.

    Case, punctuation and whitespace are ignored. Similarity is the weighted Jaccard index between the shingles of
    the item and of its best-matching window, which starts at the zero-based word offset ``first_word``. Each shingle
    occurrence is weighted by its byte length, so runs of short stop words contribute little. A line of at least
    ``min_line_words`` words can also match on behalf of its item, since questions are often quoted on their own.
    A window has the same length as the item or line, truncated at the document boundaries.

    Null and empty texts never match. Neither do items shorter than one shingle, which could occur by chance.
    Duplicate benchmark rows count once; null and duplicate IDs pass through.
    """
    return _scan_documents(
        select_id_and_text(docs_df), _distribute_benchmark(benchmark_df, settings)
    )


def _distribute_benchmark(
    benchmark_df: DataFrame, settings: MatchSettings
) -> Callable[[], Iterable[_BenchmarkPartition]]:
    """Broadcast or write out the benchmark, and return a function that tasks call to iterate over its partitions."""
    spark = benchmark_df.sparkSession
    items_df = (
        benchmark_df.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
        .filter("text != ''")
        .distinct()
    )
    num_partitions = _choose_partition_count(items_df, settings.part_bytes)
    if num_partitions == 1:
        broadcast_partition = spark.sparkContext.broadcast(
            _BenchmarkPartition(items_df.toArrow(), settings)
        )
        return lambda: [broadcast_partition.value]
    path = new_shared_path(spark, "benchmark-parts")
    hash_repartition(
        items_df.withColumn("part", _partition_id(num_partitions)), "part"
    ).write.partitionBy("part").parquet(path)
    return partial(_read_benchmark_partitions, qualify_path(spark, path), settings)


def _partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))


def _choose_partition_count(items_df: DataFrame, target_bytes: int) -> int:
    """Choose a partition count such that each partition, excluding its longest item, fits in ``target_bytes``."""
    item_bytes = F.octet_length("text")
    num_partitions = 1
    while True:
        sizes_df = items_df.groupBy(_partition_id(num_partitions)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        largest_bytes = sizes_df.agg(F.max("size")).first()[0] or 0
        if largest_bytes <= target_bytes:
            return num_partitions
        num_partitions = math.ceil(1.1 * num_partitions * largest_bytes / target_bytes)


def _read_benchmark_partitions(
    location: tuple[str, str, str], settings: MatchSettings
) -> Iterator[_BenchmarkPartition]:
    filesystem, root = resolve_arrow_filesystem(*location)
    for entry in filesystem.get_file_info(fs.FileSelector(root)):
        if entry.base_name.startswith("part="):
            items = pq.read_table(
                entry.path, filesystem=filesystem, partitioning=None, use_threads=False
            )
            yield _BenchmarkPartition(items, settings)


def _scan_documents(
    docs_df: DataFrame, load_partitions: Callable[[], Iterable[_BenchmarkPartition]]
) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in _buffer_word_blocks(batches):
            for partition in load_partitions():
                for doc_ids, words in blocks:
                    if matches := partition.matches(words):
                        doc_indices, *columns = zip(*matches)
                        columns = map(pa.array, columns, _MATCH_COLUMNS.values())
                        yield pa.record_batch(
                            [doc_ids.take(list(doc_indices)), *columns],
                            ["doc_id", *_MATCH_COLUMNS],
                        )

    return map_batches(
        docs_df,
        scan_batches,
        "doc_id bigint, item_id bigint, first_word bigint, similarity double",
    )


def _buffer_word_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[pa.Array, Words]]]:
    """Yield lists of ``(doc_ids, words)`` blocks, each list covering about ``_BUFFER_BYTES`` of input."""
    blocks, buffered_bytes = [], 0
    for batch, texts in iter_text_blocks(batches):
        blocks.append((batch["doc_id"], tokenize_alphanumeric(texts)))
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield blocks
            blocks, buffered_bytes = [], 0
    if blocks:
        yield blocks


class WindowFingerprints:
    """Sliding-window SimHash over word hashes. Each fingerprint bit is the majority vote across the window."""

    def __init__(self, hashes: np.ndarray) -> None:
        # Pack eight one-byte counters per integer. Their carries cancel when two prefix sums are subtracted.
        votes = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .view(np.uint64)
            .reshape(-1, 8)
        )
        self._sums = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(votes, axis=0, out=self._sums[1:])

    def of_size(self, window_size: int) -> np.ndarray:
        """Return the fingerprints of all windows of ``window_size`` words, indexed by start offset."""
        votes = (self._sums[window_size:] - self._sums[:-window_size]).view(np.uint8)
        return np.packbits(votes > window_size // 2, bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hash tables for finding all fingerprints within Hamming distance ``radius`` of a query.

    By the pigeonhole principle, some block of every match differs by at most ``radius // _FINGERPRINT_BLOCKS`` bits.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= radius // _FINGERPRINT_BLOCKS
        )
        self._tables = []
        for block in self._blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(keys) // len(flip_masks)
            self._tables.append(
                (
                    bucket_sizes > 0,
                    sizes_to_offsets(bucket_sizes).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield ``(distance, query_idx, entry_idx)`` for every pair within the radius, possibly with duplicates."""
        for block, (is_occupied, offsets, entries) in zip(
            self._blocks(queries), self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block, mode="wrap"))
            keys = block[hits]
            bucket_sizes = offsets[keys + 1] - offsets[keys]
            query_indices = np.repeat(hits, bucket_sizes)
            entry_indices = entries[concat_ranges(offsets[keys], bucket_sizes)]
            distances = np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[entry_indices]
            )
            in_radius = np.flatnonzero(distances <= self._radius)
            yield from zip(
                distances[in_radius].tolist(),
                query_indices[in_radius].tolist(),
                entry_indices[in_radius].tolist(),
            )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.uint16)
            .reshape(-1, _FINGERPRINT_BLOCKS)
            .T.astype(np.intp, order="C")
        )


class _BenchmarkPartition:
    """A benchmark partition stored as *passages* (items and their long lines), indexed lazily on the workers."""

    def __init__(self, items: pa.Table, settings: MatchSettings) -> None:
        self._ids = items["item_id"].to_pylist()
        texts = items["text"].combine_chunks()
        lines = pc.split_pattern(texts, "\n")
        item_indices = lines.value_parent_indices().to_numpy()
        is_long = (
            np.diff(tokenize_alphanumeric(TextBlock.of(lines.flatten())).offsets)
            >= settings.min_line_words
        )
        is_passage = is_long & (lines.value_lengths().to_numpy()[item_indices] > 1)
        self._items = [*range(len(texts)), *item_indices[is_passage].tolist()]
        self._words = tokenize_alphanumeric(
            TextBlock.of(pa.concat_arrays([texts, lines.flatten().filter(is_passage)]))
        )
        self._bounds = self._words.offsets.tolist()
        self._settings = settings

    def matches(self, words: Words) -> list[tuple[int, int | None, int, float]]:
        """Return ``(doc_idx, item_id, first_word, similarity)`` for the best match of each document-item pair."""
        best_matches: dict[tuple[int, int], tuple[float, int]] = {}
        doc_offsets = words.offsets.tolist()
        simhash_candidates = (
            (1.0, *alignment) for alignment in self._alignments(words)
        )
        for upper_bound, doc_idx, passage_idx, offset in chain(
            simhash_candidates, self._shingle_index.search(words)
        ):
            item_idx = self._items[passage_idx]
            best_similarity = best_matches.get((doc_idx, item_idx), (0.0, 0))[0]
            passage_start, passage_end = self._bounds[passage_idx : passage_idx + 2]
            start, end = max(offset, doc_offsets[doc_idx]), min(
                offset + passage_end - passage_start, doc_offsets[doc_idx + 1]
            )
            if best_similarity < upper_bound and self._shares_a_shingle(
                words.hashes[start:end]
            ):
                passage_words = self._words.spelled(passage_start, passage_end)
                similarity = weighted_jaccard(
                    passage_words,
                    words.spelled(start, end),
                    self._settings.shingle_words,
                )
                if (
                    similarity >= self._settings.threshold
                    and similarity > best_similarity
                ):
                    best_matches[doc_idx, item_idx] = (
                        similarity,
                        start - doc_offsets[doc_idx],
                    )
        return [
            (doc_idx, self._ids[item_idx], start, similarity)
            for (doc_idx, item_idx), (similarity, start) in best_matches.items()
        ]

    def _shares_a_shingle(self, window: np.ndarray) -> bool:
        """Check for a shingle shared with this partition, which cheaply rejects most SimHash false positives."""
        return not self._known_shingles.isdisjoint(
            map(hash, _shingles(window.tolist(), self._settings.shingle_words))
        )

    @cached_property
    def _known_shingles(self) -> set[int]:
        return set(
            map(
                hash,
                _shingles(self._words.hashes.tolist(), self._settings.shingle_words),
            )
        )

    @cached_property
    def _shingle_index(self) -> ShingleIndex:
        return ShingleIndex(
            self._words, self._settings.shingle_words, self._settings.threshold
        )

    def _alignments(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield the document index, passage index and aligned start offset of each SimHash candidate.

        Candidates are ordered by ascending Hamming distance within each slice of ``words``.
        """
        doc_offsets = words.offsets.tolist()
        for start in range(0, len(words.hashes), _SLICE_WORDS):
            fingerprints = WindowFingerprints(
                words.hashes[start : start + _SLICE_WORDS + _MAX_WINDOW_WORDS]
            )
            hits = []
            for (
                window_size,
                index,
                passage_indices,
                window_offsets,
            ) in self._size_classes:
                for distance, query_idx, entry_idx in index.search(
                    fingerprints.of_size(window_size)[:_SLICE_WORDS]
                ):
                    doc_idx = bisect_right(doc_offsets, start + query_idx) - 1
                    if start + query_idx + window_size <= doc_offsets[doc_idx + 1]:
                        hits.append(
                            (
                                distance,
                                (
                                    doc_idx,
                                    passage_indices[entry_idx],
                                    start + query_idx - window_offsets[entry_idx],
                                ),
                            )
                        )
            yield from dict.fromkeys(alignment for _, alignment in sorted(hits))

    @cached_property
    def _size_classes(self) -> list[tuple[int, HammingIndex, list[int], list[int]]]:
        """Build ``(window_size, index, passage_indices, window_offsets)`` for each window size in use."""
        window_sizes = [self._settings.shingle_words]
        while (
            size := max(
                window_sizes[-1] + 1, int(window_sizes[-1] * self._settings.size_step)
            )
        ) <= _MAX_WINDOW_WORDS:
            window_sizes.append(size)
        lengths = np.diff(self._words.offsets)
        starts = self._words.offsets[:-1]
        class_indices = np.searchsorted(window_sizes, lengths, "right") - 1
        fingerprints = WindowFingerprints(self._words.hashes)
        size_classes = []
        for class_idx, size in enumerate(window_sizes):
            if len(members := np.flatnonzero(class_indices == class_idx)):
                window_counts = lengths[members] - size + 1
                passage_indices = np.repeat(members, window_counts)
                window_offsets = concat_ranges(0, window_counts)
                index = HammingIndex(
                    fingerprints.of_size(size)[
                        starts[passage_indices] + window_offsets
                    ],
                    self._settings.radius,
                )
                size_classes.append(
                    (size, index, passage_indices.tolist(), window_offsets.tolist())
                )
        return size_classes


def weighted_jaccard(left: list[bytes], right: list[bytes], shingle_size: int) -> float:
    """Compute the weighted Jaccard index between the shingles of two word sequences."""
    left_counts, right_counts = (
        Counter(map(b" ".join, _shingles(words, shingle_size)))
        for words in (left, right)
    )
    shared_weight, total_weight = (
        sum(map(len, counts.elements()))
        for counts in (left_counts & right_counts, left_counts | right_counts)
    )
    return shared_weight / total_weight if total_weight else 0.0


def _shingles(words: list, shingle_size: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(shingle_size)))
