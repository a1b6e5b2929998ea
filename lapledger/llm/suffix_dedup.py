"""Exact substring deduplication using a distributed, LCP-aware (longest common prefix) merge sort of suffixes.

1. **Sample.** Each window of ``min_bytes`` selects a content-defined anchor (a minimizer), so identical windows
   select the same one. Only suffixes that start at an anchor are sorted, about one in eighty. Each is truncated
   at the end of its last window and carries its *left context* back to the start of its first window.
2. **Prune.** A suffix whose short prefix is unique in the corpus has no duplicate window. These are detected by
   prefix hash, as in Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
3. **Sort runs.** Each task sorts its remaining suffixes and shuffles them to buckets as front-coded runs. Identical
   neighbours are confirmed duplicates, so only one copy is shuffled. Hot suffixes, whose prefix is too frequent for
   one bucket, are first deduplicated across tasks, then split into individual windows and repartitioned.
4. **Merge.** A loser tree merges each bucket's runs into its part of the suffix array and LCP array. A window is a
   duplicate if another suffix matches enough bytes on both sides of the anchor.

Hashes are used only for pruning and partitioning; removal is always based on exact byte comparison.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.llm.arrays import (
    GOLDEN_RATIO_64,
    from_list_array,
    hash_slices,
    mix64,
    sliding_uint64,
    sizes_to_offsets,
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
    join_doc_results,
)
from lapledger.llm.suffix_merge import SortedRun, front_code, merge_runs
from lapledger.operators.joins import lookup
from lapledger.runtime import get_shuffle_partitions, hash_repartition

# An offset within a slice is packed into a 32-bit integer together with a 16-bit hash.
_SLICE_BYTES = 1 << 16
_RUN_SUFFIXES = 150_000
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, starts array<bigint>, ends array<bigint>, kept binary"
_SPAN_SCHEMA = "doc_id bigint, spans array<bigint>"
# ``packed`` holds a run's tails followed by its left contexts, compressed together; ``sizes`` holds their lengths.
_RUN_SCHEMA = """
    bucket bigint, packed binary, sizes array<int>, shared array<int>, doc_ids array<bigint>, anchors array<bigint>,
    settled array<bigint>"""
_RUN_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "packed": pa.binary()}
    | dict.fromkeys(("sizes", "shared"), pa.list_(pa.int32()))
    | dict.fromkeys(("doc_ids", "anchors", "settled"), pa.list_(pa.int64()))
)

# (bytes starting at the anchor, reversed left context, document id, anchor offset within the document)
_Suffix = tuple[bytes, bytes, int, int]
_Span = tuple[int, int, int]


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 50_000
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones, and matches never cross document boundaries. Returns
    one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal removed spans as ``starts`` and ``ends``, and
    the remaining UTF-8 bytes as ``kept``, which is binary because a span may end inside a multi-byte character.

    Null texts are treated as empty. Rows with a null id are excluded from matching and left intact. Rows with
    duplicate ids count as separate occurrences, and spans found in any of them are removed from all of them.
    ``bucket_suffixes`` is the target number of suffixes per merge bucket and does not affect the result.
    """
    if not 1 <= min_bytes <= _SLICE_BYTES // 4:
        raise ValueError(f"min_bytes must be between 1 and {_SLICE_BYTES // 4}")
    docs = select_id_and_text(docs)
    spans = _find_repeated_spans(
        docs.filter("doc_id IS NOT NULL"), min_bytes, bucket_suffixes
    )
    docs_with_spans = join_doc_results(docs, stored(spans, "repeated-spans"))
    return map_batches(docs_with_spans, _remove_spans, _RESULT_SCHEMA)


def _find_repeated_spans(
    docs: DataFrame, min_bytes: int, bucket_suffixes: int
) -> DataFrame:
    """Return the duplicate ``spans`` of each document that has any, packed as ``start << 32 | end``."""
    prefixes = map_batches(
        docs,
        partial(_count_prefixes, min_bytes),
        "doc_id bigint, prefix bigint, times bigint",
    )
    prefixes = stored(prefixes, "suffix-prefixes")
    repeated = stored(
        prefixes.groupBy("prefix")
        .agg(F.sum("times").alias("total"))
        .filter("total > 1"),
        "suffix-totals",
    )
    candidates = lookup(
        prefilter_by_keys(prefixes, repeated, "prefix"), repeated, ["prefix"], "inner"
    ).groupBy("doc_id")
    is_hot = F.col("total") > bucket_suffixes // 4
    hot_prefix = F.when(is_hot, F.col("prefix"))
    candidates = candidates.agg(
        F.collect_set("prefix").alias("prefixes"),
        F.collect_set(hot_prefix).alias("hot"),
    )
    candidates = stored(candidates, "suffix-picks")

    num_suffixes, has_hot = repeated.agg(F.sum("total"), F.bool_or(is_hot)).first()
    buckets = max(
        get_shuffle_partitions(docs.sparkSession),
        (num_suffixes or 0) // bucket_suffixes,
    )
    candidate_docs = lookup(
        prefilter_by_keys(docs, candidates), candidates, ["doc_id"], "inner"
    )
    runs = map_batches(
        candidate_docs, partial(_build_sorted_runs, min_bytes, buckets), _RUN_SCHEMA
    )
    for _ in range(2 if has_hot else 1):
        runs = map_batches(
            _shuffle_by_bucket(runs),
            partial(_merge_or_split_buckets, min_bytes, buckets),
            _RUN_SCHEMA,
        )
    return map_batches(
        _shuffle_by_bucket(runs),
        partial(_group_spans_by_document, min_bytes),
        _SPAN_SCHEMA,
    )


def _shuffle_by_bucket(runs: DataFrame) -> DataFrame:
    return hash_repartition(runs, "bucket").sortWithinPartitions("bucket")


def _prefix_bytes(min_bytes: int) -> int:
    """Return the prefix length: the minimum number of bytes from a window's anchor to its end."""
    return max(1, min(48, min_bytes // 4))


def _sample_anchors(
    texts: TextBlock, min_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per slice, the row index, start, anchor, end and prefix hash of each run of windows sharing an anchor."""
    prefix_len = _prefix_bytes(min_bytes)
    num_candidates = min_bytes - prefix_len + 1
    stride = _SLICE_BYTES - min_bytes
    text_bounds = np.sort(
        np.concatenate([texts.offsets, texts.offsets - min_bytes + 1])
    )
    for slice_start in range(0, len(texts.data) - min_bytes + 1, stride):
        data = texts.data[slice_start : slice_start + stride + min_bytes - 1]
        ngrams = sliding_uint64(data)[: len(data) - prefix_len + 1] << np.uint64(
            8 * max(8 - prefix_len, 0)
        )
        minimizers = (ngrams * GOLDEN_RATIO_64 >> np.uint64(48)).astype(
            np.uint32
        ) << 16 | np.arange(len(ngrams), dtype=np.uint32)
        covered = 1
        while step := min(covered, num_candidates - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        local_bounds = (
            text_bounds[
                slice(
                    *np.searchsorted(
                        text_bounds, [slice_start, slice_start + len(minimizers)]
                    )
                )
            ]
            - slice_start
        )
        run_bounds = np.union1d(run_offsets(minimizers), local_bounds)
        row_indices = (
            np.searchsorted(texts.offsets, slice_start + run_bounds[:-1], "right") - 1
        )
        in_bounds = (
            slice_start + run_bounds[:-1] + min_bytes <= texts.offsets[row_indices + 1]
        )
        starts = run_bounds[:-1][in_bounds]
        ends = run_bounds[1:][in_bounds] + min_bytes - 1
        anchors = (minimizers[starts] & 0xFFFF).astype(np.int64)
        hashes = hash_slices(data, anchors, np.full(len(anchors), prefix_len)).view(
            np.int64
        )
        yield row_indices[
            in_bounds
        ], slice_start + starts, slice_start + anchors, slice_start + ends, hashes


def _count_prefixes(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_blocks(batches):
        doc_ids, samples = rows["doc_id"].to_numpy(), _sample_anchors(texts, min_bytes)
        tables = [
            pa.table({"doc_id": doc_ids[row_indices], "prefix": hashes})
            for row_indices, *_, hashes in samples
        ]
        if tables:
            counts = (
                pa.concat_tables(tables)
                .group_by(["doc_id", "prefix"], False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns({"count_all": "times"}).to_batches()


def _build_sorted_runs(
    min_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    regular: list[_Suffix] = []
    hot: list[_Suffix] = []
    for rows, texts in iter_text_blocks(batches):
        raw, doc_ids = texts.data.tobytes(), rows["doc_id"].to_numpy()
        repeated_prefixes, hot_prefixes = (
            set(from_list_array(rows[name])[0].tolist()) for name in ("prefixes", "hot")
        )
        for row_indices, *anchor_columns in _sample_anchors(texts, min_bytes):
            columns = (
                column.tolist()
                for column in (
                    doc_ids[row_indices],
                    texts.offsets[row_indices],
                    *anchor_columns,
                )
            )
            for doc_id, doc_start, start, anchor, end, prefix in zip(*columns):
                if prefix in repeated_prefixes:
                    suffix = (
                        raw[anchor:end],
                        raw[start:anchor][::-1],
                        doc_id,
                        anchor - doc_start,
                    )
                    (hot if prefix in hot_prefixes else regular).append(suffix)
            if len(regular) + len(hot) >= _RUN_SUFFIXES:
                yield from _partition_suffixes(regular, hot, min_bytes, buckets)
                regular, hot = [], []
    yield from _partition_suffixes(regular, hot, min_bytes, buckets)


def _partition_suffixes(
    regular: list[_Suffix], hot: list[_Suffix], min_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition regular suffixes by prefix, and hot suffixes by full content into negative bucket ids."""
    confirmed_spans: list[_Span] = []
    prefix_len = _prefix_bytes(min_bytes)
    yield _pack_runs(
        _sort_and_deduplicate(regular, confirmed_spans),
        lambda string, _: zlib.crc32(string[:prefix_len]) % buckets,
    )
    yield _pack_runs(
        _sort_and_deduplicate(hot, confirmed_spans),
        lambda string, context: ~(zlib.crc32(string + context) % buckets),
    )
    yield _confirmed_spans_to_batch(np.array(confirmed_spans), buckets)


def _merge_or_split_buckets(
    min_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge regular buckets into spans. Deduplicate hot buckets and repartition their windows by full content."""
    for bucket in iter_sorted_groups(batches, "bucket"):
        if bucket["bucket"][0].as_py() >= 0:
            yield _confirmed_spans_to_batch(
                np.stack(_find_bucket_spans(bucket, min_bytes), axis=1), buckets
            )
            continue
        runs, contexts = _unpack_runs(bucket)
        locations = (
            from_list_array(bucket[name])[0].tolist() for name in ("doc_ids", "anchors")
        )
        confirmed_spans: list[_Span] = []
        hot = _sort_and_deduplicate(
            list(
                zip(
                    chain.from_iterable(map(SortedRun.strings, runs)),
                    contexts,
                    *locations,
                )
            ),
            confirmed_spans,
        )
        chunk_size = max(1, _RUN_SUFFIXES // min_bytes)
        for chunk_start in range(0, len(hot), chunk_size):
            windows = [
                (
                    segment[offset : offset + min_bytes],
                    b"",
                    doc_id,
                    anchor - len(context) + offset,
                )
                for suffix, context, doc_id, anchor in hot[
                    chunk_start : chunk_start + chunk_size
                ]
                for segment in [context[::-1] + suffix]
                for offset in range(len(segment) - min_bytes + 1)
            ]
            yield _pack_runs(
                _sort_and_deduplicate(windows, confirmed_spans),
                lambda string, _: zlib.crc32(string) % buckets,
            )
        yield _confirmed_spans_to_batch(np.array(confirmed_spans), buckets)


def _confirmed_spans_to_batch(spans: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Bucket confirmed duplicate spans by document id, using the run schema so they can be shuffled with the runs."""
    spans = spans.reshape(-1, 3).astype(np.int64)
    bucket_ids = (mix64(spans[:, 0].astype(np.uint64)) % np.uint64(buckets)).astype(
        np.int64
    )
    order = np.argsort(bucket_ids, kind="stable")
    groups = (
        order[start:end] for start, end in pairwise(run_offsets(bucket_ids[order]))
    )
    rows = [
        {"bucket": bucket_ids[group[0]], "settled": spans[group].ravel()}
        for group in groups
    ]
    return pa.RecordBatch.from_pylist(rows, _RUN_ARROW_SCHEMA)


def _sort_and_deduplicate(
    suffixes: list[_Suffix], confirmed_spans: list[_Span]
) -> list[_Suffix]:
    """Return the distinct suffixes in sorted order, appending the spans of duplicates to ``confirmed_spans``."""
    suffixes.sort()
    distinct, spans = suffixes[:1], []
    for pair in pairwise(suffixes):
        if pair[0][:2] == pair[1][:2]:
            spans += [
                (doc_id, anchor - len(context), anchor + len(suffix))
                for suffix, context, doc_id, anchor in pair
            ]
        else:
            distinct.append(pair[1])
    if spans:
        confirmed_spans += zip(
            *(column.tolist() for column in _merge_spans(*np.array(spans).T))
        )
    return distinct


def _pack_runs(
    suffixes: list[_Suffix], partitioner: Callable[[bytes, bytes], int]
) -> pa.RecordBatch:
    by_bucket = defaultdict(list)
    for suffix in suffixes:
        by_bucket[partitioner(*suffix[:2])].append(suffix)
    rows = []
    for bucket, run in by_bucket.items():
        strings, contexts, doc_ids, anchors = zip(*run)
        lcps, tails = front_code(strings)
        parts = [*tails, *contexts]
        packed = pa.compress(b"".join(parts), "zstd", asbytes=True)
        rows.append(
            dict(
                zip(
                    _RUN_ARROW_SCHEMA.names,
                    (bucket, packed, list(map(len, parts)), lcps, doc_ids, anchors),
                )
            )
        )
    return pa.RecordBatch.from_pylist(rows, _RUN_ARROW_SCHEMA)


def _unpack_runs(rows: pa.RecordBatch) -> tuple[list[SortedRun], list[bytes]]:
    """Decompress a batch into its sorted runs and the left contexts of all their suffixes."""
    runs, contexts = [], []
    for packed, sizes, lcps in zip(
        rows["packed"].to_pylist(), rows["sizes"], rows["shared"]
    ):
        bounds = sizes_to_offsets(sizes.values.to_numpy()).tolist()
        data = pa.decompress(packed, bounds[-1], "zstd", asbytes=True)
        parts = [data[start:end] for start, end in pairwise(bounds)]
        runs.append(SortedRun(lcps.values.to_numpy().tolist(), parts[: len(lcps)]))
        contexts += parts[len(lcps) :]
    return runs, contexts


def _group_spans_by_document(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bucket in iter_sorted_groups(batches, "bucket"):
        doc_ids, starts, ends = _find_bucket_spans(bucket, min_bytes)
        offsets = run_offsets(doc_ids)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[offsets[:-1]],
                "spans": to_list_array(starts << 32 | ends, offsets),
            }
        )


def _find_bucket_spans(
    bucket: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find duplicate spans by merging a bucket's runs, and combine them with its already confirmed spans."""
    spans = [from_list_array(bucket["settled"])[0].reshape(-1, 3).T]
    if len(rows := bucket.filter(bucket["shared"].is_valid())):
        runs, contexts = _unpack_runs(rows)
        doc_ids, offsets = from_list_array(rows["doc_ids"])
        run_indices, positions, lcps = np.array(list(merge_runs(runs))).T
        order = offsets[run_indices] + positions
        shortest, longest = _repeated_lead_bounds(
            lcps, [contexts[index] for index in order.tolist()], min_bytes
        )
        anchors = from_list_array(rows["anchors"])[0][order]
        spans.append(
            np.stack(
                [doc_ids[order], anchors - longest, anchors - shortest + min_bytes]
            )[:, longest >= 0]
        )
    return _merge_spans(*np.concatenate(spans, axis=1))


def _repeated_lead_bounds(
    lcps: np.ndarray, contexts: list[bytes], min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max left-context length of each sorted suffix's duplicate windows, or -1 if it has none.

    Two windows with n bytes of left context are equal if and only if they lie in the same interval with
    LCP >= ``min_bytes - n`` in suffix order, and in the same interval with LCP >= n in left-context order.
    """
    context_order = sorted(range(len(contexts)), key=contexts.__getitem__)
    context_lcps = np.array(
        front_code([contexts[index] for index in context_order]).shared
    )
    context_ranks = np.argsort(context_order)
    max_lcps = np.maximum(lcps, np.roll(lcps, -1))
    sizes = np.array(list(map(len, contexts)))
    shortest, longest = np.full((2, len(contexts)), -1)
    for context_len in range(sizes.max() + 1):
        candidates = np.flatnonzero(
            (sizes >= context_len) & (max_lcps >= min_bytes - context_len)
        )
        window_keys = (
            np.cumsum(lcps < min_bytes - context_len)[candidates] << 32
            | np.cumsum(context_lcps < context_len)[context_ranks[candidates]]
        )
        order = np.argsort(window_keys, kind="stable")
        duplicates = np.flatnonzero(np.diff(window_keys[order]) == 0)
        repeated = candidates[order[np.concatenate([duplicates, duplicates + 1])]]
        shortest[repeated[longest[repeated] < 0]] = context_len
        longest[repeated] = context_len
    return shortest, longest


def _merge_spans(
    doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    doc_offsets = offsets_to_row_indices(run_offsets(doc_ids)) << 32
    is_new_span = np.ones(len(doc_ids), bool)
    is_new_span[1:] = (doc_offsets + starts)[1:] > np.maximum.accumulate(
        doc_offsets + ends
    )[:-1]
    return (
        doc_ids[is_new_span],
        starts[is_new_span],
        np.maximum.reduceat(ends, np.flatnonzero(is_new_span)),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_text_blocks(batches):
        spans, offsets = from_list_array(rows["spans"])
        sizes = np.diff(texts.offsets)
        row_indices = offsets_to_row_indices(offsets)
        starts = spans >> 32
        ends = np.minimum(spans & 0xFFFFFFFF, sizes[row_indices])
        row_indices, starts, ends = _merge_spans(
            row_indices[starts < ends], starts[starts < ends], ends[starts < ends]
        )
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        span_bounds = (
            np.stack([starts, ends], axis=1) + texts.offsets[row_indices, None]
        )
        segment_sizes = np.diff(span_bounds.ravel(), prepend=0, append=len(texts.data))
        keep_mask = np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        deduplicated = to_binary_array(
            texts.data[keep_mask],
            texts.offsets - sizes_to_offsets(ends - starts)[offsets],
        )
        columns = [
            rows["doc_id"],
            sizes,
            to_list_array(starts, offsets),
            to_list_array(ends, offsets),
            deduplicated,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "starts", "ends", "kept"])
