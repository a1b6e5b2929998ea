"""Split Arrow batches into bounded-size blocks for NumPy processing, regardless of the session's batch size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapledger.llm.arrays import sizes_to_offsets, run_offsets, iter_row_slices

BLOCK_BYTES = 1 << 19

_C_LIBRARY = ctypes.CDLL(None) if sys.platform == "linux" else None


@dataclass(frozen=True)
class TextBlock:
    """UTF-8 texts stored in one contiguous byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | Sequence[str | None]) -> TextBlock:
        """Build a block from ``texts``, treating nulls as empty strings."""
        column = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Yield batch slices and their text blocks of at most ``block_bytes``. An oversized text gets its own block."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in iter_row_slices(sizes_to_offsets(sizes), block_bytes):
            rows = batch.slice(start, end - start)
            yield rows, TextBlock.of(rows[column])


def release_memory() -> None:
    """Release unused allocator memory to the operating system.

    Python workers are reused across tasks, and the Arrow and NumPy allocators each retain their peak allocation.
    Those peaks would otherwise accumulate across chained operators.
    """
    pa.default_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):
        _C_LIBRARY.malloc_trim(0)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from a partition sorted by the integer column ``key``.

    This lets many small groups share one Arrow transfer, whereas ``applyInArrow`` opens a stream per group.
    """
    for group_batches in map(list, stream_sorted_groups(batches, key)):
        yield (
            group_batches[0]
            if len(group_batches) == 1
            else pa.concat_batches(group_batches)
        )


def stream_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Like :func:`iter_sorted_groups`, but yield each group as a batch iterator so it need not fit in memory."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys).tolist()):
                yield keys[start], batch.slice(start, end - start)

    return (
        map(itemgetter(1), group)
        for _, group in groupby(iter_keyed_slices(), itemgetter(0))
    )
