"""A shingle index for finding all text windows that share enough shingles with a passage to be a candidate match.

A window has the same length as the passage, unless truncated at a text boundary. Its weighted intersection with the
passage is at most the total weight of its shingles that occur in the passage. This gives an upper bound on the
weighted Jaccard similarity, which is exact unless shingles repeat or hashes collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from lapledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
)
from lapledger.llm.words import Words, shingle_hashes

_FILTER_BITS = 22


class ShingleIndex:
    """An inverted index of shingles, sorted by hash, over all ``passages`` with at least ``width`` words."""

    def __init__(self, passages: Words, width: int, threshold: float) -> None:
        self._width, self._threshold = width, threshold
        self._hashes, self._offsets = shingle_hashes(passages, width)
        passage_ids = offsets_to_row_indices(self._offsets)
        order = np.argsort(self._hashes)
        order = order[np.diff(passages.offsets)[passage_ids[order]] >= width]
        self._keys = self._hashes[order]
        self._owners = passage_ids[order]
        self._weights = _weights(passages, self._offsets, width)[order]
        self._totals = np.bincount(self._owners, self._weights)
        self._is_used = np.zeros(1 << _FILTER_BITS, bool)
        self._is_used[_filter_slots(self._keys)] = True

    def search(self, words: Words) -> Iterator[tuple[float, int, int, int]]:
        """Yield ``(upper_bound, text_id, passage_id, start_word)`` for each window whose bound meets the threshold.

        Each passage's windows are sorted by descending bound. A truncated window may start before its text does.
        """
        hashes, offsets = shingle_hashes(words, self._width)
        positions = np.flatnonzero(self._is_used[_filter_slots(hashes)])
        candidates = hashes[positions]
        if not (passage_ids := self._covered_by(np.unique(candidates))):
            return
        cum_weights = sizes_to_offsets(_weights(words, offsets, self._width))
        for passage_id in passage_ids:
            matches = positions[
                np.isin(
                    candidates,
                    self._hashes[
                        self._offsets[passage_id] : self._offsets[passage_id + 1]
                    ],
                )
            ]
            upper_bounds, text_ids, starts = self._windows(
                passage_id, matches, offsets, cum_weights
            )
            starts += words.offsets[text_ids] - offsets[text_ids]
            hits = np.flatnonzero(upper_bounds >= self._threshold)
            hits = hits[np.argsort(-upper_bounds[hits], kind="stable")]
            yield from zip(
                upper_bounds[hits].tolist(),
                text_ids[hits].tolist(),
                [passage_id] * len(hits),
                starts[hits].tolist(),
            )

    def _covered_by(self, hashes: np.ndarray) -> list[int]:
        """Return the passages whose weighted containment in the distinct shingle ``hashes`` meets the threshold."""
        starts = np.searchsorted(self._keys, hashes)
        entries = concat_ranges(
            starts, np.searchsorted(self._keys, hashes, "right") - starts
        )
        passage_ids, inverse = np.unique(self._owners[entries], return_inverse=True)
        containment = (
            np.bincount(inverse, self._weights[entries]) / self._totals[passage_ids]
        )
        return passage_ids[containment >= self._threshold].tolist()

    def _windows(
        self,
        passage_id: int,
        matches: np.ndarray,
        offsets: np.ndarray,
        cum_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the upper bound, text id and start shingle of each window containing a position in ``matches``.

        Texts whose total matched weight is too low to meet the threshold are skipped.
        """
        passage_weight = self._totals[passage_id]
        window_size = self._offsets[passage_id + 1] - self._offsets[passage_id]
        text_ids = np.searchsorted(offsets, matches, "right") - 1
        weights = cum_weights[matches + 1] - cum_weights[matches]
        is_candidate = (
            np.bincount(text_ids, weights)[text_ids] / passage_weight >= self._threshold
        )
        matches = matches[is_candidate]
        text_ids = text_ids[is_candidate]
        cum_matched = sizes_to_offsets(weights[is_candidate])
        # Generate each window only for its first matching shingle, to avoid duplicates.
        counts = np.minimum(
            np.diff(matches + text_ids * window_size, prepend=-window_size), window_size
        )
        text_ids = np.repeat(text_ids, counts)
        starts = concat_ranges(matches - counts + 1, counts)
        clipped_starts = np.maximum(starts, offsets[text_ids])
        ends = np.minimum(starts + window_size, offsets[text_ids + 1])
        overlap = (
            cum_matched[np.searchsorted(matches, ends)]
            - cum_matched[np.searchsorted(matches, clipped_starts)]
        )
        overlap = np.minimum(overlap, passage_weight)
        return (
            overlap
            / (
                passage_weight
                + cum_weights[ends]
                - cum_weights[clipped_starts]
                - overlap
            ),
            text_ids,
            starts,
        )


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _weights(words: Words, offsets: np.ndarray, width: int) -> np.ndarray:
    """Return each shingle's length in bytes, counting one space between words."""
    cum_bytes = sizes_to_offsets(words.ends - words.starts + 1)
    start_words = concat_ranges(words.offsets[:-1], np.diff(offsets))
    return cum_bytes.take(start_words + width, mode="clip") - cum_bytes[start_words] - 1
