"""Front coding and LCP-aware (longest common prefix) k-way merging of sorted runs of byte strings.

The loser tree follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

_EXHAUSTED = -1


class SortedRun(NamedTuple):
    """Front-coded sorted strings, each stored as its LCP length with the previous string and its remaining bytes."""

    shared: Sequence[int]
    tails: Sequence[bytes]

    def strings(self) -> Iterator[bytes]:
        """Yield the decoded strings."""
        string = b""
        for lcp, tail in zip(self.shared, self.tails):
            string = string[:lcp] + tail
            yield string


def common_prefix(one: bytes, other: bytes, known: int = 0) -> int:
    """Return the LCP length, skipping the first ``known`` bytes, which are assumed to match."""
    size = min(len(one), len(other))
    difference = int.from_bytes(one[known:size], "big") ^ int.from_bytes(
        other[known:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8


def front_code(strings: Sequence[bytes]) -> SortedRun:
    """Front-code ``strings``, which must already be sorted."""
    lcps = list(map(common_prefix, [b"", *strings], strings))
    return SortedRun(lcps, [string[lcp:] for string, lcp in zip(strings, lcps)])


def merge_runs(runs: Sequence[SortedRun]) -> Iterator[tuple[int, int, int]]:
    """Merge runs in sorted order, yielding each string's run index, position in the run and LCP with its predecessor.

    Each run's head tracks its LCP with the string it last lost to. Two heads on the winner's path lost to the same
    string, so the one with the longer LCP wins without a byte comparison. Bytes are compared only when the LCPs
    are equal, starting after the common prefix.
    """
    num_leaves = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [b""] * num_leaves
    positions = [0] * num_leaves
    lcps = [_EXHAUSTED] * num_leaves
    for run_index, run in enumerate(runs):
        if run.tails:
            heads[run_index], lcps[run_index] = run.tails[0], 0

    def compare_heads(one: int, other: int) -> tuple[int, int]:
        """Return ``(winner, loser)``, leaving the loser's LCP relative to the winner."""
        known = lcps[one]
        if known != lcps[other] or known == _EXHAUSTED:
            return (one, other) if known > lcps[other] else (other, one)
        lcp = common_prefix(heads[one], heads[other], known)
        if heads[one][lcp : lcp + 1] > heads[other][lcp : lcp + 1]:
            one, other = other, one
        lcps[other] = lcp
        return one, other

    winners = [0] * num_leaves + list(range(num_leaves))
    losers = [0] * num_leaves
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )

    winner = winners[1]
    while lcps[winner] != _EXHAUSTED:
        yield winner, positions[winner], lcps[winner]
        run_lcps, tails = runs[winner]
        position = positions[winner] = positions[winner] + 1
        if position < len(tails):
            heads[winner], lcps[winner] = (
                heads[winner][: run_lcps[position]] + tails[position],
                run_lcps[position],
            )
        else:
            lcps[winner] = _EXHAUSTED
        node = (num_leaves + winner) // 2
        while node:
            winner, losers[node] = compare_heads(winner, losers[node])
            node //= 2
