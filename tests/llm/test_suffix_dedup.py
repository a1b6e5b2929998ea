import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import suffix_merge
from lapledger.llm.suffix_dedup import remove_repeated_strings
from lapledger.llm.suffix_merge import common_prefix, front_code, merge_runs
from tests.llm import brute_force
from tests.llm.corpora import documents, make_text
from tests.support import rows_of


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_loser_tree_merges_in_sorted_order_with_lcp_lengths(runs):
    merged = list(merge_runs(list(map(front_code, runs))))
    strings = [runs[run][pos] for run, pos, _ in merged]
    assert strings == sorted(sum(runs, []))
    prefixes = map(os.path.commonprefix, zip([b"", *strings], strings))
    assert [lcp for *_, lcp in merged] == list(map(len, prefixes))


def test_loser_tree_does_not_rescan_known_prefixes(monkeypatch):
    runs = [
        front_code([b"x" * 500 + bytes([pos, run]) for pos in range(50)])
        for run in range(8)
    ]
    starts = []
    monkeypatch.setattr(
        suffix_merge,
        "common_prefix",
        lambda *args: starts.append(args[2]) or common_prefix(*args),
    )
    assert len(list(merge_runs(runs))) == 400
    assert sum(start < 500 for start in starts) == len(runs) - 1


@pytest.mark.parametrize(
    ("size", "bucket_suffixes"), [(200, 50_000), (200, 16), (12, 400)]
)
def test_substring_dedup_matches_brute_force(spark, size, bucket_suffixes):
    rng = random.Random(size)
    source = make_text(1, 700)

    def sample_substring():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.choice([size - 30, size - 20, size - 1, size, 2 * size])
        ]

    rows = [
        (i, "".join(sample_substring() + f"<{i}>" * rng.randrange(3) for _ in range(3)))
        for i in range(25)
    ]
    rows += [(30 + i, "".join(rng.choices("ab", k=300))) for i in range(10)]
    at_threshold = "".join(rng.choices("ABCDEFGH", k=size))
    too_short = "".join(rng.choices("IJKLMNOP", k=size - 1))
    rows += [
        (50, at_threshold),
        (51, f"1{at_threshold}2"),
        (52, too_short),
        (53, too_short),
        (54, "z" * size),
        (55, "y" * (size + 1)),
    ]
    long_text = make_text(2, 30_000)
    rows += [
        (60, "é-" * 3000),
        (61, long_text),
        (62, long_text[60_000:70_000]),
        (63, ""),
    ]
    deduped_df = remove_repeated_strings(documents(spark, rows), size, bucket_suffixes)
    assert rows_of(deduped_df) == list(
        brute_force.remove_repeated_substrings(rows, size)
    )


def test_handles_edge_case_rows(spark):
    text_a = "a" + make_text(3, 90)
    text_b = "b" + make_text(4, 90)
    deduped_df = remove_repeated_strings(
        documents(
            spark, [(1, text_a), (1, text_a), (None, text_b), (2, text_b), (3, None)]
        )
    )
    bytes_b = text_b.encode()
    assert rows_of(deduped_df, "doc_id", "kept") == [
        (None, bytes_b),
        (1, b""),
        (1, b""),
        (2, bytes_b),
        (3, b""),
    ]
    assert remove_repeated_strings(documents(spark, [])).isEmpty()
