import random

import numpy as np
import pytest

from lapledger.llm.decontamination import (
    HammingIndex,
    MatchSettings,
    WindowFingerprints,
    find_contamination,
    weighted_jaccard,
)
from tests.llm.corpora import (
    documents,
    make_text,
    replace_random_words,
    with_clashing_columns,
)
from tests.support import get_physical_plan, rows_of, table


def benchmark(spark, rows):
    return with_clashing_columns(table(spark, "item_id bigint, text string", rows))


@pytest.mark.parametrize("size", [5, 6, 255])
def test_simhash_is_bitwise_majority_of_window_hashes(size):
    hashes = np.random.default_rng(1).integers(2**64, size=900, dtype=np.uint64)
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    majorities = (bits[i : i + size].sum(axis=0) * 2 > size for i in range(901 - size))
    expected = [
        sum(1 << bit for bit in np.flatnonzero(majority).tolist())
        for majority in majorities
    ]
    assert WindowFingerprints(hashes).of_size(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << bit for bit in rng.choice(64, i % 13, replace=False).tolist())
        for i in range(300)
    ]
    probes = fingerprints ^ np.array(flip_masks, np.uint64)
    expected = set(
        map(
            tuple,
            np.argwhere(
                np.bitwise_count(probes[:, None] ^ fingerprints) <= radius
            ).tolist(),
        )
    )
    assert {
        hit[1:] for hit in HammingIndex(fingerprints, radius).search(probes)
    } == expected


def test_jaccard_weights_shingles_by_length():
    assert weighted_jaccard(b"a b long".split(), b"a b c".split(), 2) == 3 / (3 + 6 + 3)


@pytest.mark.parametrize(
    "settings",
    [MatchSettings(), MatchSettings(size_step=1, radius=15, part_bytes=3000)],
)
def test_contamination_matches_brute_force(spark, settings):
    rng = random.Random(1)
    items = {
        i: make_text(i, size)
        for i, size in enumerate([5, 9, 14, 23, 37, 48, 59, 80, 120, 300, 400])
    }
    rows = []
    for doc_id in range(66):
        passage = replace_random_words(
            items[doc_id % 11], rng.choice([0, 0, 1, 4]), doc_id
        )
        rows.append(
            (
                doc_id,
                f"{make_text(100 + doc_id, rng.choice([0, 3, 20]))} {passage} {make_text(200 + doc_id, 3)}",
            )
        )
    expected = []
    for doc_id, text in rows:
        doc_words, item_words = (
            text.encode().split(),
            items[doc_id % 11].encode().split(),
        )
        windows = (
            doc_words[i : i + len(item_words)]
            for i in range(len(doc_words) - len(item_words) + 1)
        )
        if max(weighted_jaccard(item_words, window, 5) for window in windows) >= 0.75:
            expected.append((doc_id, doc_id % 11))
    matches_df = find_contamination(
        documents(spark, rows), benchmark(spark, items.items()), settings
    )
    assert rows_of(matches_df, "doc_id", "item_id") == expected
    assert "Exchange" not in get_physical_plan(matches_df)


@pytest.mark.parametrize(
    "settings", [MatchSettings(), MatchSettings(radius=0, threshold=0.5)]
)
def test_truncated_and_edited_items_get_max_window_similarity(spark, settings):
    # The items and their edited copies are synthetic. Item lengths match the window sizes.
    items = [
        make_text(size, size).split() for size in (16, 19, 22, 26, 31, 37, 44, 52)
    ] + [make_text(1, 4).split() * 4]
    texts = []
    for item in items:
        for i in range(0, len(item), 3):
            head, tail = item[:i], item[i:]
            for variant in (
                head,
                tail,
                head + tail[1:],
                [*head, "x", *tail],
                [*head, "x", "y", *tail[2:]],
            ):
                texts += [
                    " ".join(variant),
                    " ".join([make_text(i, 2), *variant, make_text(i, 3)]),
                ]
    expected = []
    for doc_id, text in enumerate(texts):
        doc_words = text.encode().split()
        for item_id, item in enumerate(items):
            if any(" ".join(item[i : i + 5]) in text for i in range(len(item) - 4)):
                item_words = [word.encode() for word in item]
                windows = (
                    doc_words[max(i, 0) : i + len(item)]
                    for i in range(1 - len(item), len(doc_words))
                )
                if (
                    score := max(
                        weighted_jaccard(item_words, window, 5) for window in windows
                    )
                ) >= settings.threshold:
                    expected.append((doc_id, item_id, score))
    docs_df = documents(spark, enumerate(texts))
    items = benchmark(spark, enumerate(map(" ".join, items)))
    assert (
        rows_of(
            find_contamination(docs_df, items, settings),
            "doc_id",
            "item_id",
            "similarity",
        )
        == expected
    )


def test_partitioned_benchmark_is_not_collected_or_broadcast(spark, monkeypatch):
    items = [
        (None, make_text(30, 20)),
        *((item_id, make_text(item_id, 20)) for item_id in range(30)),
    ]
    docs_df = documents(
        spark, [(item_id, f"so {text} then") for item_id, text in items]
    )
    benchmark_df = benchmark(spark, items)
    with monkeypatch.context() as patch:
        patch.setattr(
            type(benchmark_df), "toArrow", lambda *_: pytest.fail("collected")
        )
        patch.setattr(
            type(spark.sparkContext), "broadcast", lambda *_: pytest.fail("broadcast")
        )
        matches_df = find_contamination(
            docs_df, benchmark_df, MatchSettings(part_bytes=500)
        )
    assert rows_of(matches_df) == [(item_id, item_id, 1, 1.0) for item_id, _ in items]
    assert "Union" not in get_physical_plan(matches_df)


def test_single_line_matches_item_only_when_long_enough(spark):
    question = make_text(1, 13)
    answer = make_text(2, 12)
    docs_df = documents(
        spark,
        [
            (1, f"so {question} then"),
            (2, f"so {answer} then"),
            (3, f"{question} {answer}"),
        ],
    )
    matches_df = find_contamination(
        docs_df, benchmark(spark, [(7, f"{question}\n{answer}")])
    )
    assert rows_of(matches_df, "doc_id", "item_id") == [(1, 7), (3, 7)]


def test_handles_edge_case_rows(spark):
    item = make_text(1, 20)
    reformatted = "“" + item.upper().replace(" ", ",\n") + "”"
    head = item[: len(item) // 2]
    tail = item[len(item) // 2 :]
    rows = [
        (1, reformatted),
        (1, reformatted),
        (None, item),
        (2, None),
        (3, ""),
        (4, head),
        (5, tail),
        (6, "yes"),
    ]
    docs_df = documents(spark, [*rows, (7, f"{make_text(2, 131_062)} {item}")])
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (2, None), (3, ""), (4, "yes")]
    )
    assert rows_of(find_contamination(docs_df, benchmark_df)) == [
        (None, 1, 0, 1.0),
        (1, 1, 0, 1.0),
        (1, 1, 0, 1.0),
        (7, 1, 131_062, 1.0),
    ]
    assert find_contamination(docs_df, benchmark(spark, [])).isEmpty()
    assert find_contamination(documents(spark, []), benchmark_df).isEmpty()
