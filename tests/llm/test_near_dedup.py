import random

import pytest

from lapledger.llm import near_dedup
from lapledger.llm.near_dedup import SimilarityJoinSettings, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpora import documents, make_text, replace_random_words, make_words
from tests.support import rows_of


@pytest.mark.parametrize(
    "settings",
    [
        SimilarityJoinSettings(),
        SimilarityJoinSettings(leaf_documents=12),
        SimilarityJoinSettings(leaf_documents=6, subtree_documents=12),
    ],
    ids=["small_nodes", "branching_in_tasks", "branching_by_shuffles"],
)
def test_groups_match_brute_force(spark, settings):
    rng = random.Random(1)
    texts = [
        replace_random_words(
            make_text(1, 150), rng.choice([0, 1, 1, 2, 3, 4, 5, 8]), seed
        )
        for seed in range(90)
    ]
    # Add a transitive chain, pairs at and just below the threshold, and dissimilar documents sharing a passage.
    texts += [
        " ".join(make_words(2, 300)[start : start + 104]) for start in range(0, 130, 12)
    ]
    texts += [
        " ".join(make_words(seed, 44)[:size])
        for seed in range(10, 30)
        for size in (44, 33 + seed % 2)
    ]
    texts += [f"{make_text(3, 30)} {make_text(seed, 60)}" for seed in range(100, 140)]
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É a",
        "é a",
        make_text(4, 60_000),
        make_text(4, 59_000),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-5))
    groups_df = near_duplicate_groups(documents(spark, rows), settings)
    assert rows_of(groups_df) == brute_force.find_near_duplicate_groups(rows)


def test_dissimilar_documents_with_shared_passage_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        near_dedup, "_crowds", lambda _: pytest.fail("All members would be compared")
    )
    rows = [
        (doc_id, f"{make_text(3, 40)} {make_text(100 + doc_id, 60)}")
        for doc_id in range(600)
    ]
    assert (
        near_duplicate_groups(
            documents(spark, rows), SimilarityJoinSettings(leaf_documents=12)
        )
        .filter("kept")
        .count()
        == 600
    )


def test_templated_pages_avoid_all_pairs_comparison_without_missing_matches(
    spark, monkeypatch
):
    original_compare = near_dedup._compare
    row_counts = []

    def compare_spy(texts_df, cells_df, settings):
        row_counts.append(cells_df.count())
        return original_compare(texts_df, cells_df, settings)

    def make_page(doc_id, n_unique_words):
        return " ".join(
            [
                make_text(3, 100),
                *(f"page{doc_id}word{i}" for i in range(n_unique_words)),
            ]
        )

    monkeypatch.setattr(near_dedup, "_compare", compare_spy)
    rows = [(doc_id, make_page(doc_id, 19 + doc_id % 12)) for doc_id in range(600)]
    # Add a pair that meets the threshold on template text alone, a near-duplicate of one page, and a duplicate row.
    rows += [
        (600, make_page(600, 16)),
        (601, make_page(601, 16)),
        (602, make_page(5, 23)),
    ]
    groups_df = near_duplicate_groups(
        documents(spark, [*rows, rows[600]]), SimilarityJoinSettings(leaf_documents=12)
    )
    assert rows_of(groups_df.distinct()) == brute_force.find_near_duplicate_groups(rows)
    assert rows_of(groups_df.filter("NOT kept"), "doc_id", "component_id") == [
        (601, 600),
        (602, 5),
    ]
    assert row_counts[-1] < 15 * len(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "a b"),
        (5, "a b"),
        (6, "a b"),
        (None, "a b"),
    ]
    assert rows_of(near_duplicate_groups(documents(spark, rows))) == [
        (None, 1, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, 4)),
        (5, 1, 5, True),
        (5, 1, 5, True),
        (6, 1, 5, False),
    ]
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_higher_recall_uses_more_trees_and_lower_sketch_threshold():
    low_recall = SimilarityJoinSettings(recall=0.9)
    high_recall = SimilarityJoinSettings(recall=0.99999)
    assert (low_recall.trees, high_recall.trees) == (2, 6)
    assert high_recall.min_matches < low_recall.min_matches < 96
