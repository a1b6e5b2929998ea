import random

from lapledger.llm.corpus import stored
from lapledger.llm.token_trees import apply_edits, attach_edits, build_token_trees
from tests.llm.corpora import documents, expected_ids, make_text, with_clashing_columns
from tests.support import rows_of, table

EDITS_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, end bigint, replacement string"
)


def apply_test_edits(spark, trees_df, edits):
    return apply_edits(
        attach_edits(trees_df, with_clashing_columns(table(spark, EDITS_SCHEMA, edits)))
    )


def test_incremental_token_counts_match_full_recount_across_two_edit_rounds(spark):
    rng = random.Random(1)

    def make_random_text(size):
        return "".join(
            rng.choices(
                ["'", "'", " ", " ", "\n", "s", "re", "l", "7", "é", "中", "!", "word"],
                k=size,
            )
        )

    texts = {
        doc_id: make_random_text(rng.choice([0, 1, 5, 60, 400]))
        for doc_id in range(300)
    }
    trees_df = build_token_trees(documents(spark, texts.items()))
    for _ in range(2):
        previous_texts, edits = dict(texts), []
        for doc_id in texts:
            for edit_no in range(rng.randrange(6)):
                start = rng.randint(0, len(texts[doc_id]))
                end = min(start + rng.choice([0, 1, 3, 200]), len(texts[doc_id]))
                replacement = make_random_text(rng.choice([0, 1, 2, 500]))
                edits.append((doc_id, edit_no, start, end, replacement))
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        trees_df = stored(apply_test_edits(spark, trees_df, edits), "trees")
        for row in trees_df.collect():
            assert (row.text, row.char_sums[1]) == (texts[row.doc_id], len(row.text))
            assert row.n_tokens == len(expected_ids(row.text))
            assert row.n_tokens_before == len(expected_ids(previous_texts[row.doc_id]))
            sums = row.token_sums
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(sums) // 2)
            )


def test_edit_to_long_text_reencodes_only_local_context(spark):
    text = make_text(1, 100_000)
    (row,) = apply_test_edits(
        spark,
        build_token_trees(documents(spark, [(1, text)])),
        [(1, 0, 70_000, 70_003, "xy z")],
    ).collect()
    assert row.n_tokens == len(expected_ids(text[:70_000] + "xy z" + text[70_003:]))
    assert row.n_chars_encoded < 300


def test_handles_edge_case_rows_and_edits(spark):
    rows = [(1, None), (2, "abc"), (2, "abc"), (3, "abc"), (4, "abc"), (None, "no id")]
    edits = [
        (1, 0, 9, 99, "new"),
        (2, 0, 1, None, "-"),
        (2, 0, 1, None, "-"),
        (3, None, None, 2, "skipped"),
    ]
    edits += [
        (4, 0, -5, 1, None),
        (4, 0, 1, 0, "+"),
        (None, 0, 0, 1, "lost"),
        (9, 0, 0, 0, "no document"),
    ]
    result_df = apply_test_edits(
        spark, build_token_trees(documents(spark, rows)), edits
    )
    assert rows_of(result_df, "doc_id", "text") == [
        (None, "no id"),
        (1, "new"),
        (2, "a-bc"),
        (2, "a-bc"),
        (3, "abc"),
        (4, "b+c"),
    ]
    assert apply_test_edits(
        spark, build_token_trees(documents(spark, [])), edits
    ).isEmpty()
