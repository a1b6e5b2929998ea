import random
import re

import pytest

from lapledger.llm.line_dedup import remove_repeated_lines, find_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import documents, make_text
from tests.support import get_physical_plan, rows_of


def test_fuzzy_join_matches_brute_force(spark):
    rng = random.Random(1)

    def mutate(line):
        for _ in range(rng.choice([0, 1, 1, 2, 2, 3])):
            pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", "a", "b", "🙂"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    lengths = [3, 4, 5, 6, 9, 16, 17, 31, 32, 33, 34, 64, 255, 513, 9001]
    base_lines = ["".join(rng.choices("abé ", k=length)) for length in lengths] + [
        "a" * 70
    ]
    rows = [
        (doc_id, "\n".join(mutate(rng.choice(base_lines)) for _ in range(5)))
        for doc_id in range(60)
    ]
    assert rows_of(
        find_repeated_lines(documents(spark, rows), min_fuzzy_chars=5)
    ) == brute_force.repeated_lines(rows, 5)


def test_handles_edge_case_rows(spark):
    line = "the same line of text"
    long_line = make_text(1, 40_000)
    rows = [
        (1, f"{line}\n\nab\n{line}"),
        (1, f"{line}\n\nab\n{line}"),
        (2, f"\n{line}s\nac\n \nab"),
        (3, line),
    ]
    rows += [
        (4, None),
        (5, ""),
        (None, line),
        (6, long_line),
        (7, f"{long_line[:777]}?{long_line[777:]}\nend"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert rows_of(
        deduped_df, "doc.doc_id", "doc.text", "n_lines", "n_removed", "doc.line"
    ) == [
        (None, line, 1, 0, "extra"),
        (1, f"{line}\n\nab", 4, 1, "extra"),
        (1, f"{line}\n\nab", 4, 1, "extra"),
        (2, "\nac\n ", 5, 2, "extra"),
        (3, "", 1, 1, "extra"),
        (4, None, 0, 0, "extra"),
        (5, "", 1, 0, "extra"),
        (6, long_line, 1, 0, "extra"),
        (7, "end", 2, 1, "extra"),
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(deduped_df))


def test_zero_max_edits_finds_exact_duplicates_and_unsupported_value_raises(spark):
    docs_df = documents(spark, [(1, "a line of text\na line of test\na line of text")])
    assert rows_of(find_repeated_lines(docs_df, max_edits=0)) == [(1, 2)]
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        find_repeated_lines(docs_df, max_edits=2)
