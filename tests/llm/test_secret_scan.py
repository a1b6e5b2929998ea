import random
import re

import pytest

from lapledger.llm.secret_scan import SecretRule, find_secrets, build_trigram_index
from lapledger.llm.trigram_queries import MATCH_ALL, required_trigrams
from tests.llm import brute_force
from tests.llm.corpora import documents, make_text
from tests.support import sort_rows, get_physical_plan, rows_of

# All credentials in this module are fake.
FRAGMENTS = [
    *"password Token API_KEY apikey secret passwd = : ' \" abc abcdef12 é 🙂 ſecret AKIA".split(),
    *(
        " ",
        "\n",
        "AKIA" + "MADEUP00" * 2,
        "0123456789ab",
        "ghp_" + "madeup" * 5,
        "-----BEGIN RSA PRIVATE KEY-----",
    ),
]


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [
        "abc",
        "ab(c|d)+ab",
        "a[bc]d?ab",
        "(abc|d)a",
        "(?i)ABC.*cda",
        "(ab){2,}c",
        "ab(?=c)cd",
        "ab[^c]ab",
        "abc|",
    ],
)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = random.Random(pattern)
    query = required_trigrams(pattern)
    texts = ("".join(rng.choices("abcd", k=14)) for _ in range(5000))
    assert all(matches_query(text, query) for text in texts if re.search(pattern, text))


def test_query_requires_only_mandatory_trigrams():
    query = required_trigrams("api_?key=[0-9]+")
    assert (
        matches_query("APIKEY=", query)
        and matches_query("api_key=", query)
        and not matches_query("api key=", query)
    )
    for pattern in ("[0-9a-f]{24,}", "ab", r"\p{Lu}bcd", "[a[b]]cde", "(?iu)secret"):
        assert required_trigrams(pattern) == MATCH_ALL


def test_spans_match_full_scan(spark):
    rng = random.Random(1)
    rows = [
        (i * 977 - 50_000, "".join(rng.choices(FRAGMENTS, k=30))) for i in range(400)
    ]
    rows += [
        (1, None),
        (2, ""),
        (None, "token=abcdef"),
        (3, "token: token: abcdefg"),
        (3, "secret=" + "ab" * 20),
    ]
    rows += [(4, make_text(1, 50_000) + " passwd = 'é🙂 token=abcdef " * 700)]
    secrets_df = find_secrets(documents(spark, rows))
    assert sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in secrets_df.collect()
    ) == sort_rows(
        (doc_id, brute_force.find_secret_spans(text)) for doc_id, text in rows
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(secrets_df))
    assert find_secrets(documents(spark, [])).isEmpty()


def test_verifies_only_candidates_from_prebuilt_index(spark):
    docs_df = documents(spark, [(1, "Key-12"), (2, "key-34"), (3, "é")])
    index_df = build_trigram_index(docs_df.where("doc_id != 2"))
    assert rows_of(index_df, "trigram", "doc_ids") == [
        ("-12", [1]),
        ("ey-", [1]),
        ("key", [1]),
        ("y-1", [1]),
    ]
    secrets_df = find_secrets(
        docs_df,
        [SecretRule("key", "(?i)key-[0-9]+"), SecretRule("number", "[0-9]+")],
        index_df,
    )
    assert rows_of(secrets_df, "doc_id", "spans.kind") == [
        (1, ["key", "number"]),
        (2, ["number"]),
        (3, []),
    ]
