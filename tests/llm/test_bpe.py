import hashlib
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import bpe
from lapledger.llm.blocks import TextBlock
from lapledger.llm.bpe import Vocabulary, decode_tokens, encode_texts
from lapledger.llm.jobs import round_trip_tokens
from lapledger.llm.pretokens import pretokenize
from tests.llm.corpora import SPLIT_PATTERN, documents, expected_ids, make_text, ranks
from tests.support import sort_rows, get_physical_plan, rows_of, table

TRICKY_TEXT = st.text("''''   \n\t  \x1cstrevmldS1½é中🙂!.", max_size=30)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(ranks())


def encode_to_lists(vocabulary, texts):
    block = TextBlock.of(texts)
    pretokens = pretokenize(block)
    ids, offsets = vocabulary.encode(block, pretokens)
    return [
        ids[start:end].tolist() for start, end in pairwise(offsets[pretokens.offsets])
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=5))
def test_pretokenize_matches_split_pattern(texts):
    block = TextBlock.of(texts)
    pretokens = pretokenize(block)
    actual = [
        block.data[start:end].tobytes().decode()
        for start, end in pairwise(pretokens.byte_bounds)
    ]
    assert [actual[start:end] for start, end in pairwise(pretokens.offsets)] == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.text() | TRICKY_TEXT, min_size=1, max_size=20))
def test_token_ids_match_tiktoken(vocabulary, texts):
    assert encode_to_lists(vocabulary, texts) == list(map(expected_ids, texts))


def test_encoding_handles_long_pretokens_and_full_cache(vocabulary, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHED_PIECES", 10)
    texts = [
        "a" * 20_001,
        "ab" * 999,
        " " * 300 + "x",
        make_text(1, 400).replace(" ", ""),
        make_text(2, 500),
    ]
    assert (
        encode_to_lists(vocabulary, texts)
        == encode_to_lists(vocabulary, texts)
        == list(map(expected_ids, texts))
    )


def test_invalid_utf8_round_trips(vocabulary):
    # Synthetic, deliberately malformed UTF-8.
    invalid_utf8 = [b"caf\xc3", b"\xa9 ok \xff\xfe", b"\x80"]
    ids = pa.array(
        encode_to_lists(vocabulary, pa.array(invalid_utf8)), pa.list_(pa.int32())
    )
    assert vocabulary.decode(ids).to_pylist() == invalid_utf8


def test_encodes_and_decodes_every_row_without_shuffle(spark):
    rows = [
        (1, "It's 5 o'clock  \n"),
        (1, "It's 5 o'clock  \n"),
        (None, "中文 🙂"),
        (2, None),
        (3, ""),
    ]
    rows.append((4, make_text(3, 450_000)))
    decoded_df = decode_tokens(encode_texts(documents(spark, rows)))
    assert rows_of(decoded_df) == sort_rows(
        (doc_id, expected_ids(text), (text or "").encode()) for doc_id, text in rows
    )
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_offsets_map_tokens_to_source_bytes(spark):
    texts = {1: "héllo wörld", 2: "again, 中"}
    for doc_id, ids, end_offsets in encode_texts(
        documents(spark, texts.items()).coalesce(1)
    ).collect():
        assert [
            ranks()[texts[doc_id].encode()[start:end]]
            for start, end in pairwise([0, *end_offsets])
        ] == ids


def test_decode_returns_null_for_unknown_ids_and_handles_empty_input(spark):
    rows = [(1, [ranks()[b"a"]]), (2, [10**6]), (3, [None]), (4, None), (5, [-1])]
    decoded_df = decode_tokens(
        table(spark, "doc_id bigint, token_ids array<int>", rows).coalesce(1)
    )
    assert rows_of(decoded_df, "doc_id", "decoded") == [
        (1, b"a"),
        (2, None),
        (3, None),
        (4, b""),
        (5, None),
    ]
    assert decode_tokens(encode_texts(documents(spark, []))).isEmpty()


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(spark, data_dir):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text or "")
        )
        return doc_id, len(ids), *digests

    rows = pq.read_table(
        data_dir / "sf0.001/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    assert rows_of(round_trip_tokens(spark, data_dir / "sf0.001")) == sort_rows(
        build_expected_row(**row) for row in rows
    )
