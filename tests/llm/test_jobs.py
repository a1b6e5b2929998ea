"""Check the jobs against brute-force results on the smallest sample tables."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from lapledger.llm import jobs
from lapledger.llm.__main__ import main
from lapledger.llm.secret_scan import BASE_RULES
from tests.llm import brute_force
from tests.support import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


def read_stored_pairs(source, table_name, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{source}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(source):
    return [
        (doc_id, text or "")
        for doc_id, text in read_stored_pairs(source, "documents", "doc_id", "text")
    ]


def test_near_duplicate_groups(spark, source, texts):
    assert rows_of(
        jobs.group_near_duplicates(spark, source)
    ) == brute_force.find_near_duplicate_groups(texts)


def test_repeated_passages(spark, source, texts):
    assert rows_of(jobs.cut_repeated_passages(spark, source)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining),
            len(starts),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, n_bytes, starts, _, remaining in brute_force.remove_repeated_substrings(
            texts, 200
        )
    ]


def test_secrets(spark, source, texts):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    def build_expected_row(doc_id, text):
        base_spans = brute_force.find_secret_spans(text, BASE_RULES)
        counts = (
            sum(span[0] == kind for span in base_spans)
            for kind in ("assign", "access", "hex")
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(format_spans(base_spans).encode()).hexdigest(),
            format_spans(brute_force.find_secret_spans(text)),
        )

    assert rows_of(jobs.scan_for_secrets(spark, source)) == [
        build_expected_row(*row) for row in texts
    ]


def test_contamination(spark, source, texts):
    items = read_stored_pairs(source, "benchmark", "item_id", "text")
    expected = [
        (doc_id, any(item in text for _, item in items)) for doc_id, text in texts
    ]
    assert (
        rows_of(jobs.flag_contamination(spark, source), "doc_id", "contaminated")
        == expected
    )


def test_nearest_embeddings(spark, source):
    ids, vectors = map(
        np.array, zip(*read_stored_pairs(source, "embeddings", "vec_id", "embedding"))
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = [
        (ids[query], rank, ids[neighbour], scores[query, neighbour])
        for query in np.flatnonzero(ids % 20 == 0)
        for rank, neighbour in enumerate(np.argsort(-scores[query])[:20], start=1)
    ]
    assert_same_rows(rows_of(jobs.search_embeddings(spark, source)), expected)


def test_toxicity_on_held_out_labels(spark, data_dir):
    source = str(data_dir / "sf0.1")
    predictions = {
        doc_id: row for doc_id, *row in rows_of(jobs.score_toxicity(spark, source))
    }
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, *_) in predictions.items()
    )
    labels = read_stored_pairs(source, "labels", "doc_id", "toxic")
    assert (
        np.mean(
            [
                predictions[doc_id][2] == toxic
                for doc_id, toxic in labels
                if predictions[doc_id][0]
            ]
        )
        >= 0.98
    )


def test_cli_writes_result_to_parquet(spark, source, tmp_path):
    main(
        ["extract_page_texts", "--source", source, "--result", str(tmp_path / "texts")]
    )
    output = pq.read_table(tmp_path / "texts")
    assert output.column_names == ["page_id", "url", "text", "n_chars"]
    assert len(output) == len(read_stored_pairs(source, "pages", "page_id"))
