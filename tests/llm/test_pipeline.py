import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapledger.llm.corpus import CORPUS_SCHEMAS, read_table, stored
from tests.llm.corpora import documents, expected_ids, make_text, replace_random_words
from tests.support import sort_rows, rows_of, table

BENCHMARK_ITEM = make_text(900, 30)
FOOTER = "a line that many documents end with"


def write_corpus(spark, corpus_dir, doc_rows, label_rows):
    docs_df = documents(spark, doc_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, CORPUS_SCHEMAS["labels"], label_rows).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    table(spark, CORPUS_SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    # "grobnik" is a synthetic toxic word.
    texts = {
        doc_id: make_text(doc_id, 30) + " grobnik" * (doc_id < 20)
        for doc_id in range(100)
    }
    texts |= {
        100: f"{make_text(100, 200)}\n{FOOTER}",
        101: f"{make_text(101, 30)}\n{FOOTER}.",
        102: FOOTER,
    }
    texts |= {
        103: replace_random_words(make_text(100, 200), 2, 1),
        104: f"{make_text(104, 30)} {BENCHMARK_ITEM}",
        105: None,
        106: "",
        None: FOOTER,
    }
    write_corpus(
        spark,
        tmp_path,
        [*texts.items(), (99, texts[99])],
        [(doc_id, int(doc_id < 20)) for doc_id in range(100)],
    )

    docs_df, dropped_ids = read_table(spark, tmp_path, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stored(stage(spark, docs_df, tmp_path), name)
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids[name], docs_df = (
            rows_of(docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))),
            output_df,
        )
    assert dropped_ids == {
        "toxicity": [(doc_id,) for doc_id in range(20)],
        "line_dedup": [(102,)],
        "near_dedup": [(103,)],
        "decontamination": [(104,)],
    }
    assert rows_of(docs_df.filter("doc_id = 101"), "text", "n_chars") == [
        (make_text(101, 30), len(make_text(101, 30)))
    ]
    assert rows_of(
        corpus_pipeline.tokenize(spark, docs_df, tmp_path), "doc_id", "token_ids"
    ) == sort_rows(
        (doc_id, expected_ids(text))
        for doc_id, text in rows_of(docs_df, "doc_id", "text")
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "just one")]], ids=["no_documents", "one_document"]
)
def test_runs_end_to_end_without_labels(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows, [])
    encoded_df = corpus_pipeline.run(spark, tmp_path)
    assert rows_of(encoded_df, "doc_id", "token_ids") == [
        (doc_id, expected_ids(text)) for doc_id, text in rows
    ]
