import random

import numpy as np
import pytest

from lapledger.llm.toxicity import FtrlSettings, ToxicityModel, fit_toxicity_model
from tests.llm.corpora import documents, make_text, make_words
from tests.support import get_physical_plan, rows_of, table

# Synthetic toxic terms. The two words in TOXIC_PHRASE are toxic only when they appear close together.
INSULTS = ("grobnik", "Zarfle!", "wuxxy")
TOXIC_PHRASE = ("soggy", "walnut")


def labels(spark, rows):
    return table(
        spark,
        "doc_id bigint, toxic int, text string",
        ((*row, "extra") for row in rows),
    )


def make_example_text(doc_id):
    rng = random.Random(doc_id)
    words = make_words(doc_id, 40)
    if doc_id % 8 == 0:
        words.insert(rng.randrange(40), rng.choice(INSULTS))
    elif doc_id % 8 == 1:
        words[10:13:2] = TOXIC_PHRASE
    elif doc_id % 2:
        words[5:30:20] = TOXIC_PHRASE
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *((i, make_example_text(i)) for i in range(1200)),
            (1200, None),
            (None, "x"),
            (0, make_example_text(0)),
        ],
    )
    label_rows = [
        *((i, int(i % 8 < 2)) for i in range(1200)),
        (1200, 0),
        (0, 0),
        (2, None),
        (None, 1),
        (5000, 1),
    ]
    return fit_toxicity_model(
        docs_df, labels(spark, label_rows), FtrlSettings(shard_bytes=150_000)
    )


def test_classifies_held_out_texts_using_unigrams_and_skip_grams(spark, model):
    docs_df = documents(
        spark, ((doc_id, make_example_text(doc_id)) for doc_id in range(2000, 2400))
    )
    scored_df = docs_df.select("doc_id", model.score(spark))
    assert (
        np.mean(
            [
                (score >= 0.5) == (doc_id % 8 < 2)
                for doc_id, score in scored_df.collect()
            ]
        )
        >= 0.98
    )
    assert len(model.weights) < 500
    assert "Exchange" not in get_physical_plan(scored_df)


def test_long_texts_are_not_truncated_and_empty_texts_score_low(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "fine " * 200_000 + "GROBNIK"),
        (4, "fine " * 200_000),
    ]
    reloaded = ToxicityModel.from_table(model.to_table(spark))
    scores = [
        score
        for _, score in rows_of(
            documents(spark, rows).select("doc_id", reloaded.score(spark))
        )
    ]
    assert 0 < scores[0] == scores[1] == scores[3] < 0.5 < scores[2] < 1


@pytest.mark.parametrize(
    "marks",
    [[], [(1, 0)], [(2, 0)]],
    ids=["no_labels", "one_label", "only_a_null_text"],
)
def test_predicts_non_toxic_without_positive_labels(spark, marks):
    docs_df = documents(spark, [(1, make_text(1, 9)), (2, None)])
    score_col = fit_toxicity_model(docs_df, labels(spark, marks)).score(spark)
    assert docs_df.filter(score_col < 0.5).count() == 2
    assert docs_df.limit(0).select(score_col).isEmpty()
