"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables. All stages except the last
preserve the columns of ``docs``. Rows with a null ``doc_id`` are scored and encoded but otherwise pass through
unchanged, and rows with the same id are treated as one document. Null or empty text passes every filter and
produces no tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.bpe import encode_texts
from lapledger.llm.corpus import read_table, stored, exclude_documents
from lapledger.llm.decontamination import find_contamination
from lapledger.llm.jobs import fit_on_training_labels
from lapledger.llm.line_dedup import remove_repeated_lines
from lapledger.llm.near_dedup import near_duplicate_groups
from lapledger.llm.toxicity import TOXICITY_THRESHOLD


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    is_clean = fit_on_training_labels(spark, sf_dir).score(spark) < TOXICITY_THRESHOLD
    return docs.filter(is_clean | (F.coalesce("text", F.lit("")) == ""))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, update ``n_chars``, and drop documents that become blank."""
    deduped_df = remove_repeated_lines(docs).filter(
        (F.col("n_removed") == 0) | F.col("doc.text").rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("doc.text")).otherwise(
            F.col("doc.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "doc", F.col("doc").withField("n_chars", n_chars)
        )
    return deduped_df.select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return exclude_documents(docs, near_duplicate_groups(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return exclude_documents(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the ``token_ids`` and token count ``n_tokens`` for each document."""
    return encode_texts(docs).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
