"""Jobs that run each corpus operator on its full input table with default parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.bpe import decode_tokens, encode_texts
from lapledger.llm.corpus import read_table
from lapledger.llm.decontamination import find_contamination
from lapledger.llm.html_text import extract_main_text
from lapledger.llm.line_dedup import remove_repeated_lines
from lapledger.llm.near_dedup import near_duplicate_groups
from lapledger.llm.neighbour_graph import build_neighbour_graph
from lapledger.llm.neighbour_search import nearest_neighbours
from lapledger.llm.secret_scan import BASE_RULES, find_secrets
from lapledger.llm.suffix_dedup import remove_repeated_strings
from lapledger.llm.token_trees import build_token_trees
from lapledger.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel, fit_toxicity_model
from lapledger.operators.joins import lookup

_QUERY_SAMPLE_INTERVAL = 20
_FOLDS = 5


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag one document per group to keep."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"))


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose ID is divisible by 20."""
    embeddings_df = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(
        build_neighbour_graph(embeddings_df),
        embeddings_df.filter(F.col("vec_id") % _QUERY_SAMPLE_INTERVAL == 0),
    )


def cut_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings; return per-document removal counts and a hash of the remaining text."""
    return remove_repeated_strings(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate that selects the 20% of documents held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS == 0


def fit_on_training_labels(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    train_labels_df = read_table(spark, source_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(
        read_table(spark, source_dir, "documents"), train_labels_df
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the holdout labels."""
    score_col = fit_on_training_labels(spark, source_dir).score(spark)
    docs_df = read_table(spark, source_dir, "documents")
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score_col.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def flag_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark item IDs and maximum similarity."""
    docs_df = read_table(spark, source_dir, "documents")
    matches_by_doc = find_contamination(
        docs_df, read_table(spark, source_dir, "benchmark")
    ).groupBy("doc_id")
    summary_df = matches_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("best"),
    )
    return lookup(docs_df.select("doc_id"), summary_df, ["doc_id"]).select(
        "doc_id",
        F.isnotnull("best").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("best", F.lit(0.0)).alias("similarity"),
    )


def extract_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the article text from every web page."""
    return extract_main_text(
        read_table(spark, source_dir, "pages").select("page_id", "url", "html")
    )


def round_trip_tokens(
    spark: SparkSession, source_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and hashes of the token IDs and decoded text."""
    decoded_df = decode_tokens(
        encode_texts(read_table(spark, source_dir, "documents"), rank_file), rank_file
    )
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_tokens(
    spark: SparkSession, source_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Count each document's tokens and keep its token tree for incremental updates after edits."""
    return build_token_trees(read_table(spark, source_dir, "documents"), rank_file)


def scan_for_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan each document for secrets; return counts and a hash of the base-rule matches, plus all matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line in the corpus."""
    deduped_df = remove_repeated_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc.doc_id", "n_lines", "n_removed", "doc.text")


JOBS = (
    group_near_duplicates,
    search_embeddings,
    cut_repeated_passages,
    score_toxicity,
    flag_contamination,
    extract_page_texts,
    round_trip_tokens,
    count_tokens,
    scan_for_secrets,
    deduplicate_lines,
)
