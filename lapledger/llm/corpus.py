"""Corpus table schemas and shared Spark utilities for the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.functions.columns import quoted
from lapledger.llm.blocks import (
    BLOCK_BYTES,
    TextBlock,
    release_memory,
    iter_text_blocks,
)
from lapledger.operators.joins import lookup
from lapledger.runtime import new_shared_path, add_package_to_worker_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
}

# Number of 64-bit words in the key bitmap. It is fixed to bound the broadcast size for any input.
_BITMAP_WORDS = 1 << 19

_LARGE_BATCH_BYTES = 8 << 20


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``, which should have at least the columns in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read the result back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it allows downstream
    column pruning and gives the planner accurate size statistics.
    """
    path = new_shared_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Filter ``rows`` to those whose integer ``key`` may be in ``keys_df``, without shuffling ``rows``.

    Use this before an exact join to reduce the shuffle. The fixed-size bitmap allows false positives but no
    false negatives. At tens of millions of keys it saturates and every row passes.
    """
    return _filter_by_bitmap(rows, keys_df, key, "left_semi")


def join_doc_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left-join materialized results that have at most one row per ``doc_id``.

    Documents that the bitmap prefilter identifies as unmatched are not shuffled.
    """
    unmatched_df = _filter_by_bitmap(docs_df, results_df, "doc_id", "left_anti")
    return lookup(
        prefilter_by_keys(docs_df, results_df), results_df, ["doc_id"]
    ).unionByName(unmatched_df, allowMissingColumns=True)


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is null or not in ``excluded_df``, preserving all columns."""
    flags_df = stored(
        excluded_df.select("doc_id", F.lit(True).alias("unwanted")).distinct(),
        "unwanted",
    )
    return (
        join_doc_results(packed(docs_df), flags_df)
        .filter("unwanted IS NULL")
        .select("doc.*")
    )


def packed(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the full row nested in a ``doc`` struct to avoid column name collisions."""
    return docs_df.select(
        F.col("doc_id").cast("long"),
        F.struct(*map(quoted, docs_df.columns)).alias("doc"),
    )


def _filter_by_bitmap(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    word_index = F.pmod(F.shiftright(key, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bitmap_df),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with this package importable on the workers, releasing worker memory afterwards."""
    add_package_to_worker_path(rows.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from function(_release_memory_between_batches(batches))
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def _release_memory_between_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, returning freed memory to the OS after each large batch."""
    for batch in batches:
        yield batch
        if batch.get_total_buffer_size() >= _LARGE_BATCH_BYTES:
            release_memory()


def make_text_udf(
    spark: SparkSession,
    function: Callable[[TextBlock], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a ``TextBlock``."""
    add_package_to_worker_path(spark)

    def apply(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks(
            [pa.record_batch({"text": texts})], block_bytes=block_bytes
        )
        values = pa.concat_arrays([function(block) for _, block in blocks])
        release_memory()
        return values

    # The UDF is deterministic, but marking it nondeterministic stops Catalyst from duplicating the call in a filter.
    return F.arrow_udf(apply, result_type).asNondeterministic()
