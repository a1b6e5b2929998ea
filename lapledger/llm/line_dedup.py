"""Remove exact and near-duplicate lines with a deletion-neighbourhood join, using only DataFrame functions.

Two lines are within edit distance 1 if and only if they share a variant: the line with zero or one characters
deleted, paired with the deletion position. Because the position is part of the join key, all lines with the same
key are within that distance of each other. Each line is therefore verified only against the earliest in its
group, which avoids all-pairs comparison however large the group is.

A line of n characters has 2n + 1 variants, so generating them all would produce many times the corpus size. The
same join therefore runs first with coarser deletions: half the line, then a sixteenth, a sixteenth of that, and so
on. Lines that match after deleting one character also match after deleting any segment containing it. Only
segments whose key is shared by different lines are split further, so no match is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.columns import prevent_filter_pushdown
from lapledger.llm.corpus import select_id_and_text, packed, prefilter_by_keys, stored
from lapledger.operators.joins import semi_join, lookup

_SEGMENTS_PER_SPLIT = 16
_SHORT_SEGMENT_CHARS = 32


def remove_repeated_lines(
    docs_df: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 10
) -> DataFrame:
    """Remove duplicate lines, returning each input row as a ``doc`` struct alongside ``n_lines`` and ``n_removed``.

    Lines reported by :func:`find_repeated_lines` are removed from ``doc.text`` and the rest are joined with newlines.
    Text without duplicates, including null, is unchanged. If every line is removed, the text is an empty string.
    """
    duplicates_df = find_repeated_lines(docs_df, max_edits, min_fuzzy_chars)
    joined_df = lookup(
        packed(docs_df),
        duplicates_df.groupBy("doc_id").agg(F.collect_set("line_no").alias("cut")),
        ["doc_id"],
    )
    joined_df = joined_df.withColumn(
        "lines", prevent_filter_pushdown(F.split("doc.text", "\n"))
    )
    retained_line_nos = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return joined_df.select(
        F.col("doc")
        .withField(
            "text", F.when(F.isnull("cut"), F.col("doc.text")).otherwise(deduped_text)
        )
        .alias("doc"),
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("cut"), F.lit(0)).cast("long").alias("n_removed"),
    )


def find_repeated_lines(
    docs_df: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 10
) -> DataFrame:
    """Return the ``doc_id`` and zero-based ``line_no`` of every exact or near duplicate of an earlier line.

    Lines are ordered by ``doc_id``, then ``line_no``, and an earlier line counts even if it is itself removed. Lines
    match within Levenshtein distance ``max_edits`` (0 or 1); those shorter than ``min_fuzzy_chars`` must match
    exactly. Blank lines, null texts and rows with a null ID are ignored. Rows that share a ``doc_id`` are treated
    as the same document and are not deduplicated against each other.
    """
    if max_edits not in (0, 1) or min_fuzzy_chars < 3:
        raise ValueError("max_edits must be 0 or 1, and min_fuzzy_chars at least 3")
    docs_df = select_id_and_text(docs_df).filter("doc_id IS NOT NULL")
    blocking_keys = F.when(
        F.lit(max_edits > 0) & (F.col("size") >= min_fuzzy_chars),
        _half_line_blocking_keys(),
    )
    hash_cols = F.xxhash64("line").alias("digest"), F.hash("line").alias("check")
    lines_df = stored(
        _lines(docs_df).select(
            "doc_id", "line_no", *hash_cols, blocking_keys.alias("halves")
        ),
        "lines",
    )
    lines_df = lines_df.withColumn("place", F.struct("doc_id", "line_no"))

    duplicate_hashes_df = (
        lines_df.groupBy("digest", "check")
        .count()
        .filter("count > 1")
        .select("digest", "check")
    )
    candidates_df = prefilter_by_keys(lines_df, duplicate_hashes_df, "digest")
    earliest_df = candidates_df.groupBy("digest", "check").agg(
        F.min("place").alias("first")
    )
    exact_duplicates_df = (
        lookup(candidates_df, earliest_df, ["digest", "check"], "inner")
        .filter("place > first")
        .select("place.*")
    )
    return (
        exact_duplicates_df.union(
            _find_near_duplicate_lines(_find_candidate_lines(docs_df, lines_df))
        )
        if max_edits
        else exact_duplicates_df
    )


def _lines(docs_df: DataFrame) -> DataFrame:
    lines_df = docs_df.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines_df.filter(F.col("line").rlike(r"\S")).withColumn(
        "size", prevent_filter_pushdown(F.length("line"))
    )


def _half_line_blocking_keys() -> Column:
    """Build prefix and suffix blocking keys, first for lines of equal length, then for lines one character shorter."""
    keys = []
    for base_length in (F.col("size"), F.col("size") - 1):
        half_length = F.shiftright(base_length, 1)
        prefix = F.substring("line", 1, half_length)
        suffix = F.substring("line", F.col("size") - half_length + 1, half_length)
        keys += [
            F.xxhash64(base_length, F.lit("front"), prefix),
            F.xxhash64(base_length, F.lit("back"), suffix),
        ]
    return F.array(*keys)


def _find_candidate_lines(docs_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the first occurrence and text of each line that shares a blocking key with a different line."""
    keys_df = lines_df.select(
        "place", "digest", "check", F.posexplode("halves").alias("slot", "key")
    )
    is_shared = (F.min("digest") != F.max("digest")) & (F.min("slot") < 2)
    shared_keys_df = stored(
        keys_df.groupBy("key")
        .agg(is_shared.alias("differ"))
        .filter("differ")
        .select("key"),
        "line-halves",
    )
    matched_df = semi_join(
        prefilter_by_keys(keys_df, shared_keys_df, "key"), shared_keys_df, ["key"]
    )
    positions_df = (
        matched_df.groupBy("digest", "check")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )
    positions_df = stored(positions_df, "line-places")
    return stored(
        semi_join(
            _lines(prefilter_by_keys(docs_df, positions_df)),
            positions_df,
            ["doc_id", "line_no"],
        ),
        "line-suspects",
    )


def _find_near_duplicate_lines(candidates_df: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of candidates within edit distance 1 of an earlier candidate.

    Each intermediate row holds a line segment (``stretch``) and a hash of the rest of the line (``key``).
    ``base`` is the segment's length in the shorter line of a pair.
    """
    base_length = F.explode(F.array("size", F.col("size") - 1)).alias("base")
    segments_df = candidates_df.select(
        F.struct("doc_id", "line_no").alias("place"),
        F.col("line").alias("stretch"),
        base_length,
    )
    segments_df = segments_df.withColumn("key", F.xxhash64("base"))
    max_length = candidates_df.agg(F.max("size")).first()[0] or 0
    while max_length > _SHORT_SEGMENT_CHARS:
        subsegments_df = stored(_parts(segments_df), "line-parts")
        is_shared = (F.count("*") > 1) & F.bool_or(F.length("stretch") == F.col("base"))
        segments_df = semi_join(
            subsegments_df,
            subsegments_df.groupBy("key")
            .agg(is_shared.alias("shared"))
            .filter("shared"),
            ["key"],
        )
        max_length = -(-max_length // _SEGMENTS_PER_SPLIT)

    deletions_df = segments_df.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length("stretch")))
    )
    deletions_df = deletions_df.withColumn("deleted", F.explode(F.lit([0, 1]))).filter(
        "at + deleted <= length(stretch)"
    )
    variant_hash = F.xxhash64(
        "key",
        F.left("stretch", "at"),
        F.substr("stretch", F.col("at") + F.col("deleted") + 1),
    )
    variants_df = stored(
        deletions_df.select("place", "stretch", "key", variant_hash.alias("variant")),
        "line-variants",
    )
    shared_variants_df = variants_df.groupBy("variant").count().filter("count > 1")
    variants_df = prefilter_by_keys(variants_df, shared_variants_df, "variant")
    earliest_df = variants_df.groupBy("variant").agg(
        F.min(F.struct("place", "stretch", "key")).alias("first")
    )
    is_near_duplicate = "place > first.place AND key = first.key AND levenshtein(stretch, first.stretch) <= 1"
    return (
        lookup(variants_df, earliest_df, ["variant"], "inner")
        .filter(is_near_duplicate)
        .select("place.*")
        .distinct()
    )


def _parts(segments_df: DataFrame) -> DataFrame:
    """Split each segment into subsegments, each keyed by a hash of the rest of the line."""
    step = F.ceil(F.col("base") / _SEGMENTS_PER_SPLIT).cast("int")
    splits_df = segments_df.withColumns(
        {"step": step, "surplus": F.length("stretch") - F.col("base")}
    )
    splits_df = splits_df.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.col("base") - 1, "step"))
    )
    base_length = F.least("step", F.col("base") - F.col("at"))
    subsegment_length = base_length + F.col("surplus")
    key = F.xxhash64(
        "key",
        F.left("stretch", "at"),
        F.substr("stretch", F.col("at") + subsegment_length + 1),
    )
    subsegment = F.substring("stretch", F.col("at") + 1, subsegment_length)
    return splits_df.select(
        "place",
        subsegment.alias("stretch"),
        base_length.alias("base"),
        key.alias("key"),
    )
