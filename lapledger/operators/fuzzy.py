"""A fuzzy join that finds all string pairs within edit distance two, without a cross join.

Each candidate string is split into eight segments. Two edits affect at most two of them, so the other six
appear unchanged in any matching string. Both sides emit a hash signature for each pair of omitted
segments and are equi-joined on it. A signature covers three quarters of a name, so a common forename
or surname does not create a large block, and the number of signatures does not grow with string length.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.runtime import hash_repartition

MAX_EDITS = 2

_NUM_SEGMENTS = 8
_OMITTED_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), MAX_EDITS))

# An edit changes the length of its segment by at most one. Two edits in a single segment are
# covered by omitting it together with a neighbour, as only their combined length delta matters then.
_LENGTH_DELTAS = list(product((-1, 0, 1), repeat=MAX_EDITS))


def find_fuzzy_matches(
    queries: DataFrame, query_col: str, candidates: DataFrame, candidate_col: str
) -> DataFrame:
    """Return all pairs of ``query_col`` and ``candidate_col`` values within Levenshtein distance two.

    Both columns should hold distinct values. A query emits nine times as many signatures as a
    candidate, so pass the smaller side as ``queries``.
    """
    probes = _build_signatures(queries, query_col, _LENGTH_DELTAS)
    index = _build_signatures(candidates, candidate_col, [(0, 0)])
    # Force a sort-merge join: Spark estimates an exploded table's size from its input and could broadcast a large one.
    pairs = (
        probes.hint("merge")
        .join(index, "_signature")
        .select(query_col, candidate_col)
        .distinct()
    )
    return pairs.withColumn(
        "edit_distance", F.levenshtein(query_col, candidate_col, MAX_EDITS)
    ).filter("edit_distance >= 0")


def _build_signatures(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Hash the remaining text for each combination of omitted segment pair and length deltas."""
    omissions_sql = ", ".join(
        f"({first}, {second})" for first, second in _OMITTED_SEGMENT_PAIRS
    )
    deltas_sql = ", ".join(f"({first}, {second})" for first, second in length_deltas)
    variants = (
        hash_repartition(df.select(text_col), text_col)
        .selectExpr("*", f"inline(array({omissions_sql})) AS (_first, _second)")
        .selectExpr(
            "*", f"inline(array({deltas_sql})) AS (_first_growth, _second_growth)"
        )
    )
    first = F.col("_first")
    second = F.col("_second")
    first_delta = F.col("_first_growth")
    total_delta = first_delta + F.col("_second_growth")
    candidate_length = F.length(text_col) - total_delta

    def segment_start(segment: Column) -> Column:
        return (segment.cast("long") * candidate_length / _NUM_SEGMENTS).cast("int")

    def slice_text(begin: Column, end: Column) -> Column:
        return F.substring(text_col, begin + 1, end - begin)

    signature = F.xxhash64(
        candidate_length,
        first,
        second,
        slice_text(F.lit(0), segment_start(first)),
        slice_text(
            segment_start(first + 1) + first_delta, segment_start(second) + first_delta
        ),
        slice_text(segment_start(second + 1) + total_delta, F.length(text_col)),
    )
    return variants.filter(candidate_length >= 0).select(
        text_col, signature.alias("_signature")
    )
