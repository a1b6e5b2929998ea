"""Secret scanning with a trigram inverted index, using only built-in DataFrame functions.

Each rule's regex is converted to a Boolean trigram query, which is evaluated as intersections and unions of posting
lists. The regex then runs only on the candidate documents. Rules with no required trigrams fall back to a full scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapledger.functions.columns import prevent_filter_pushdown
from lapledger.llm.corpus import select_id_and_text, stored, join_doc_results
from lapledger.llm.trigram_queries import MATCH_ALL, TrigramQuery, required_trigrams

# Each shard covers 2 ** _SHARD_BITS consecutive ids, so posting lists stay short even for a trigram in every document.
_SHARD_BITS = 12
# Offsets are summed in chunks of this many matches to keep texts with many matches cheap to process.
_PREFIX_SUM_STRIDE = 256


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    ``pattern`` must not produce empty matches. A match whose capture ``group`` has fewer than ``min_length``
    characters is dropped, but still consumes the matched text.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


# Generic secret patterns.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, min_length=6, group=2),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Well-known key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule(
        "prefixed_token", r"(?<!\w)(?:gh[opsu]_|xox[abp]-|[rs]k_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Scan for secrets, returning ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``) for each row of ``docs``.

    Spans cover the full match, use zero-based code point offsets with an exclusive end, and are sorted by start
    and then by rule. Null or empty texts have no spans. Rows with duplicate ids are each verified against their
    own text. Rows with a null id cannot be indexed, so they are scanned with every rule.

    ``index`` is a materialized :func:`build_trigram_index` result for the same documents and must cover the rules'
    trigrams. If omitted, an index is built for just those trigrams.
    """
    docs = select_id_and_text(docs)
    queries = {
        rule_id: required_trigrams(rule.pattern) for rule_id, rule in enumerate(rules)
    }
    queries = {
        rule_id: query for rule_id, query in queries.items() if query != MATCH_ALL
    }
    if queries:
        trigrams = sorted(
            frozenset().union(*(query.trigrams for query in queries.values()))
        )
        postings = (
            build_trigram_index(docs, trigrams)
            if index is None
            else index.filter(F.col("trigram").isin(trigrams))
        )
        docs = join_doc_results(
            docs, stored(_find_candidate_docs(postings, queries), "secret-candidates")
        )

    rule_spans = []
    for rule_id, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("rules", rule_id) | F.isnull("doc_id")
            if rule_id in queries
            else F.lit(True)
        )
        rule_spans.append(
            F.when(
                is_candidate & F.col("text").rlike(rule.pattern),
                _find_rule_spans(rule, rule_id),
            )
        )
    sorted_spans = F.sort_array(F.flatten(F.array_compact(F.array(*rule_spans))))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.select("doc_id", prevent_filter_pushdown(spans).alias("spans"))


def build_trigram_index(
    docs: DataFrame, trigrams: Iterable[str] | None = None
) -> DataFrame:
    """Build posting lists (``doc_ids``) per ``trigram`` and ``shard``. Indexes all ASCII trigrams by default."""
    lowercase_bytes = prevent_filter_pushdown(F.lower("text").cast("binary"))
    texts = (
        select_id_and_text(docs)
        .filter("doc_id IS NOT NULL")
        .select("doc_id", lowercase_bytes.alias("bytes"))
    )
    # Slicing binary takes constant time, whereas slicing a string scans it from the start.
    positions = texts.select(
        "*",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("bytes") - 2, F.lit(1)))),
    )
    doc_trigrams = positions.select(
        "doc_id", F.substring("bytes", F.col("col"), 3).cast("string").alias("trigram")
    )
    should_index = (
        F.col("trigram").rlike(r"\p{ASCII}{3}")
        if trigrams is None
        else F.col("trigram").isin(list(trigrams))
    )
    by_shard = doc_trigrams.filter(should_index).groupBy(
        "trigram", F.shiftright("doc_id", _SHARD_BITS).alias("shard")
    )
    return by_shard.agg(F.sort_array(F.collect_set("doc_id")).alias("doc_ids"))


def _find_candidate_docs(
    postings: DataFrame, queries: dict[int, TrigramQuery]
) -> DataFrame:
    """Return the documents that match at least one query, with the matching rule ids in ``rules``."""
    posting_lists = F.map_from_entries(F.collect_list(F.struct("trigram", "doc_ids")))
    shards = postings.groupBy("shard").agg(posting_lists.alias("lists"))
    results = [
        F.struct(F.lit(rule_id).alias("rule"), _evaluate_query(query).alias("ids"))
        for rule_id, query in queries.items()
    ]
    hits = shards.select(F.inline(F.array(*results))).select(
        "rule", F.explode("ids").alias("doc_id")
    )
    return hits.groupBy("doc_id").agg(F.collect_set("rule").alias("rules"))


def _evaluate_query(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return F.coalesce(F.try_element_at("lists", F.lit(query)), F.array())
    return reduce(
        F.array_intersect if query.needs_all else F.array_union,
        map(_evaluate_query, query.terms),
    )


def _find_rule_spans(rule: SecretRule, rule_id: int) -> Column:
    """Return the spans matched by one rule. End offsets are the cumulative sum of gap and match lengths."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def locate_matches(match_array: Column) -> Column:
        ends = _prefix_sums(
            F.transform(
                match_array,
                lambda match: F.length(match["gap"]) + F.length(match["whole"]),
            )
        )
        return F.zip_with(match_array, ends, build_span)

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match["whole"]),
            "rule": F.lit(rule_id),
            "kind": F.lit(rule.kind),
            "end": end,
        }
        is_long_enough = F.length(match["secret"]) >= rule.min_length
        return F.when(
            is_long_enough,
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    return F.array_compact(_bind_once(matches, locate_matches))


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of an integer array, in chunks because each append copies the array."""

    def accumulate_from(start: Column, increments: Column) -> Column:
        initial = F.array(start).cast("array<int>")
        return F.aggregate(
            increments,
            initial,
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_chunks(array: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(array), F.lit(_PREFIX_SUM_STRIDE)),
            lambda pos: F.slice(array, pos, _PREFIX_SUM_STRIDE),
        )

    def accumulate_chunks(chunks: Column) -> Column:
        starts = accumulate_from(
            F.lit(0),
            F.transform(
                chunks,
                lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: acc + x),
            ),
        )
        chunk_sums = F.zip_with(
            chunks,
            starts,
            lambda chunk, start: F.slice(
                accumulate_from(start, chunk), 2, _PREFIX_SUM_STRIDE
            ),
        )
        return F.flatten(F.array_compact(chunk_sums))

    return _bind_once(_bind_once(values, split_into_chunks), accumulate_chunks)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]
