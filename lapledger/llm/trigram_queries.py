"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012): each subexpression is described
either by a small set of exact matches, or by a Boolean query over trigrams. It may produce false positives, but no
false negatives. Trigrams are lowercase ASCII, so one index serves case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from re import _parser as syntax

_MAX_STRINGS = 16
# Syntax that both Python and Spark's Java regex engine accept, but interpret differently.
_JAVA_ONLY_SYNTAX = re.compile(
    r"\\[v0]|\[\^?\]?(?:\\.|[^\]\\])*?(?:\[|&&)|\(\?[a-z]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR query over ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    @property
    def trigrams(self) -> frozenset[str]:
        return frozenset().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )


MATCH_ALL = TrigramQuery(True, frozenset())

_MatchInfo = frozenset[str] | TrigramQuery


def required_trigrams(pattern: str) -> TrigramQuery:
    """Return a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if none can be derived."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern)
    except (re.error, Warning):
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate the nodes' exact matches, falling back to trigram queries if they are unknown or too numerous."""
    strings, conjuncts = frozenset({""}), []
    for node in nodes:
        match_info = _analyze_node(*node)
        if isinstance(match_info, TrigramQuery):
            conjuncts += [strings, match_info]
            strings = frozenset({""})
        elif len(strings) * len(match_info) > _MAX_STRINGS:
            conjuncts.append(strings)
            strings = match_info
        else:
            strings = frozenset(map("".join, product(strings, match_info)))
    return _all_of(map(_as_query, [*conjuncts, strings])) if conjuncts else strings


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if not any(isinstance(branch, TrigramQuery) for branch in branches):
        if len(strings := frozenset().union(*branches)) <= _MAX_STRINGS:
            return strings
    return _any_of(map(_as_query, branches))


def _analyze_node(opcode: object, value) -> _MatchInfo:
    if opcode is syntax.LITERAL and value < 128:
        return frozenset({chr(value).lower()})
    if opcode is syntax.RANGE and value[1] - value[0] < _MAX_STRINGS:
        return _analyze_alternation(
            [
                _analyze_node(syntax.LITERAL, codepoint)
                for codepoint in range(value[0], value[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in value])
    if opcode is syntax.BRANCH:
        return _analyze_alternation([_analyze_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return frozenset({""})
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_alternation([frozenset({""}), _analyze_sequence(body)])
        if min_repeats:
            return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
    return MATCH_ALL
