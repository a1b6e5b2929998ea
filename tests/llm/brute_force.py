"""Brute-force reference implementations of the corpus operators, for small inputs."""

import os
import re
from collections import Counter
from itertools import combinations

from lapledger.llm.secret_scan import DEFAULT_RULES


def find_near_duplicate_groups(rows):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((groups[a], groups[b]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), groups[doc_id], doc_id == groups[doc_id])
        for doc_id in sorted(shingles)
    ]


def remove_repeated_substrings(rows, min_length):
    texts = {doc_id: text.encode() for doc_id, text in rows}
    counts = Counter(
        text[i : i + min_length]
        for text in texts.values()
        for i in range(len(text) - min_length + 1)
    )
    for doc_id, text in sorted(texts.items()):
        repeat_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[text[i : i + min_length]] > 1:
                repeat_mask[i : i + min_length] = b"\1" * min_length
        spans = list(re.finditer(b"\1+", repeat_mask))
        remaining = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), [span.start() for span in spans], [
            span.end() for span in spans
        ], remaining


def within_one_edit(left, right):
    prefix_length = len(os.path.commonprefix([left, right]))
    return any(
        left[prefix_length + a :] == right[prefix_length + b :]
        for a, b in ((0, 1), (1, 0), (1, 1))
    )


def repeated_lines(rows, min_fuzzy_chars):
    lines = sorted(
        (doc_id, line_no, line)
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
        if line.strip()
    )
    return [
        (doc_id, line_no)
        for i, (doc_id, line_no, line) in enumerate(lines)
        if any(
            line == earlier
            or min(len(line), len(earlier)) >= min_fuzzy_chars
            and within_one_edit(line, earlier)
            for *_, earlier in lines[:i]
        )
    ]


def find_secret_spans(text, rules=DEFAULT_RULES):
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]
