"""String helpers for trimming, handling null markers and normalizing names into join keys."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapledger.functions.columns import as_column

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel that the keyed source uses for null strings.
NULL_MARKER = "\\N"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` ignores."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract ``group`` (the whole match by default) from the first match of ``pattern``, or null if there is none."""
    # regexp_substr is equivalent, but expands to an expression that evaluates the regex twice.
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def spelled(text: Column | str, pattern: str) -> Column:
    """Extract group 1 if ``pattern`` matches the full text, ignoring surrounding whitespace; otherwise return null."""
    return regexp_extract_or_null(
        text, rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z", 1
    )


def null_if_marker(
    text: Column | str, markers: Sequence[str] = (NULL_MARKER,)
) -> Column:
    """Replace missing-value markers with null."""
    text = as_column(text)
    return F.when(~text.isin(*markers), text)


def full_name(
    forename: Column | str = "forename", surname: Column | str = "surname"
) -> Column:
    """Concatenate forename and surname with a space. Return null if either is null, so partial names never match."""
    return F.concat(forename, F.lit(" "), surname)


def strip_phrase(text: Column | str, phrase: str) -> Column:
    """Remove all case-insensitive occurrences of ``phrase`` and trim the result."""
    return trimmed(F.regexp_replace(text, rf"(?iu)\Q{phrase}\E", ""))


def light_key(name: Column | str) -> Column:
    """Lowercase and trim a name for use as a join key, preserving internal spaces and accents."""
    return trimmed(F.lower(name))


def folded_key(name: Column | str) -> Column:
    """Apply :func:`light_key` and strip accents. Non-decomposable letters, such as o-slash and sharp s, are kept."""
    return _normalize_and_strip(light_key(name), _combining_marks_pattern())


def ascii_key(name: Column | str) -> Column:
    """Apply :func:`light_key` and reduce to ASCII, dropping accents and letters such as o-slash and sharp s."""
    return _normalize_and_strip(light_key(name), r"[^\x00-\x7F]")


def _normalize_and_strip(text: Column, strip_pattern: str) -> Column:
    """Apply NFKD normalization and remove characters matching ``strip_pattern``. ASCII text skips both steps.

    Spark has no Unicode normalization function, so this calls the ICU library it bundles for collations.
    """
    decomposed = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), text, F.lit(True)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(
        has_non_ascii, F.regexp_replace(decomposed, strip_pattern, "")
    ).otherwise(text)


@cache
def _combining_marks_pattern() -> str:
    """Build a regex character class of all code points with a non-zero combining class."""
    ranges = []
    for is_combining, group in groupby(
        range(sys.maxunicode + 1), lambda cp: unicodedata.combining(chr(cp)) > 0
    ):
        if is_combining:
            code_points = list(group)
            ranges.append(rf"\x{{{code_points[0]:x}}}-\x{{{code_points[-1]:x}}}")
    return f"[{''.join(ranges)}]"
