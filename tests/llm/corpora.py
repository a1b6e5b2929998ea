"""Synthetic texts and DataFrames for the corpus operator tests."""

from __future__ import annotations

import base64
import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.bpe import DEFAULT_RANK_FILE
from tests.support import table

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "doc line size key digest node cell root score rank spans rules kept block prefix count col toxic unwanted "
    "n_shingles n_removed token_ids vector _word _bits odd.name"
).split()

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo".split()


def make_words(seed: int, count: int) -> list[str]:
    """Generate synthetic words deterministically from the seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(seed: int, word_count: int) -> str:
    return " ".join(make_words(seed, word_count))


def replace_random_words(text: str, count: int, seed: int) -> str:
    """Return the text with `count` randomly chosen words replaced."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), count):
        words[i] = f"new{seed}at{i}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a (doc_id, text) DataFrame of up to three partitions, with extra columns to expose name collisions."""
    return with_clashing_columns(
        table(spark, "doc_id bigint, text string", rows)
    ).coalesce(3)


@cache
def ranks() -> dict[bytes, int]:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@cache
def _encoding() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


def expected_ids(text: str | None) -> list[int]:
    """Return the reference token IDs from tiktoken."""
    return _encoding().encode_ordinary(text or "")
