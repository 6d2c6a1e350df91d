"""Helpers for building small corpora. All texts are synthetic test data."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "vé", "sha", "on", "di", "ül", "pra", "ne"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "ONE",
    "Éa ÉA éa İ K ß",
    "a b  c\x1cd\x85 e\x00f \U0001f600 g",
    "x" * 70_000,
    "again " * 30_000,
]


def generate_text(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Randomly replace, insert or delete words in a text."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [
            f"w{rng.randrange(10**9)}"
        ] * rng.randrange(2)
    return " ".join(words)


def words_of(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split a text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def make_documents(
    spark: SparkSession, texts: list[str | None], *extra_columns: str
) -> DataFrame:
    """Build documents with ids from 0, plus extra columns to test for column name collisions."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return docs.select("*", *[F.lit("extra").alias(name) for name in extra_columns])


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``: scalars for one column, tuples for several."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
