"""Shared test data and pure-Python reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.sources.scratch import small_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Ünï cödé İ ΑΣ 😀 é 漢字\x1c\x00 <|endoftext|> it's 12.50",
    "again and again\nagain and again\n\n \nagain and again ",
    "x" * 3000,
    " ".join(f"word{i % 7001}" for i in range(30_000)),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return small_table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in names})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_words(text)]


def prose(seed: int, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(n_words)]


def smallest_reachable(
    nodes: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
