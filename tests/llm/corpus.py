"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from mastwatch.session import create_small_df

SYLLABLES = {
    "en": "th he in er an re on at ing tion wh ly".split(),
    "de": "sch ein ung ver ge be keit ü ß tz pf ach".split(),
    "ru": "ст но то на ен ов ни ра во ко".split(),
}
# Names that collide with the operators' own columns (ignoring case), plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "Score",
    "count",
    "kind",
    "contained",
    "rank",
    "group",
    "shard",
    "n_tokens",
    "a.b",
)


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    """Generate text from random pseudo-words. Texts with different seeds share no word 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with unique placeholders."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using brute force."""
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
