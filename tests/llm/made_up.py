"""Helpers for generating small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.sources.scratch import create_local_dataframe

# Names that the operators use for intermediate or output columns.
CLASHING_NAMES = (
    "anchor block bucket component_id content copies count host ids kept n_words part path position row score "
    "size spans stretch target weight _position _salt _slot"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï\u00a0cödé 😀 text\x00",
    "x" * 50_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(words: list[str], width: int) -> set[tuple]:
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def prose(rng: random.Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return words


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def corpus(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from `rows`, with extra columns to expose name collisions."""
    return with_clashing_columns(
        create_local_dataframe(spark, list(rows), schema).repartition(3)
    )
