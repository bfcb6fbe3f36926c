"""Helpers for building small test corpora. All text is synthetic."""

import random
from types import ModuleType

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablelore.cluster import reread
from tests.support import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_dataframe(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words of varying length, with periodic full stops to mimic sentences."""
    syllables = "ba de ki lo mu na per sol tri van wen zo".split()

    def make_word(position: int) -> str:
        word = "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 4))))
        return word + "." if position % 9 == 8 or position == num_words - 1 else word

    return [make_word(position) for position in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(40)}"
        ] * rng.randrange(2)
    return words


def record_table_row_counts(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType
) -> list[int]:
    """Patch ``module.reread`` and return a list that records each intermediate table's row count."""
    row_counts = []

    def reread_and_count(df: DataFrame) -> DataFrame:
        table = reread(df)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(module, "reread", reread_and_count)
    return row_counts
