"""Generators for synthetic test text and document DataFrames."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.building import frame

SYLLABLES = {
    "north": "sk ø ild hav fj ør en sto rm ut gå".split(),
    "south": "la mi so ña re to ción pa ue do í".split(),
    "east": "пра во ли ко ст ень да мы же го ра".split(),
}
# Null, empty, blank, very short, unusual-whitespace and non-Latin texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "A b\x0bc\x0cd",
    "no\u00a0break 🙂",
    "\x00",
    "1 2 3",
    "字" * 9,
]


def words(seed: object, count: int, language: str = "south") -> list[str]:
    """Generate ``count`` synthetic words, ending a sentence at every twelfth word."""
    rng = random.Random(str(seed))
    generated = ("".join(rng.choices(SYLLABLES[language], k=4)) for _ in range(count))
    return [f"{word}." if i % 12 == 11 else word for i, word in enumerate(generated)]


def generate_text(seed: object, count: int = 120, language: str = "south") -> str:
    """Generate a single line of synthetic words."""
    return " ".join(words(seed, count, language))


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with new placeholder words."""
    indexed_words = enumerate(text.split())
    return " ".join(
        f"new{mark}-{i}" if i in positions else word for i, word in indexed_words
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential ids starting at 0."""
    return frame(spark, "doc_id bigint, text string", enumerate(texts))
