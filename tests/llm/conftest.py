"""Document rows that the tests build themselves, with the odd cases every operator must accept."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id string"


def prose(rng: random.Random, words: int) -> str:
    """Made-up words from a small set of syllables."""
    return " ".join("".join(rng.choices(["ba", "do", "ki", "lu", "mer", "tan", "vo"], k=rng.randint(1, 3)))
                    for _ in range(words))


def rows(texts):
    """Document rows with ids from 0 and two extra columns whose names operators use inside."""
    return [(i, t, "en", "s", None if t is None else len(t), "x", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty and blank texts, ties, copies, one very long text and one without spaces (all made up)."""
    rng = random.Random(5)
    base = prose(rng, 60)
    return [None, "", " \n\t", "a", base, base, base + " end", "É ü ß \U0001f600", "x" * 30000,
            prose(rng, 30000), "\n".join([base] * 3), prose(rng, 40), "Line one is long enough here\nshort\n", "\x00 nul",
            "one<|endoftext|> two <|endoftext|><|endoftext"]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts, with one row stored twice and one without an id."""
    built = rows(odd_texts)
    return spark.createDataFrame([*built, built[4], (None, "no id at all", None, None, None, None, None)], SCHEMA)
