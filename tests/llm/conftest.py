"""Small documents that each test builds, with the odd rows that real corpora have."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slice int, band long, copies string, kept string"
VOCABULARY = [f"{a}{b}" for a in "ba ce di fo gu ha je ki lo mu".split() for b in "ran sel tim von wux yab zed nip".split()]


def prose(seed: int, words: int) -> str:
    """Made-up sentences over several lines, the same for the same seed."""
    rng = random.Random(seed)
    out = []
    while words > 0:
        n = min(words, rng.randint(6, 14))
        out.append(" ".join(rng.choices(VOCABULARY, k=n)).capitalize() + rng.choice([". ", ".\n"]))
        words -= n
    return "".join(out).strip()


@pytest.fixture(scope="session")
def documents(spark):
    """Build ``documents`` rows from (id, text, source), with further columns whose names operators use themselves."""

    def build(rows):
        full = [(i, t, "en", s, None if t is None else len(t), 7, 7, "x", "y") for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def odd(documents):
    """Null id, text and source, empty and blank texts, repeated rows, one very long text and one very long word."""
    return documents([
        (1, None, "a"), (2, "", None), (3, " \t\n ", "a"), (4, prose(4, 80), "b"), (4, prose(4, 80), "b"),
        (5, prose(5, 60_000), "b"), (6, "x" * 50_000, None), (None, prose(6, 70), "a"), (7, prose(4, 80), "c"), (8, "é 😀 ok", "c"),
    ])
