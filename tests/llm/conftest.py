"""Small document tables with the odd rows that every corpus operator must take."""

from __future__ import annotations

import random

import pytest

# Extra columns, named like things that the operators compute themselves.
CLASHING = "size long, word string, row long, sha string, node long, rank double, copies long, n_words long, s string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents numbered from 0 with the given texts and optional languages and sources."""

    def make(texts, langs=None, sources=None, first=0):
        rows = [
            (first + i, t, langs and langs[i], sources and sources[i], None if t is None else len(t), 7, "w", 7, "s", 7, 0.5, 7, 7, "s")
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {CLASHING}").repartition(4)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up texts over a small vocabulary."""

    def write(count: int, words: int, seed: int = 0, vocabulary: int = 300) -> list[str]:
        rng = random.Random(seed)
        return [" ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(rng.randint(1, words))) for _ in range(count)]

    return write
