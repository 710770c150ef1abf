"""Spelling corrections against plain edit distances over the whole vocabulary."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import model as M
from termgrove.operators import spelling
from termgrove.plans import searching


def distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def closest(word, df):
    found = [(distance(word, t), -n, t) for t, n in df.items() if abs(len(t) - len(word)) <= 2]
    found = [f for f in found if f[0] <= 2]
    return min(found) if found else None


def test_words_of_all_lengths(spark):
    rng = random.Random(7)
    letters = "abcé😀"

    def edited(word, times):
        for _ in range(times):
            i = rng.randrange(len(word) + 1)
            word = word[:i] + rng.choice(["", rng.choice(letters)]) + word[i + rng.randrange(2):]
        return word

    df = {"".join(rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 20, 23, 24, 25, 26, 27, 28, 30, 90]))): rng.randrange(1, 9) for _ in range(300)}
    words = {edited(t, rng.randrange(4)) for t in rng.sample(sorted(df), 200)} | {"", "z" * 40}
    want = {(w, best[2], best[0], -best[1]) for w in words if (best := closest(w, df))}
    long, longer = "x" * 29_998, "x" * 30_000
    table = spark.createDataFrame([(w,) for w in (*words, long)], "term string")
    got = spelling.closest_terms(table, spark.createDataFrame([*df.items(), (longer, 1)], "term string, df bigint"))
    want.add((long, longer, 2, 1))
    assert not {tuple(r) for r in got.collect()} ^ want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_suggest_spelling(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    df = Counter(t for t, _ in M.normalize(M.stemmed_index(folder)))
    asked = Counter(stem for _, q in M.log_queries(folder) if (a := M.analyze(q)) for stem in a[0])
    want = {(w, b[2], b[0], -b[1], n) for w, n in asked.items() if w not in df and (b := closest(w, df))}
    assert want and {tuple(r) for r in searching.suggest_spelling(spark, folder).collect()} == want
