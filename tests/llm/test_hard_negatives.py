"""Hard negatives against plain inner products over all pairs."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from termgrove.llm import hard_negatives as H

INF, NAN = float("inf"), float("nan")
ODD = [(None, 1, [0.5] * 9), (900, None, [0.5] * 9), (901, 1, None), (902, 1, [0.5, None]), (903, 1, [NAN]), (904, 2, [-INF]), (905, 2, [1e30]),
       (906, 1, []), (910, 2, [0.5]), (911, 1, [0.25, 0.25]), (911, 1, [0.25, 0.25]), (911, 2, [0.5, 0.5])]


def mined(rows, is_anchor, positives=5, negatives=5):
    """Every pair scored with Python integers."""
    kept = set()
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) and abs(x) < 60_000 for x in vector):
            kept.add((i, label, tuple(math.floor(256 * float(x)) for x in vector)))
    out = []
    for i, label, vector in kept:
        if is_anchor(i):
            scored = sorted((-sum(a * b for a, b in zip(vector, v)), j, other) for j, other, v in kept if j != i)
            for p, j, _ in [s for s in scored if s[2] == label][:positives]:
                close = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p]
                out += [(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(close[:negatives], 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame([(*r, 7, "x") for r in rows], "vec_id long, label int, embedding array<float>, score long, slot string").repartition(3)


def vectors(count, dims, seed, distinct=10**9):
    rng = random.Random(seed)
    pool = [[float(np.float32(rng.gauss(0.1, 0.4))) for _ in range(dims)] for _ in range(min(count, distinct))]
    return [(i, rng.randrange(3), rng.choice(pool) if distinct < count else pool[i]) for i in range(count)]


@pytest.mark.parametrize("rows, per_pass", [
    (vectors(400, 20, 1) + ODD, 10_000),
    (vectors(400, 8, 2) + ODD, 15),
    (vectors(300, 5, 3, distinct=4), 10_000),
    (vectors(3, 4, 4), 10_000),
])
def test_equals_plain_inner_products(spark, monkeypatch, rows, per_pass):
    monkeypatch.setattr(H, "ROWS_AT_ONCE", 64)
    monkeypatch.setattr(H, "ANCHORS_PER_TABLE", 16)
    got = H.mine_negatives(table(spark, rows), F.col("vec_id") % 10 == 0, anchors_per_pass=per_pass)
    want = mined(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want
    assert len(rows) < 10 or want


def test_no_usable_rows(spark):
    for rows in ([], ODD[:6]):
        assert H.mine_negatives(table(spark, rows), F.lit(True)).count() == 0


def test_lookups_give_the_inner_product():
    rng = np.random.default_rng(5)
    for largest in (1, 200, 2**23):
        a, b = (rng.integers(-largest, largest + 1, (50, 24)) for _ in range(2))
        packed = H.pack_planes(b, int(largest).bit_length() + 1)
        assert (H.unpack_planes(packed) == b).all()
        assert (H.exact_scores(H.subset_sums(a), packed) == a @ b.T).all()
