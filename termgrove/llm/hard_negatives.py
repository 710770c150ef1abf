"""Hard negatives for contrastive training: close vectors of another label.

Components are scaled and rounded down to integers, and a row's score for an anchor is
their exact inner product.  Scores come from tables instead of multiplications: for every
eight dimensions of an anchor the sums of all 256 subsets are computed once; each row
stores its components as bit planes, so one byte of a plane picks one sum, and the planes'
sums are shifted and added.

Anchors are taken in passes of at most about ``ANCHORS_PER_PASS``, which bounds what is
broadcast; every pass reads all rows twice, for the positives and for the negatives, and
each task keeps only the best of its rows per anchor.

Rows with a null id, label or vector, with a null or non-finite component, or with a component
whose scaled size reaches 2**24 take no part.  Shorter vectors count as filled up with zeros.
Fully repeated rows count once; rows that share only their id are separate, but never
compared with each other.  Ties go to the smaller id.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.operators.stats import top_n_per_group
from termgrove.session import checkpoint_table

LARGEST = 1 << 24
ANCHORS_PER_PASS = 16_384
ANCHORS_PER_TABLE = 128
ROWS_AT_ONCE = 4096
ROWS_PER_TASK = 50_000
NONE = -(1 << 62)

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bytes (row, plane, group of eight dimensions) of integers in two's complement."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(packed.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", bits, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """(group, anchor, 256): the sum of every subset of eight dimensions."""
    count, dims = anchors.shape
    sums = np.zeros((dims // 8, count, 256), dtype=np.int64)
    for i in range(8):
        sums[:, :, 1 << i : 2 << i] = sums[:, :, : 1 << i] + anchors[:, i::8].T[:, :, None]
    return sums


def exact_scores(sums: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Inner products (anchor, row) by table lookups, from the sign plane down."""
    scores = np.zeros((sums.shape[1], len(packed)), dtype=sums.dtype)
    last = packed.shape[1] - 1
    for plane in range(last, -1, -1):
        scores <<= 1
        for group, table in enumerate(sums):
            picked = table.take(packed[:, plane, group], axis=1)
            scores += -picked if plane == last else picked
    return scores


class Best:
    """The ``k`` best (score, id) per slot so far, by score descending, then id."""

    def __init__(self, slots: int, k: int):
        self.scores, self.ids = np.full((slots, k), NONE), np.zeros((slots, k), dtype=np.int64)

    def add(self, slots: slice, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores (slot, row) where ``allowed``; ``ids`` must be ascending."""
        k, rows = self.scores.shape[1], len(ids)
        # Score and place in one number, so that one partial sort settles ties by id.
        keys = np.where(allowed, scores.astype(np.int64) * rows + (rows - 1 - np.arange(rows)), NONE)
        if rows > k:
            keys = np.partition(keys, rows - k, axis=1)[:, rows - k :]
        new = np.where(keys == NONE, NONE, keys // rows)
        scores = np.concatenate([self.scores[slots], new], axis=1)
        ids = np.concatenate([self.ids[slots], ids[rows - 1 - keys % rows]], axis=1)
        order = np.lexsort((ids, -scores))[:, :k]
        self.scores[slots], self.ids[slots] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def frame(self) -> pd.DataFrame:
        slot, place = np.nonzero(self.scores != NONE)
        return pd.DataFrame({"slot": slot, "score": self.scores[slot, place], "id": self.ids[slot, place]})


def _scored_blocks(batches, anchors: dict):
    """(slice of anchors, scores, may be compared, same label, ids) for blocks of rows and anchors."""
    planes, width = anchors["packed"].shape[1:]
    vectors = unpack_planes(anchors["packed"])
    largest = int(np.abs(vectors).max(initial=1)) << (planes - 1)
    at_once = max(1, min(ROWS_AT_ONCE, (1 << 61) // (largest * width * 8)))
    kind = np.int32 if largest * width * 8 < 1 << 31 else np.int64
    starts = range(0, len(vectors), ANCHORS_PER_TABLE)
    slices = [slice(i, min(i + ANCHORS_PER_TABLE, len(vectors))) for i in starts]
    for batch in batches:
        batch = batch.sort_values("vec_id")
        ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
        packed = np.frombuffer(b"".join(batch["planes"]), dtype=np.uint8).reshape(-1, planes, width)
        for part in slices:
            sums = subset_sums(vectors[part]).astype(kind)
            for i in range(0, len(ids), at_once):
                rows = slice(i, i + at_once)
                yield (part, exact_scores(sums, packed[rows]), anchors["ids"][part, None] != ids[rows],
                       anchors["labels"][part, None] == labels[rows], ids[rows])


def _find_positives(anchors, k: int):
    def find(batches):
        best = Best(len(anchors.value["ids"]), k)
        for part, scores, other, same, ids in _scored_blocks(batches, anchors.value):
            best.add(part, scores, other & same, ids)
        yield best.frame()
    return find


def _find_negatives(anchors, limits, k: int, low: int, high: int):
    """``limits``: the positives' scores (anchor, place), ``NONE`` where there is none."""
    def find(batches):
        limit = limits.value
        best = [Best(len(limit), k) for _ in range(limit.shape[1])]
        for part, scores, other, same, ids in _scored_blocks(batches, anchors.value):
            hundredfold, other = 100 * scores.astype(np.int64), other & ~same
            for place, kept in enumerate(best):
                score = limit[part, place, None]
                known = np.where(score == NONE, 0, score)
                kept.add(part, scores, other & (score != NONE) & (low * known <= hundredfold) & (hundredfold <= high * known), ids)
        for place, kept in enumerate(best):
            yield kept.frame().assign(place=place + 1)
    return find


def _packer(planes: int, width: int):
    def pack(batches):
        for batch in batches:
            values = np.zeros((len(batch), width * 8), dtype=np.int64)
            for row, vector in zip(values, batch["vector"]):
                row[: len(vector)] = vector
            yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "planes": [p.tobytes() for p in pack_planes(values, planes)]})
    return pack


def pack_vectors(vectors: DataFrame, scale: int, vector_col: str) -> tuple[DataFrame, int, int]:
    """Usable rows as (vec_id, label, planes), with the number of planes and of groups of eight dimensions."""
    # Not-a-number compares as larger than every number, so one comparison drops all that is not finite.
    scaled = F.transform(vector_col, lambda x: x.cast("double") * scale)
    small = F.forall("vector", lambda x: F.coalesce(F.abs(x) < LARGEST - 1, F.lit(False)))
    usable = (
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & small)
        .select("vec_id", "label", F.transform("vector", lambda x: F.floor(x)).alias("vector"))
    )
    sizes = usable.agg(F.max(F.size("vector")).alias("dims"), F.max(F.array_max(F.transform("vector", lambda x: F.abs(x)))).alias("largest")).first()
    planes, width = int(sizes["largest"] or 0).bit_length() + 1, max(1, math.ceil((sizes["dims"] or 0) / 8))
    packed = usable.mapInPandas(_packer(planes, width), "vec_id long, label long, planes binary")
    return checkpoint_table(packed.distinct(), "bit-planes"), planes, width


def mine_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   scale: int = 256, vector_col: str = "embedding", anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """Per anchor and positive the best negatives: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``anchors`` is a condition on ``vec_id`` and ``label``.  An anchor's positives are its
    ``positives`` best rows of the same label.  A negative has another label and a score
    from ``low`` to ``high`` percent of the positive's.
    """
    spark = vectors.sparkSession
    rows, planes, width = pack_vectors(vectors, scale, vector_col)
    chosen = rows.where(anchors)
    passes = math.ceil(chosen.count() / anchors_per_pass)
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))
    results = [spark.createDataFrame([], RESULT)]
    for number in range(passes):
        now = chosen.where(F.pmod(F.xxhash64("vec_id", "planes"), F.lit(passes)) == number).collect()
        if not now:
            continue
        packed = np.frombuffer(b"".join(r["planes"] for r in now), dtype=np.uint8).reshape(-1, planes, width)
        ids = np.array([r["vec_id"] for r in now])
        shared = spark.sparkContext.broadcast({"ids": ids, "labels": np.array([r["label"] for r in now]), "packed": packed})
        spread = rows.repartition(tasks)
        found = spread.mapInPandas(_find_positives(shared, positives), "slot long, score long, id long")
        best = top_n_per_group(found, ["slot"], [F.col("score").desc(), F.col("id")], positives).collect()
        limits = np.full((len(ids), positives), NONE)
        for r in best:
            limits[r["slot"], r["rank"] - 1] = r["score"]
        pairs = spark.createDataFrame([(r["slot"], r["rank"], int(ids[r["slot"]]), r["id"], r["score"]) for r in best],
                                      "slot long, place long, anchor_id long, positive_id long, positive_score long")
        found = spread.mapInPandas(_find_negatives(shared, spark.sparkContext.broadcast(limits), negatives, low, high),
                                   "slot long, score long, id long, place long")
        best = top_n_per_group(found, ["slot", "place"], [F.col("score").desc(), F.col("id")], negatives)
        named = best.join(pairs, ["slot", "place"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        results.append(checkpoint_table(named, "hard-negatives"))
    return reduce(DataFrame.unionByName, results)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
