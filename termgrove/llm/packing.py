"""Packing documents into token sequences with certified best-fit decreasing.

Documents are encoded, closed with an end token and cut to pieces of at most one
sequence.  Pieces are dealt at random into groups of bounded size.  Each group is
packed by best-fit decreasing, and dual feasible functions give a lower bound on the
sequences that its pieces need.  A group that meets its bound is certified and done.
Groups with a gap keep their full sequences and exchange the documents of the others:
those are dealt anew and packed again, for a few rounds.

Null texts are empty and still take their end token.  Repeated rows are packed as often
as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.llm.bpe import encoder
from termgrove.llm.words import whole_text
from termgrove.session import checkpoint_table

END_TOKEN = 2
CAPACITY = 1024
GROUP_PIECES = 20_000
ROUNDS = 3


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Piece lengths of a document: all full but the first."""
    first = total % capacity or capacity
    return [first] + [capacity] * ((total - first) // capacity)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """doc_id, piece, start, length and the CRC-32 of the piece's ids (little-endian, 32 bits each)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_path)
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = bpe.encode(text) + end
                at = 0
                for i, n in enumerate(cut_lengths(len(ids) // 4, capacity)):
                    rows.append(row)
                    piece.append(i)
                    start.append(at)
                    length.append(n)
                    crc.append(zlib.crc32(ids[4 * at : 4 * (at + n)]))
                    at += n
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(rows, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select("doc_id", whole_text().alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that pieces of these lengths need at least.

    For each threshold, a dual feasible function counts pieces that leave less than the
    threshold free as whole sequences and drops pieces below it.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, total[t - 1], 0)
    large = number[-1] - number[capacity - t]
    middle = total[capacity - t] - below
    return int((large + -(-middle // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: per piece its sequence and offset, and per sequence the free space."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free space
    free: list[int] = []
    spaces = 0  # bit i is set while some sequence has i free
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = spaces >> need
        if fitting:
            space = need + (fitting & -fitting).bit_length() - 1
            at = open_at[space].pop()
            if not open_at[space]:
                spaces &= ~(1 << space)
        else:
            space, at = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = at, capacity - space
        free[at] = space - need
        if free[at]:
            open_at[free[at]].append(at)
            spaces |= 1 << free[at]
    return sequence, offset, np.array(free, np.int64)


def _pack_groups(items: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        certified = len(free) <= lower_bound(lengths, capacity)
        group["sequence_id"] = sequence + (int(group["dealt"].iloc[0]) << 24) + (turn << 58)
        group["offset"] = offset
        group["certified"] = certified
        group["done"] = certified | (free[sequence] == 0)
        return group

    columns = ["row", "length"]
    dealt = items.select(*columns, F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)).alias("dealt"))
    return dealt.groupBy("dealt").applyInPandas(
        pack, "row bigint, length bigint, dealt bigint, sequence_id bigint, offset bigint, certified boolean, done boolean"
    )


def pack(pieces: DataFrame, capacity: int = CAPACITY, rounds: int = ROUNDS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with sequence_id, offset and whether the piece's group met its lower bound."""
    table = checkpoint_table(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    items = table.where(F.col("length") < capacity)
    placed, left, before = [], items.count(), None
    for turn in range(1, rounds + 1):
        if not left:
            break
        packed = checkpoint_table(_pack_groups(items, -(-left // group_pieces), turn, capacity), "packed")
        sequences = packed.groupBy("done").agg(F.countDistinct("sequence_id").alias("sequences"), F.count("*").alias("pieces"))
        found = {r["done"]: r for r in sequences.collect()}
        if before is not None and sum(r["sequences"] for r in found.values()) > before[1]:
            placed.append(before[0])  # dealing anew took more sequences: the earlier packing stands
            break
        if False not in found or turn == rounds:
            placed.append(packed)
            break
        placed.append(packed.where("done"))
        items, left = packed.where("not done"), found[False]["pieces"]
        before = items, found[False]["sequences"]
    full = table.where(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("row"), "offset": F.lit(0).cast("long"), "certified": F.lit(True)}
    )
    if not placed:
        return full.drop("row")
    places = reduce(DataFrame.unionByName, placed).select("row", "sequence_id", "offset", "certified")
    return table.where(F.col("length") < capacity).join(places, "row").unionByName(full).drop("row")
