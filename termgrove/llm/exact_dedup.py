"""Exact deduplication with a two-pass Bloom filter.

Texts are equal when they agree after ASCII white space is removed; null counts as
empty.  Pass one sets bits for the hash of every text and keeps the bits that were
set at least twice.  Pass two tests each row against them: a row whose bits are not
all there is certainly unique and passes straight through; only the others are
shuffled and compared by SHA-256.

The filter grows with the rows.  Beyond ``FILTER_WORDS`` 64-bit words it is split: the
hashes are written in parts, and each part meets its own filter, which bounds the broadcast.
Copies are found on hashes alone; the documents themselves are not shuffled to drop them.

Of equal texts the row with the most code points stays, then the smallest ``doc_id``
(null last), then any one of fully repeated rows.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.words import SPACES, whole_text
from termgrove.session import checkpoint_table, new_work_dir
from termgrove.sources.corpus import drop_rows
from termgrove.sources.tables import ROW_FILE, ROW_INDEX, with_row_identity

FILTER_WORDS = 1 << 23
ROWS_PER_WORD = 4


def text_sha(text: Column) -> Column:
    return F.sha2(F.regexp_replace(text, SPACES, "").cast("binary"), 256)


def _bits(sha: Column) -> tuple[Column, Column]:
    """Two different bit positions (0 to 63) within a filter word."""
    h = F.xxhash64(sha, F.lit(1))
    first = F.pmod(h, F.lit(64)).cast("int")
    step = F.pmod(F.shiftright(h, 8), F.lit(63)).cast("int") + 1
    return first, F.pmod(first + step, F.lit(64))


def _one(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def _word(sha: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(sha), F.lit(words))


def repeated_bits(shas: DataFrame, words: int) -> DataFrame:
    """Filter words holding the bits set by two or more rows of ``shas`` (column ``sha``)."""
    twice = (
        shas.select(_word(F.col("sha"), words).alias("word"), F.explode(F.array(*_bits(F.col("sha")))).alias("bit"))
        .groupBy("word", "bit")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
    )
    return twice.groupBy("word").agg(F.bit_or(_one(F.col("bit"))).alias("bits"))


def _flag_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` (with ``sha``), written, plus ``maybe``: false only for texts that occur once."""
    spark, path = rows.sparkSession, new_work_dir(rows.sparkSession, "text-hashes")
    keys = checkpoint_table(rows, "text-hashes")
    count = keys.count()
    parts = max(1, math.ceil(count / (FILTER_WORDS * ROWS_PER_WORD)))
    if parts > 1:
        part = F.pmod(F.xxhash64("sha", F.lit(2)), F.lit(parts))
        keys.withColumn("part", part).write.partitionBy("part").parquet(path)
        keys = spark.read.parquet(path)
    words = max(64, count // parts // ROWS_PER_WORD)
    first, second = _bits(F.col("sha"))
    mask = _one(first).bitwiseOR(_one(second))
    found = F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False))

    def flag(own: DataFrame) -> DataFrame:
        bits = F.broadcast(repeated_bits(own, words))
        return own.withColumn("word", _word(F.col("sha"), words)).join(bits, "word", "left").withColumn("maybe", found).drop("word", "bits")

    return reduce(DataFrame.unionByName, [flag(keys.where(F.col("part") == p).drop("part") if parts > 1 else keys) for p in range(parts)])


def _compared(flagged: DataFrame, *row: str) -> DataFrame:
    """Rows that may have copies, with their group's size and its ``best`` row; ``row`` tells rows apart."""
    maybe = flagged.where("maybe")
    order = F.struct("chars", (-F.col("doc_id")).alias("id"), *row)
    groups = maybe.groupBy("sha").agg(F.count(F.lit(1)).alias("group_size"), F.max(order).alias("best"))
    return maybe.join(groups, "sha")


def _text_keys(docs: DataFrame, *row) -> DataFrame:
    return docs.select("doc_id", F.length(whole_text()).alias("chars"), text_sha(whole_text()).alias("sha"), *row)


def group_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the id of the row that stays, the group's size and the text's hash."""
    flagged = _flag_repeats(_text_keys(docs, F.monotonically_increasing_id().alias("row")))
    unique = flagged.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    compared = _compared(flagged, "row").select(
        "doc_id",
        (-F.col("best.id")).alias("keep_id"),
        "group_size",
        (F.col("best.row") == F.col("row")).alias("kept"),
        "sha",
    )
    return unique.unionByName(compared).withColumnRenamed("sha", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, with their columns unchanged."""
    rows = with_row_identity(docs)
    copies = _compared(_flag_repeats(_text_keys(rows, ROW_FILE, ROW_INDEX)), ROW_FILE, ROW_INDEX)
    stays = (F.col(f"best.{ROW_FILE}") == F.col(ROW_FILE)) & (F.col(f"best.{ROW_INDEX}") == F.col(ROW_INDEX))
    return drop_rows(rows, copies.where(~stays)).select(*docs.columns)
