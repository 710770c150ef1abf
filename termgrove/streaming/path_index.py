"""A path-keyed index kept current as new file versions are listed, batch by batch.

Store layout under one folder (all Parquet, one sub-folder per batch):

* ``versions/batch_id=N``: the file versions that batch N made current,
  ``(path, file_id, modified_at)``; a version is accepted only when it is newer
  (by ``modified_at``, then ``file_id``) than every version stored before N.
* ``postings/batch_id=N``: the postings ``(term, path, doc, tf, file_id)`` of
  those versions.

The current index is the postings of each path's newest stored version, so an
older version listed late never wins and a newer empty file removes the path's
terms.  A batch reads only batches before it and overwrites its own folders, so
re-running batch N (after a stop, or on purpose) gives the same store: progress
recorded by the caller (a streaming checkpoint or :class:`BatchLog`) plus this
rule make every listing row count exactly once.

Only narrow columns are aggregated to choose versions; the file bytes are tokenised
where they are read, and the counted terms meet the winning ``(path, file_id)``.  Identical copies of one listing row are counted once by dividing
by the number of copies, which avoids shuffling the bytes to de-duplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from termgrove.functions.stemming import stem_column
from termgrove.functions.text import base_name, decode_utf8_lenient
from termgrove.operators.postings import STEMMED, Profile, token_stream
from termgrove.session import broadcast_if_bounded, write_table

VERSION_COLUMNS = ("path", "file_id", "modified_at")


def _read_partitioned(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    if "batch_id" not in df.columns:
        return None
    return df if before is None else df.where(F.col("batch_id") < before)


def stored_versions(spark: SparkSession, store: str, before: int | None = None) -> DataFrame | None:
    """Newest stored version per path: (path, file_id, modified_at), from batches before ``before``."""
    v = _read_partitioned(spark, store + "/versions", before)
    if v is None:
        return None
    best = v.groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("v"))
    return best.select("path", F.col("v.file_id").alias("file_id"), F.col("v.modified_at").alias("modified_at"))


def upsert_batch(batch: DataFrame, batch_id: int, store: str, profile: Profile = STEMMED) -> None:
    """Apply one batch of listing rows (path, file_id, modified_at, content, ...) to the store."""
    spark = batch.sparkSession
    rows = batch.select("path", "file_id", "modified_at", "content")
    keys = rows.groupBy("path", "file_id", "modified_at").agg(F.count(F.lit(1)).alias("n_copies"))
    cand = keys.groupBy("path").agg(F.max(F.struct("modified_at", "file_id", "n_copies")).alias("v")).select(
        "path", F.col("v.file_id").alias("file_id"), F.col("v.modified_at").alias("modified_at"),
        F.col("v.n_copies").alias("n_copies"))
    stored = stored_versions(spark, store, before=batch_id)
    if stored is not None:
        s = stored.select("path", F.struct(F.col("modified_at"), F.col("file_id")).alias("s"))
        cand = cand.join(s, "path", "left").where(
            F.col("s").isNull() | (F.struct(F.col("modified_at"), F.col("file_id")) > F.col("s"))).drop("s")
    vdir = f"{store}/versions/batch_id={batch_id}"
    write_table(cand.select(*VERSION_COLUMNS, "n_copies"), vdir)
    accepted = spark.read.parquet(vdir)
    docs = rows.select("path", "file_id", decode_utf8_lenient("content").alias("text"))
    toks = token_stream(docs, ["path", "file_id"], "text", profile.tokenizer)
    if profile.stop_words:
        toks = toks.where(~F.col("token").isin(list(profile.stop_words)))
    terms = toks.select("path", "file_id", stem_column("token", profile.stemmer).alias("term"))
    counted = terms.groupBy("term", "path", "file_id").agg(F.count(F.lit(1)).alias("n"))
    winners = broadcast_if_bounded(accepted.select("path", "file_id", "n_copies"))
    postings = counted.join(winners, ["path", "file_id"]).select(
        "term", "path", base_name("path").alias("doc"),
        (F.col("n") / F.col("n_copies")).cast("bigint").alias("tf"), "file_id")
    write_table(postings, f"{store}/postings/batch_id={batch_id}")


def current_postings(spark: SparkSession, store: str) -> DataFrame:
    """(term, path, doc, tf, file_id): postings of each path's newest stored version."""
    current = stored_versions(spark, store)
    postings = _read_partitioned(spark, store + "/postings")
    if current is None or postings is None:
        schema = "term string, path string, doc string, tf bigint, file_id bigint"
        return spark.createDataFrame([], schema)
    p = postings.drop("batch_id")
    return p.join(current.select("path", "file_id"), ["path", "file_id"]).select(
        "term", "path", "doc", "tf", "file_id")


class BatchLog:
    """Progress of a batch-by-batch job, kept as marker files ``<number>.<mark>``.

    A batch's mark says what it took in.  Numbers grow over all runs, and a job that
    stops between a batch's writes and its commit gives the same number out again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(folder)
        self._fs = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._fs.mkdirs(self._folder)
        names = [f.getPath().getName().split(".", 1) for f in self._fs.listStatus(self._folder)]
        self.marks = {mark for _, mark in names}
        self.next_number = max((int(number) for number, _ in names), default=-1) + 1

    def commit(self, mark: str) -> None:
        self._fs.create(self._path(self._folder, f"{self.next_number}.{mark}"), True).close()
        self.marks.add(mark)
        self.next_number += 1
