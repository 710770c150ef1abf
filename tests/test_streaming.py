"""Incremental and streaming jobs: equal to the batch jobs, whatever the batching, and restartable."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import model as M
from termgrove.streaming.path_index import current_postings, upsert_batch


def collect(df, cols=None):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.collect()}


def by_path_with_ids(folder):
    ids = {f["path"]: f["file_id"] for f in M.current_files(folder)}
    return {(t, p, tf, ids[p]) for (t, p), tf in M.stemmed_index(folder, by_path=True).items()}


def _listing_rows(spark, rows):
    schema = ("file_id bigint, path string, modified_at timestamp, listed_at timestamp, length bigint, "
              "content binary")
    return spark.createDataFrame(rows, schema)


def test_versions_out_of_order_late_and_repeated(spark):
    t = dt.datetime(2026, 1, 5)
    d = dt.timedelta(days=1)
    store = tempfile.mkdtemp(prefix="versions-")
    b0 = [(1, "/data/corpus/a/x.txt", t, t, 5, bytearray(b"cloud clouds")),
          (1, "/data/corpus/a/x.txt", t, t, 5, bytearray(b"cloud clouds")),
          (2, "/data/corpus/b/x.txt", t, t, 3, bytearray(b"rain"))]
    # A newer version of a/x.txt, and b/x.txt becomes an empty file.
    b1 = [(3, "/data/corpus/a/x.txt", t + 2 * d, t + 2 * d, 4, bytearray(b"storm")),
          (4, "/data/corpus/b/x.txt", t + 2 * d, t + 2 * d, 0, bytearray(b""))]
    # An older version listed late, and a repeat of an applied row: neither may win.
    b2 = [(5, "/data/corpus/a/x.txt", t + d, t + 9 * d, 4, bytearray(b"sunny")),
          (3, "/data/corpus/a/x.txt", t + 2 * d, t + 2 * d, 4, bytearray(b"storm"))]
    for i, rows in enumerate((b0, b1, b2)):
        upsert_batch(_listing_rows(spark, rows), i, store)
    assert collect(current_postings(spark, store).select("term", "path", "tf", "file_id")) == {
        ("storm", "/data/corpus/a/x.txt", 1, 3)}
    one = tempfile.mkdtemp(prefix="versions-")
    upsert_batch(_listing_rows(spark, b2 + b1 + b0), 0, one)
    assert collect(current_postings(spark, one).select("term", "path", "tf", "file_id")) == {
        ("storm", "/data/corpus/a/x.txt", 1, 3)}


def _landing(spark, folder, table, n_files, order_col):
    """Copy a table into ``n_files`` Parquet files by ``order_col`` ranges, so a stream sees several batches."""
    land = tempfile.mkdtemp(prefix=f"{table}-")
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    staged = df.withColumn("_b", F.ntile(n_files).over(Window.orderBy(order_col)))
    for b in range(1, n_files + 1):
        staged.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(f"{land}/{table}.parquet")
    return land


def bursts(rows, gap=dt.timedelta(hours=24)):
    """Bursts of two or more searches per term, from (query, submitted_at) rows in any order."""
    times, out = defaultdict(list), set()
    for query, at in rows:
        for term in (M.analyze(query) or [()])[0]:
            times[term].append(at)
    for term, all_times in times.items():
        found = []
        for at in sorted(all_times):
            if found and at - found[-1][-1] < gap:
                found[-1].append(at)
            else:
                found.append([at])
        out |= {(term, b[0], b[-1], len(b)) for b in found if len(b) > 1}
    return out


def utc(rows):
    return {(t, a.astimezone(dt.timezone.utc), b.astimezone(dt.timezone.utc), n) for t, a, b, n in rows}
