"""The current version of every listed path, without moving file bytes."""

from __future__ import annotations

import re

import pytest

from termgrove.plans.common import corpus_listing
from termgrove.sources.corpus import current_files, read_corpus_listing

# Listings made up for this test: (path, file_id, day of modification, content).
OLD = [(f"/c/{i}.txt", i, 1, f"old {i}") for i in range(40)] + [(None, 900, 1, "no path")]
NEW = [(f"/c/{i}.txt", 100 + i, 2, f"new {i}") for i in range(0, 40, 2)] * 2


@pytest.fixture()
def listing(spark, scratch_dir):
    for rows in (OLD, NEW):
        spark.createDataFrame(rows, "path string, file_id bigint, day int, content string").selectExpr(
            "file_id", "path", "timestamp_seconds(day * 86400) AS modified_at", "timestamp_seconds(0) AS listed_at",
            "length(content) * 1L AS length", "cast(content AS binary) AS content",
        ).coalesce(1).write.mode("append").parquet(scratch_dir + "/listing")
    return read_corpus_listing(spark, scratch_dir + "/listing")


@pytest.mark.parametrize("bound", [None, 7])
def test_one_current_version_per_path(listing, bound):
    got = sorted((r["path"] or "", bytes(r["content"]).decode()) for r in current_files(listing, bound).collect())
    want = [(f"/c/{i}.txt", f"old {i}" if i % 2 else f"new {i}") for i in range(40)] + [("", "no path")]
    assert got == sorted(want)


def test_bytes_are_not_shuffled_by_the_version_choice(spark, small_dir, monkeypatch):
    monkeypatch.setattr("termgrove.sources.corpus.spread", lambda df: df)
    files = current_files(corpus_listing(spark, small_dir), 1)
    plan = files._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") > 1
    assert not re.search(r"Exchange (hash|range|Single|RoundRobin)", plan)
