"""Index text export and import, stop-word files and lenient document reading."""

from __future__ import annotations

import tempfile

import pytest

import model as M

DIRS = ["odd_dir", "small_dir"]


def collect(df, cols=None):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(params=DIRS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_export_index_capped_splits_long_lists(spark):
    from termgrove.sources.index_text import render_capped_lines
    rows = [("hot", f"d{i:05d}.txt", 1) for i in range(2500)] + [("cold", "a.txt", 3)]
    postings = spark.createDataFrame(rows, "term string, doc string, tf bigint")
    got = sorted((r["term"], r["chunk"], r["line"].count("\t")) for r in
                 render_capped_lines(postings, tempfile.mkdtemp(prefix="cap-"), max_items=1000).collect())
    assert got == [("cold", 1, 1), ("hot", 1, 1000), ("hot", 2, 1000), ("hot", 3, 500)]


def test_import_worked_examples(spark):
    from termgrove.sources.index_text import import_index
    lines = [
        "Clouds\ta.txt:2\tb.txt:1", "cloud a.txt:3", "the\ta.txt:9", "",
        "rain\ta.txt:1 a.txt:4 a.txt:x", "sky\tnocolon b.txt:1.5 c:d.txt:2", "wind\tmy file.txt:2",
        "fog\ta.txt:0 b.txt:-1", "others\ta.txt:1", "other\tb.txt:1",
    ]
    df = spark.createDataFrame([("/ix/one/part-0", i + 1, s) for i, s in enumerate(lines)],
                               "file string, line_no bigint, line string")
    got = {(r["term"], r["doc"], r["tf"]) for r in import_index(df).collect()}
    assert got == {("cloud", "a.txt", 5), ("cloud", "b.txt", 1), ("rain", "a.txt", 4), ("wind", "file.txt", 2),
                   ("fog", "a.txt", 0), ("fog", "b.txt", -1), ("other", "a.txt", 1)}


def test_lenient_decoding_drops_bad_bytes(spark):
    from termgrove.functions.text import decode_utf8_lenient
    rows = [(bytearray(b"ab\xffcd"),), (bytearray(b"\xef\xbb\xbfhi"),), (None,), (bytearray("café".encode("latin-1")),)]
    df = spark.createDataFrame(rows, "content binary")
    got = [r[0] for r in df.select(decode_utf8_lenient("content")).collect()]
    assert got == ["abcd", "﻿hi", "", "caf"]
