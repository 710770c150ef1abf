"""Index builds and reshaping jobs against the brute-force models."""

from __future__ import annotations

import glob
import logging
import os
from collections import Counter

import pytest

import model as M
from termgrove.plans import indexing

DIRS = ["odd_dir", "small_dir"]


def collect(df, cols=None):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(params=DIRS)
def folder(request):
    return request.getfixturevalue(request.param)


def test_build_index_stemmed(spark, folder):
    got = indexing.build_index_stemmed(spark, folder)
    assert got.columns == ["term", "doc", "tf"]
    assert collect(got) == M.as_rows(M.stemmed_index(folder))


def test_build_index_by_path_sums_to_name_index(spark, folder):
    got = collect(indexing.build_index_by_path(spark, folder))
    assert got == M.as_rows(M.stemmed_index(folder, by_path=True))
    by_name = Counter()
    for term, path, tf in got:
        by_name[(term, path.rsplit("/", 1)[-1])] += tf
    assert M.as_rows(dict(by_name)) == M.as_rows(M.stemmed_index(folder))


def newest_output(spark, job: str) -> str:
    """The folder the latest run of ``job`` wrote below the shared work folder."""
    base = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    return sorted(glob.glob(f"{base}/termgrove/{job}-*"), key=os.path.getmtime)[-1]


def text_parts(folder: str) -> list[list[str]]:
    """The lines of each part file of a text output, in part order."""
    out = []
    for part in sorted(glob.glob(folder + "/part-*")):
        with open(part, encoding="utf-8") as f:
            out.append([line for line in f.read().split("\n") if line])
    return out


def test_build_index_filtered(spark, folder, caplog):
    with caplog.at_level(logging.INFO, logger="termgrove.plans.indexing"):
        got = collect(indexing.build_index_filtered(spark, folder))
    assert got == M.as_rows(M.filtered_index(folder))
    files = [f for f in M.current_files(folder) if M.is_txt(f["path"])]
    assert any(f"{len(files)} files found" in r.getMessage() for r in caplog.records)
    parts = text_parts(newest_output(spark, "build_index_filtered") + "/text")
    assert [line for part in parts for line in part] == [line for _, _, line in M.sorted_lines(M.filtered_index(folder))]


def test_build_index_custom_stop(spark, folder, caplog):
    lists = {}
    for r in M.rows(folder, "stopword_lines"):
        w = M.regex.sub(r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "", r["line"]).lower()
        lists.setdefault(r["list_name"], set())
        if w:
            lists[r["list_name"]].add(w)
    docs = [(M.base(f["path"]), M.decode(f["content"])) for f in M.current_files(folder) if M.is_txt(f["path"])]
    want = set()
    for name, stop in lists.items():
        for (t, d), tf in M.postings_of(docs, stop, lambda t: t).items():
            want.add((name, t, d, tf))
    with caplog.at_level(logging.INFO, logger="termgrove.sources.stopword_files"):
        assert collect(indexing.build_index_custom_stop(spark, folder)) == want
    logged = [r.getMessage() for r in caplog.records]
    assert logged == [f"stop list {name}: {len(stop)} words" for name, stop in sorted(lists.items())]


@pytest.mark.parametrize(("job", "build"), [("build_index_stemmed", indexing.build_index_stemmed)])
def test_index_text_comes_in_the_chosen_number_of_files(spark, small_dir, job, build):
    build(spark, small_dir, partitions=5)
    parts = text_parts(newest_output(spark, job) + "/text")
    assert len(parts) == 5
    lines = [line for part in parts for line in part]
    assert sorted(lines) == sorted(M.tab_lines(M.stemmed_index(small_dir)).values())


def test_build_index_raw(spark, folder):
    assert collect(indexing.build_index_raw(spark, folder)) == M.as_rows(M.raw_index(folder))
    parts = text_parts(newest_output(spark, "build_index_raw") + "/text")
    assert 1 <= len(parts) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = [line for part in parts for line in part]
    assert sorted(lines) == sorted(M.tab_lines(M.raw_index(folder)).values())


def test_build_index_lines_stemmed_equals_whole_file_build(spark, folder):
    assert collect(indexing.build_index_lines_stemmed(spark, folder)) == M.as_rows(M.lines_stemmed_index(folder))


def test_build_index_documents(spark, small_dir):
    docs = [(r["doc_id"], r["text"] or "") for r in M.rows(small_dir, "documents")]
    want = M.as_rows(M.postings_of(docs, M.CORE, M.fold))
    got = indexing.build_index_documents(spark, small_dir)
    assert got.columns == ["term", "doc_id", "tf"]
    assert collect(got) == want


def test_normalize_raw_index(spark, folder):
    got = collect(indexing.normalize_raw_index(spark, folder))
    raw = M.raw_index(folder)
    assert got == M.as_rows(M.normalize(raw))
    assert sum(r[2] for r in got) == sum(tf for (t, _), tf in raw.items() if t not in M.CORE)


def test_conflate_porter_conserves_counts(spark, folder):
    got = collect(indexing.conflate_porter(spark, folder))
    src = M.stemmed_index(folder)
    want = Counter()
    for (t, d), tf in src.items():
        want[(M.porter_stem(t), d)] += tf
    assert got == M.as_rows(dict(want))
    assert sum(r[2] for r in got) == sum(src.values())


def test_posting_lists(spark, folder):
    got = indexing.posting_lists(spark, folder).collect()
    src = M.stemmed_index(folder)
    per = {}
    for (t, d), tf in src.items():
        per.setdefault(t, []).append((d, tf))
    assert len(got) == len(per)
    for r in got:
        items = sorted(per[r["term"]])
        assert [(p["doc"], p["tf"]) for p in r["postings"]] == items
        assert r["df"] == len(items) and r["cf"] == sum(tf for _, tf in items)


def test_tokenize_unicode(spark, folder):
    want = set()
    for f in M.current_files(folder):
        for i, t in enumerate(M.utokens(M.decode(f["content"])), start=1):
            want.add((f["path"], i, t))
    assert collect(indexing.tokenize_unicode(spark, folder)) == want


def test_tokenize_ascii(spark, folder):
    want = set()
    for r in M.rows(folder, "dump_lines"):
        for i, t in enumerate(M.atokens(r["line"]), start=1):
            want.add((r["path"], r["line_no"], i, t))
    assert collect(indexing.tokenize_ascii(spark, folder)) == want


def test_fold_plurals(spark, folder):
    occ = Counter()
    for f in M.current_files(folder):
        for t in M.utokens(M.decode(f["content"])):
            if t not in M.CORE:
                occ[t] += 1
    want = {(t, M.fold(t), n) for t, n in occ.items()}
    got = collect(indexing.fold_plurals(spark, folder))
    assert got == want
    assert all(M.fold(f) == f for _, f, _ in got)


def test_compare_profiles(spark, folder):
    docs = [(M.base(f["path"]), M.decode(f["content"])) for f in M.current_files(folder) if M.is_txt(f["path"])]
    s = M.postings_of(docs, M.CORE, M.fold)
    f = M.postings_of(docs, M.EXTENDED, lambda t: t)
    want = {(t, d, s.get((t, d)), f.get((t, d))) for (t, d) in set(s) | set(f) if s.get((t, d)) != f.get((t, d))}
    assert collect(indexing.compare_profiles(spark, folder)) == want


def test_merge_index_shards(spark, folder):
    want = Counter()
    for (_, t, d), tf in M.import_index(folder).items():
        want[(t, d)] += tf
    for (t, d), tf in M.normalize(M.stemmed_index(folder)).items():
        want[(t, d)] += tf
    assert collect(indexing.merge_index_shards(spark, folder)) == M.as_rows(dict(want))
