"""Folder readers and folder jobs, over small file trees the tests write, against plain-Python models."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter

import pytest

import model as M
from termgrove.operators.postings import FILTERED, RAW
from termgrove.plans import folders
from termgrove.sources.files import list_files, read_lines

# Made-up file contents for the tests: mixed case, plurals, stop words, a phrase,
# invalid UTF-8 bytes, CRLF and CR line ends, blank lines and non-ASCII letters.
FILES = {
    "a.txt": b"Cloud computing classes\nThe clouds and the glasses\n\ncloud computing again",
    "sub dir/b c+d%41.txt": b"Storage and processing of data\r\nprocessing processes\rcaf\xc3\xa9 na\xefve bytes",
    "deep/1/2/c.txt": "Ünïcode wörds and İstanbul cafés\nclasses\tcomputing_grid".encode(),
    "deep/1/2/a.txt": b"a second file named a, with cloud computing",
    "x.xml": b"<doc>cloud computing</doc>",
    "notes.md": b"not listed",
    ".hidden.txt": b"hidden",
    "_skipped.txt": b"skipped",
    "empty.txt": b"",
}


def write_tree(files: dict) -> str:
    root = tempfile.mkdtemp(prefix="termgrove-tree-")
    for rel, data in files.items():
        full = os.path.join(root, rel)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(data)
    return root


def visible(rel: str, exts) -> bool:
    name = rel.rsplit("/", 1)[-1]
    return (not name.startswith((".", "_")) and any(name.endswith("." + e) for e in exts)
            and len(FILES[rel]) > 0)


@pytest.fixture(scope="module")
def tree():
    return write_tree(FILES)


def test_list_files(spark, tree):
    got = {(r["rel_path"], r["bytes"]) for r in list_files(spark, tree).collect()}
    want = {(rel, len(data)) for rel, data in FILES.items() if visible(rel, ("txt", "xml"))}
    assert got == want
    paths = [r["path"] for r in list_files(spark, tree, extensions=("txt",)).collect()]
    assert all(p.endswith(".txt") for p in paths) and any(p.endswith("b c+d%41.txt") for p in paths)


def model_lines(files: dict, exts=None) -> set:
    out = set()
    for rel, data in files.items():
        if exts and not visible(rel, exts):
            continue
        if not exts and (rel.rsplit("/", 1)[-1].startswith((".", "_")) or not data):
            continue
        text = data.decode("utf-8", errors="replace")
        parts = re.split(r"\r\n|\r|\n", text)
        if parts and parts[-1] == "" and re.search(r"(\r\n|\r|\n)$", text):
            parts.pop()
        for i, line in enumerate(parts, start=1):
            out.add((rel, i, line))
    return out


def test_read_lines_numbers_lines_exactly(spark, tree):
    got = read_lines(spark, tree, extensions=("txt",), with_line_no=True).collect()
    rels = {(r["path"].split(os.path.basename(tree) + "/", 1)[1], r["line_no"], r["line"]) for r in got}
    assert rels == model_lines(FILES, ("txt",))
    assert {r["doc"] for r in got} == {"a.txt", "b c+d%41.txt", "c.txt"}


def test_read_lines_numbers_lines_across_many_splits(spark):
    # Lines of varying length, blank ones included, in a file cut into many splits.
    lines = [("word " * (i % 7)).strip() + f" line{i}" if i % 5 else "" for i in range(1, 400)]
    files = {"big.txt": ("\n".join(lines) + "\n").encode(), "small.txt": b"one\ntwo"}
    root = write_tree(files)
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_lines(spark, root, with_line_no=True)
        got = {(r["doc"], r["line_no"], r["line"]) for r in df.collect()}
        splits = spark.read.text(root + "/big.txt").select("_metadata.file_block_start").distinct().count()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert splits > 10
    assert got == {(rel, i, line) for rel, i, line in model_lines(files)}


def model_postings(files: dict, exts, stop, stem, by_path=False) -> dict:
    docs = [(rel if by_path else rel.rsplit("/", 1)[-1], data.decode("utf-8", errors="ignore"))
            for rel, data in files.items() if visible(rel, exts)]
    return M.postings_of(docs, stop, stem)


def test_index_folder_default_profile(spark, tree):
    got = {(r["term"], r["doc"], r["tf"]) for r in folders.index_folder(spark, tree).collect()}
    assert got == M.as_rows(model_postings(FILES, ("txt",), M.CORE, M.fold))


def test_index_folder_by_path_and_filtered(spark, tree):
    got = folders.index_folder(spark, tree, FILTERED, extensions=("txt", "xml"), by_path=True).collect()
    rel = {(r["term"], r["doc"].split(os.path.basename(tree) + "/", 1)[1], r["tf"]) for r in got}
    assert rel == M.as_rows(model_postings(FILES, ("txt", "xml"), M.EXTENDED, lambda t: t, by_path=True))


def test_index_folder_lines_equals_whole_file_build(spark, tree):
    lines = {(r["term"], r["doc"], r["tf"]) for r in folders.index_folder_lines(spark, tree, RAW, ("txt",)).collect()}
    want = Counter()
    for rel, data in FILES.items():
        if visible(rel, ("txt",)):
            # The line reader replaces bad bytes; the model decodes the same way per line.
            for t in M.atokens(data.decode("utf-8", errors="replace")):
                want[(t, rel.rsplit("/", 1)[-1])] += 1
    assert lines == M.as_rows(dict(want))


def test_export_then_import_folder(spark, tree):
    built = folders.index_folder(spark, tree)
    out = tempfile.mkdtemp(prefix="termgrove-export-") + "/index"
    folders.export_index_folder(built, out, partitions=3)
    imported = folders.import_index_folder(spark, out)
    got = {(r["term"], r["doc"], r["tf"]) for r in imported.collect()}
    # The text format cannot carry names holding white space or ':', so the export leaves them out.
    carried = {k: tf for k, tf in model_postings(FILES, ("txt",), M.CORE, M.fold).items() if not M.unreadable(k[1])}
    assert got == M.as_rows(M.normalize(carried))
    assert {r["index"] for r in imported.select("index").distinct().collect()} == {"file:" + out}


def test_search_folder(spark, tree):
    # Made-up queries for the test.
    queries = [(1, "cloud computing"), (2, "the classes"), (3, "processing"), (4, "and the"), (5, "nothing here")]
    got = folders.search_folder(spark, tree, spark.createDataFrame(queries, "query_id bigint, query string"))
    index = M.normalize(model_postings(FILES, ("txt",), M.CORE, M.fold))
    texts = {}
    for rel, data in FILES.items():
        if visible(rel, ("txt",)):
            texts.setdefault(rel.rsplit("/", 1)[-1], []).append(data.decode("utf-8", errors="ignore").lower())
    assert {tuple(r) for r in got.collect()} == M.top5(index, texts, queries)


def test_index_folder_custom_stop_file_and_fallback(spark, tree):
    stops = write_tree({
        # A made-up stop file: padded, mixed case, a blank line and an entry that can never match a token.
        "mine.txt": b"  Cloud \n\nCOMPUTING\t\n# common words\n",
        "blank.txt": b"\n \n",
    })
    got = {(r["term"], r["doc"], r["tf"])
           for r in folders.index_folder_custom_stop(spark, tree, stops + "/mine.txt").collect()}
    assert got == M.as_rows(model_postings(FILES, ("txt",), {"cloud", "computing"}, lambda t: t))
    kept = {(r["term"], r["doc"], r["tf"])
            for r in folders.index_folder_custom_stop(spark, tree, stops + "/blank.txt").collect()}
    assert kept == M.as_rows(model_postings(FILES, ("txt",), set(), lambda t: t))
    fallback = {(r["term"], r["doc"], r["tf"])
                for r in folders.index_folder_custom_stop(spark, tree, stops + "/missing.txt").collect()}
    assert fallback == M.as_rows(model_postings(FILES, ("txt",), M.EXTENDED, lambda t: t))
