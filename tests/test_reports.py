"""Corpus, document and index reports against the brute-force models."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

import model as M
from termgrove.plans import reports

DIRS = ["odd_dir", "small_dir"]


def collect(df, cols=None):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(params=DIRS)
def folder(request):
    return request.getfixturevalue(request.param)


def dataset(path):
    return path[len(M.ROOT):].split("/", 1)[0] if path.startswith(M.ROOT) else None


def test_current_corpus_snapshot(spark, folder):
    versions = defaultdict(set)
    for r in M.rows(folder, "corpus_files"):
        versions[r["path"]].add(r["file_id"])
    want = {(f["path"], f["file_id"], f["modified_at"].replace(tzinfo=None), f["listed_at"].replace(tzinfo=None),
             f["length"], len(versions[f["path"]])) for f in M.current_files(folder)}
    got = {(p, i, m.replace(tzinfo=None), lst.replace(tzinfo=None), n, v)
           for p, i, m, lst, n, v in collect(reports.current_corpus_snapshot(spark, folder))}
    assert got == want


def test_list_corpus_files(spark, folder):
    want = {(f["path"], f["path"][len(M.ROOT):], f["length"]) for f in M.current_files(folder)
            if M.base(f["path"]).endswith((".txt", ".xml"))}
    assert collect(reports.list_corpus_files(spark, folder), ["path", "rel_path", "bytes"]) == want


def test_dataset_profile(spark, folder):
    per = defaultdict(list)
    for f in M.current_files(folder):
        if M.base(f["path"]).endswith(".txt") and f["path"].startswith(M.ROOT):
            per[M.folder_of(f["path"])].append(f["length"])
    items = sorted(((sum(v) / 1048576.0, p, len(v)) for p, v in per.items()), key=lambda x: (x[0], x[1]))
    want = [(p, M.base(p), n, s, i) for i, (s, p, n) in enumerate(items, start=1)]
    got = sorted(collect(reports.dataset_profile(spark, folder)), key=lambda r: r[4])
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3] and math.isclose(g[3], w[3]) and g[4] == w[4]


def test_latest_files_per_folder(spark, folder):
    per = defaultdict(list)
    for f in M.current_files(folder):
        if M.base(f["path"]).endswith((".txt", ".xml")):
            per[M.folder_of(f["path"])].append(f)
    want = set()
    for fo, files in per.items():
        files.sort(key=lambda f: f["path"])
        files.sort(key=lambda f: f["modified_at"], reverse=True)
        for i, f in enumerate(files[:10], start=1):
            want.add((fo, f["path"], i))
    assert collect(reports.latest_files_per_folder(spark, folder), ["folder", "path", "rank"]) == want


def test_base_name_collisions(spark, folder):
    per = defaultdict(list)
    for f in M.current_files(folder):
        per[M.base(f["path"])].append(f["path"])
    want = {(d, len(p), tuple(sorted(p))) for d, p in per.items() if len(p) >= 2}
    got = {(r["doc"], r["n_paths"], tuple(r["paths"])) for r in reports.base_name_collisions(spark, folder).collect()}
    assert got == want


def test_document_stats(spark, folder):
    want = set()
    for f in M.current_files(folder):
        toks = M.utokens(M.decode(f["content"]))
        terms = {t for t in toks if t not in M.EXTENDED}
        want.add((f["path"], M.base(f["path"]), len(toks), len(terms), not terms))
    assert collect(reports.document_stats(spark, folder)) == want


def test_dump_document_stats(spark, folder):
    per = defaultdict(list)
    for r in M.rows(folder, "dump_lines"):
        per[r["path"]].append(r["line"])
    want = set()
    for p, lines in per.items():
        toks = [t for ln in lines for t in M.utokens(ln)]
        want.add((p, len(lines), sum(1 for ln in lines if not M.ws_split(ln)), len(toks),
                  len({t for t in toks if t not in M.EXTENDED}), max(len(ln) for ln in lines)))
    assert collect(reports.dump_document_stats(spark, folder)) == want


def test_index_stats(spark, folder):
    files = [f for f in M.current_files(folder) if M.is_txt(f["path"])]
    kept = [{t for t in M.utokens(M.decode(f["content"])) if t not in M.EXTENDED} for f in files]
    n_idx = sum(1 for k in kept if k)
    want = {(len(files), n_idx, len(files) - n_idx, len(set().union(*kept)) if kept else 0, sum(len(k) for k in kept))}
    assert collect(reports.index_stats(spark, folder)) == want


def test_corpus_summary_by_dataset(spark, folder):
    per = defaultdict(lambda: [0, 0, 0, set(), 0])
    for f in M.current_files(folder):
        s = per[dataset(f["path"])]
        toks = M.utokens(M.decode(f["content"]))
        terms = {M.fold(t) for t in toks if t not in M.CORE}
        s[0] += 1
        s[1] += f["length"]
        s[2] += len(toks)
        s[3] |= terms
        s[4] += 0 if terms else 1
    want = {(d, a, b, c, len(t), e) for d, (a, b, c, t, e) in per.items()}
    assert collect(reports.corpus_summary_by_dataset(spark, folder)) == want


@pytest.mark.parametrize("where", ["odd_dir", "small_dir", "mid_dir"])
def test_approx_distinct_terms(spark, request, where):
    folder = request.getfixturevalue(where)
    per = defaultdict(set)
    for f in M.current_files(folder):
        terms = {M.fold(t) for t in M.utokens(M.decode(f["content"])) if t not in M.CORE}
        per[dataset(f["path"])] |= terms
        per["*"] |= terms
    got = {d: n for d, n in collect(reports.approx_distinct_terms(spark, folder))}
    assert set(got) == {d for d, t in per.items() if t}
    for d, n in got.items():
        assert abs(n - len(per[d])) <= 0.02 * len(per[d])


def term_totals(folder):
    idx = M.normalize(M.stemmed_index(folder))
    cf, df = Counter(), Counter()
    for (t, _), tf in idx.items():
        cf[t] += tf
        df[t] += 1
    return idx, cf, df


def test_top_terms(spark, folder):
    _, cf, df = term_totals(folder)
    top = sorted(cf, key=lambda t: (-cf[t], t))[:100]
    want = {(i, t, cf[t], df[t]) for i, t in enumerate(top, start=1)}
    assert collect(reports.top_terms(spark, folder)) == want


def test_approx_top_terms(spark, folder):
    _, cf, _ = term_totals(folder)
    n_total = sum(cf.values())
    ordered = sorted(cf, key=lambda t: (-cf[t], t))
    c100 = cf[ordered[min(99, len(ordered) - 1)]]
    got = reports.approx_top_terms(spark, folder).collect()
    assert len(got) == min(100, len(cf))
    eps = 0.001 * n_total
    names = {r["term"] for r in got}
    for r in got:
        assert cf[r["term"]] >= c100 - eps and abs(r["cf_approx"] - cf[r["term"]]) <= eps
    assert all(t in names for t in cf if cf[t] > c100 + eps)
    assert [r["rank"] for r in sorted(got, key=lambda r: (-r["cf_approx"], r["term"]))] == list(range(1, len(got) + 1))


def test_approx_posting_length_quantiles(spark, folder):
    _, _, df = term_totals(folder)
    values = sorted(df.values())
    n = len(values)
    got = sorted(collect(reports.approx_posting_length_quantiles(spark, folder)))
    assert [q for q, _ in got] == [0.5, 0.9, 0.99, 0.999]
    for q, v in got:
        ranks = [i for i, x in enumerate(values, start=1) if x == v]
        assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
    assert [v for _, v in got] == sorted(v for _, v in got)


def test_term_top_documents(spark, folder):
    idx, _, _ = term_totals(folder)
    per = defaultdict(list)
    for (t, d), tf in idx.items():
        per[t].append((d, tf))
    want = set()
    for t, items in per.items():
        items.sort(key=lambda x: (-x[1], x[0]))
        for i, (d, tf) in enumerate(items[:10], start=1):
            want.add((t, i, d, tf))
    assert collect(reports.term_top_documents(spark, folder)) == want


def test_quarantine_bad_files(spark, folder):
    want = set()
    for f in M.current_files(folder):
        c = f["content"]
        if c is None:
            reason = "unreadable"
        elif len(c) == 0:
            reason = "zero_bytes"
        else:
            try:
                text = bytes(c).decode("utf-8")
            except UnicodeDecodeError:
                text = None
            if text is None:
                reason = "invalid_utf8"
            elif not [t for t in M.utokens(text) if t not in M.CORE]:
                reason = "no_terms"
            else:
                continue
        want.add((f["path"], f["file_id"], reason))
    assert collect(reports.quarantine_bad_files(spark, folder)) == want


def test_posting_length_by_dataset(spark, folder):
    got = defaultdict(list)
    for ds, q, v in collect(reports.posting_length_by_dataset(spark, folder)):
        got[ds].append((q, v))
    per = M.docs_by_dataset(folder)
    assert set(got) == {ds for ds, docs in per.items() if M.postings_of(docs, M.CORE, M.fold)}
    for ds, pairs in got.items():
        index = M.normalize(M.postings_of(per[ds], M.CORE, M.fold))
        values = sorted(Counter(t for t, _ in index).values())
        n = len(values)
        pairs.sort()
        assert [q for q, _ in pairs] == [0.5, 0.9, 0.99, 0.999]
        for q, v in pairs:
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)
