"""Related documents, excerpts, proximity, wildcard, boolean and dated searches against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import model as M
from termgrove.operators import  wildcards
from termgrove.operators.postings import mark_normalized
from termgrove.plans import reports, searching

DIRS = ["odd_dir", "small_dir"]


def collect(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(params=DIRS)
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def make_index(spark):
    def make(postings: dict):
        return mark_normalized(spark.createDataFrame([(t, d, n) for (t, d), n in postings.items()], "term string, doc string, tf bigint"))
    return make


def stem(token):
    """The term a word stands for, or None."""
    return None if token in M.CORE or M.fold(token) in M.CORE else M.fold(token)


# Related documents

def similarities(postings):
    docs, terms = sorted({d for _, d in postings}), sorted({t for t, _ in postings})
    df, row, column = Counter(t for t, _ in postings), {d: i for i, d in enumerate(docs)}, {t: i for i, t in enumerate(terms)}
    weights = np.zeros((len(docs), len(terms)))
    for (t, d), tf in postings.items():
        weights[row[d], column[t]] = tf * math.log(len(docs) / df[t])
    lengths = np.linalg.norm(weights, axis=1, keepdims=True)
    weights = weights / np.where(lengths > 0, lengths, 1)
    found = weights @ weights.T
    np.fill_diagonal(found, 0)
    return docs, found


def check_related(rows, postings):
    """True similarities in the right order, and 95 percent of the documents get 90 percent of the best sum."""
    docs, exact = similarities(postings)
    at, got = {d: i for i, d in enumerate(docs)}, defaultdict(list)
    for doc, other, value, rank in sorted(rows, key=lambda r: (r[0], r[3])):
        assert doc != other and math.isclose(value, exact[at[doc], at[other]], abs_tol=1e-9)
        got[doc].append((-round(value, 12), other))
        assert rank == len(got[doc]) <= 5
    best = {d: np.sort(exact[at[d]])[-5:].sum() for d in docs}
    assert all(found == sorted(found) for found in got.values()) and set(got) <= {d for d in docs if best[d] > 0}
    good = [sum(-v for v, _ in got[d]) >= 0.9 * b for d, b in best.items() if b > 1e-12]
    assert np.mean(good) >= 0.95
    return np.mean(good)


def test_related_documents(spark, folder):
    check_related(collect(searching.related_documents(spark, folder)), M.normalize(M.stemmed_index(folder)))


# Excerpts and proximity

def test_search_excerpts(spark, folder):
    files = defaultdict(list)
    for f in M.current_files(folder):
        files[M.base(f["path"])].append((f["path"], M.decode(f["content"])))
    hits = M.top5(M.normalize(M.stemmed_index(folder)), M.texts_by_name(folder), M.log_queries(folder))
    queries, want = dict(M.log_queries(folder)), set()
    for query_id, doc, *_, rank in hits:
        stems, best = set(M.analyze(queries[query_id])[0]), (0, None, None)
        for path, text in sorted(files[doc]):
            words = list(M.UNICODE_TOKEN.finditer(text))
            found = [stem(w[0].lower()) for w in words]
            for i, s in enumerate(found):
                n = len(stems & set(found[i:i + 20]))
                if s in stems and n > best[0]:
                    best = (n, path, text[words[i].start():words[min(i + 19, len(words) - 1)].end()])
        want.add((query_id, doc, rank, best[1], best[0], best[2]))
    assert collect(searching.search_excerpts(spark, folder)) == want


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def near(texts, queries, n):
    want = set()
    for query_id, query in queries:
        stems = set((M.analyze(query) or [[]])[0])
        for path, text in texts if len(stems) > 1 else []:
            found = [stem(t) for t in M.utokens(text)]
            if stems <= set(found):
                spans = [(size, i + 1) for i, s in enumerate(found) if s in stems for size in range(len(stems), n + 1) if stems <= set(found[i:i + size])]
                if spans:
                    want.add((query_id, path, *min(spans)))
    return want


def test_search_near(spark, folder):
    texts = [(f["path"], M.decode(f["content"])) for f in M.current_files(folder)]
    want = near(texts, M.log_queries(folder), 10)
    assert collect(searching.search_near(spark, folder)) == want


# Wildcards

def test_wildcards(spark, make_index):
    rng = random.Random(6)
    postings = {("".join(rng.choices("abcé😀", k=rng.randint(1, 6))), f"d{rng.randrange(15)}"): rng.randrange(1, 5) for _ in range(900)}
    patterns = ["*", "?", "??", "a*", "*é", "a?*b", "ab*", "*😀*", "?b?", "abc", "*a*b*", "", "%", "a_", "a\\*", "zz*", None, "*ab", "a**b"]
    want = set()
    for p in patterns:
        rule = re.compile("".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in p or ""), re.S)
        terms, total = Counter(), Counter()
        for (t, d), tf in postings.items():
            if p is not None and rule.fullmatch(t):
                terms[d] += 1
                total[d] += tf
        want |= {(p, d, terms[d], total[d], i) for i, d in enumerate(sorted(total, key=lambda d: (-total[d], d))[:5], 1)}
    table = spark.createDataFrame([(p,) for p in patterns * 2], "pattern string")
    assert collect(wildcards.search_wildcard(make_index(postings), table)) == want


# Boolean expressions

def random_expression(rng, depth=4):
    """The same expression for the search and for Python, where ``h`` holds a document's terms."""
    if depth == 0 or rng.random() < 0.2:
        term = rng.choice(["cloud", "rain", "sun", "fog", "absent"])
        return rng.choice([term, term + "s", term.upper()]), f"({term!r} in h)"
    (a, x), (b, y) = random_expression(rng, depth - 1), random_expression(rng, depth - 1)
    kind = rng.choice(["AND", "OR", "NOT", "()"])
    if kind == "NOT":
        return f"NOT ({a})", f"(not {x})"
    return (f"( {a} )", x) if kind == "()" else (f"({a}) {kind} ({b})", f"({x} {kind.lower()} {y})")


# Searches as of a time

def test_search_as_of(spark, folder):
    versions = {r["file_id"]: r for r in M.rows(folder, "corpus_files")}.values()
    spelled = {v["file_id"]: (M.postings_of([(M.base(v["path"]), M.decode(v["content"]))], M.CORE, M.fold), M.decode(v["content"]).lower()) for v in versions}
    want = set()
    for r in M.rows(folder, "search_log"):
        current = {}
        for v in sorted(versions, key=lambda v: (v["modified_at"], v["file_id"])):
            if v["listed_at"] <= r["submitted_at"]:
                current[v["path"]] = v["file_id"]
        stems, index, texts = set((M.analyze(r["query"]) or [[]])[0]), Counter(), defaultdict(list)
        for path, file_id in current.items():
            postings, text = spelled[file_id]
            index.update({k: tf for k, tf in postings.items() if k[0] in stems and k[0] not in M.CORE})
            texts[M.base(path)].append(text)
        want |= M.top5(index, texts, [(r["query_id"], r["query"])])
    assert collect(searching.search_as_of(spark, folder)) == want
    assert want != M.top5(M.normalize(M.stemmed_index(folder)), M.texts_by_name(folder), M.log_queries(folder))


# Stored indexes

def test_stored_index_freshness(spark, folder):
    import datetime as dt
    held, modified = defaultdict(set), {}
    for index, _, doc in M.import_index(folder):
        held[index].add(doc)
    for f in M.current_files(folder):
        name = M.base(f["path"])
        modified[name] = max(f["modified_at"], modified.get(name, f["modified_at"]))
    indexable, want = {d for _, d in M.stemmed_index(folder)}, set()
    for index in {M.folder_of(r["file"]) for r in M.rows(folder, "index_lines")}:
        found = re.search("[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}", index)
        try:
            built = found and dt.datetime.strptime(found[0], "%Y-%m-%d_%H:%M:%S").replace(tzinfo=dt.timezone.utc)
        except ValueError:
            built = None
        utc = lambda t: t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
        stale = sum(d in modified and utc(modified[d]) > built for d in held[index]) if built else None
        want.add((index, built and built.timestamp(), len(held[index]), sum(d not in modified for d in held[index]), stale, len(indexable - held[index])))
    got = reports.stored_index_freshness(spark, folder)
    assert collect(got.withColumn("built_at", F.unix_micros("built_at") / 1e6)) == want


def test_search_selected_index(spark, folder):
    imported, queries = M.import_index(folder), Counter(a[1] for _, q in M.log_queries(folder) if (a := M.analyze(q)))
    chosen, query = max(index for index, _, _ in imported), min(queries, key=lambda q: (-queries[q], q))
    for index, asked in ((None, None), (min(index for index, _, _ in imported), "Data  the SYSTEMS")):
        postings = {(t, d): tf for (i, t, d), tf in imported.items() if i == (index or chosen)}
        scored = sorted(M.score_all(postings, M.texts_by_name(folder), asked or query), key=lambda r: (-r[4], r[0]))
        want = {(d, i if i <= 5 else None, score, whole) for i, (d, _, whole, _, score) in enumerate(scored, 1) if i <= 5 or whole}
        assert collect(searching.search_selected_index(spark, folder, index, asked)) == want
    with pytest.raises(ValueError, match="no stored index"):
        searching.search_selected_index(spark, folder, "none")


def test_search_request_on_a_saved_index(spark, odd_dir, scratch_dir):
    searching.save_search_index(spark, odd_dir, scratch_dir + "/index")
    query = " ".join(t for t, _ in Counter(t for t, _ in M.normalize(M.stemmed_index(odd_dir))).most_common(2))
    fresh, saved = (collect(searching.search_request(spark, odd_dir, query, path)) for path in (None, scratch_dir + "/index"))
    assert fresh and fresh == saved
