"""Search jobs against the brute-force models, plus the worked examples of the scorer."""

from __future__ import annotations

import glob
import tempfile
from collections import Counter, defaultdict
from itertools import permutations

import pytest

import model as M
from termgrove.operators import search as S
from termgrove.operators.postings import STEMMED, build_index
from termgrove.plans import searching

DIRS = ["odd_dir", "small_dir"]


def collect(df, cols=None):
    cols = cols or df.columns
    return {tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture(params=DIRS)
def folder(request):
    return request.getfixturevalue(request.param)


def search_index(folder):
    return M.normalize(M.stemmed_index(folder))


def test_search_top5(spark, folder):
    want = M.top5(search_index(folder), M.texts_by_name(folder), M.log_queries(folder))
    assert collect(searching.search_top5(spark, folder)) == want


def test_search_phrase_keep_stop_words(spark, folder):
    want = M.top5(search_index(folder), M.texts_by_name(folder), M.log_queries(folder), keep_stop_in_phrase=True)
    assert collect(searching.search_phrase_keep_stop_words(spark, folder)) == want


def test_score_documents(spark, folder):
    idx, texts = search_index(folder), M.texts_by_name(folder)
    want = set()
    for qid, q in M.log_queries(folder):
        for d, tf_sum, all_terms, ph, score in M.score_all(idx, texts, q):
            want.add((qid, d, tf_sum, all_terms, ph, score))
    assert collect(searching.score_documents(spark, folder)) == want


def test_search_all_terms(spark, folder):
    idx, texts = search_index(folder), M.texts_by_name(folder)
    want = set()
    for qid, q in M.log_queries(folder):
        for d, _, all_terms, _, _ in M.score_all(idx, texts, q):
            if all_terms:
                want.add((qid, d))
    assert collect(searching.search_all_terms(spark, folder)) == want


def test_analyze_queries(spark, folder):
    want = set()
    for qid, q in M.log_queries(folder):
        a = M.analyze(q)
        if a:
            qtf, phrase = a
            for t, n in qtf.items():
                want.add((qid, t, n, len(qtf), phrase))
    assert collect(searching.analyze_queries(spark, folder)) == want


def test_search_imported_index(spark, folder):
    idx = Counter()
    for (_, t, d), tf in M.import_index(folder).items():
        idx[(t, d)] += tf
    want = M.top5(dict(idx), M.texts_by_name(folder), M.log_queries(folder))
    assert collect(searching.search_imported_index(spark, folder)) == want


def test_search_dump_lines(spark, folder):
    texts = defaultdict(list)
    for r in M.rows(folder, "dump_lines"):
        texts[M.base(r["path"])].append(r["line"].lower())
    want = M.top5(M.normalize(M.lines_stemmed_index(folder)), texts, M.log_queries(folder))
    assert collect(searching.search_dump_lines(spark, folder)) == want


def test_search_porter(spark, folder):
    docs = [(M.base(f["path"]), M.decode(f["content"])) for f in M.current_files(folder)]
    idx = M.normalize(M.postings_of(docs, M.CORE, M.porter_stem), stem=M.porter_stem)
    want = M.top5(idx, M.texts_by_name(folder), M.log_queries(folder), stem=M.porter_stem)
    assert collect(searching.search_porter(spark, folder)) == want


def test_zero_result_queries(spark, folder):
    idx, texts = search_index(folder), M.texts_by_name(folder)
    want = set()
    for qid, q in M.log_queries(folder):
        words = M.ws_split(q or "")
        if not words:
            want.add((qid, "blank"))
        elif all(w.lower() in M.CORE for w in words):
            want.add((qid, "stop_words_only"))
        elif not M.score_all(idx, texts, q):
            want.add((qid, "no_match"))
    assert collect(searching.zero_result_queries(spark, folder)) == want


def test_query_term_popularity(spark, folder):
    idx = search_index(folder)
    df = Counter(t for (t, _) in idx)
    nq, occ = Counter(), Counter()
    for _, q in M.log_queries(folder):
        a = M.analyze(q)
        if a:
            for t, n in a[0].items():
                nq[t] += 1
                occ[t] += n
    want = {(t, nq[t], occ[t], df.get(t, 0)) for t in nq}
    assert collect(searching.query_term_popularity(spark, folder)) == want


def test_search_request(spark, folder):
    q = "cloud computing data"
    idx, texts = search_index(folder), M.texts_by_name(folder)
    scored = sorted(M.score_all(idx, texts, q), key=lambda r: (-r[4], r[0]))
    want = set()
    for i, (d, _, all_terms, _, score) in enumerate(scored, start=1):
        if i <= 5 or all_terms:
            want.add((d, i if i <= 5 else None, score, all_terms))
    assert collect(searching.search_request(spark, folder, q)) == want


def test_search_request_reads_the_corpus_alone(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="corpus-only-")
    spark.read.parquet(f"{odd_dir}/corpus_files.parquet").write.parquet(f"{folder}/corpus_files.parquet")
    assert collect(searching.search_request(spark, folder)) == collect(searching.search_request(spark, odd_dir, "cloud computing"))


def test_search_request_needs_an_index(spark):
    with pytest.raises(ValueError, match="no index"):
        S.search_request(None, None, "cloud")


# The five one-sentence sample documents and the searches worked by hand.
SAMPLE = [
    ("doc1.txt", "cloud computing is transforming businesses by enabling remote storage and processing."),
    ("doc2.txt", "many organizations adopt cloud services to scale their infrastructure and computing power."),
    ("doc3.txt", "big data analytics requires powerful computing resources often available through the cloud."),
    ("doc4.txt", "classical computing differs from quantum computing in terms of architecture and processing style."),
    ("doc5.txt", "rain clouds gather in the sky before a thunderstorm but have nothing to do with computing."),
]

EXPECTED = {
    "cloud computing": [("doc1.txt", 17), ("doc2.txt", 7), ("doc3.txt", 7), ("doc5.txt", 7), ("doc4.txt", 2)],
    "Quantum COMPUTING": [("doc4.txt", 18), ("doc1.txt", 1), ("doc2.txt", 1), ("doc3.txt", 1), ("doc5.txt", 1)],
    "clouds": [("doc5.txt", 16), ("doc1.txt", 6), ("doc2.txt", 6), ("doc3.txt", 6)],
    "cloud cloud": [("doc1.txt", 7), ("doc2.txt", 7), ("doc3.txt", 7), ("doc5.txt", 7)],
    "storage and processing": [("doc1.txt", 7), ("doc4.txt", 1)],
    "cloud zebra": [("doc1.txt", 1), ("doc2.txt", 1), ("doc3.txt", 1), ("doc5.txt", 1)],
    "cloud comp": [("doc1.txt", 11), ("doc2.txt", 1), ("doc3.txt", 1), ("doc5.txt", 1)],
    "computing.": [],
    "the and": [],
}
AND_SETS = {
    "cloud computing": {"doc1.txt", "doc2.txt", "doc3.txt", "doc5.txt"},
    "Quantum COMPUTING": {"doc4.txt"},
    "storage and processing": {"doc1.txt"},
    "cloud zebra": set(),
}


@pytest.fixture(scope="module")
def sample(spark):
    docs = spark.createDataFrame(SAMPLE, "doc string, text string")
    index = build_index(docs, STEMMED, normalize=True)
    queries = spark.createDataFrame([(i, q) for i, q in enumerate(EXPECTED)], "query_id bigint, query string")
    return docs, index, queries


def test_sample_index_totals(spark, sample):
    docs, _, _ = sample
    from termgrove.operators.postings import FILTERED, RAW
    for profile, (terms, postings, total) in ((STEMMED, (34, 42, 43)), (FILTERED, (35, 42, 43)),
                                              (RAW, (51, 63, 64))):
        p = build_index(docs, profile).collect()
        assert (len({r["term"] for r in p}), len(p), sum(r["tf"] for r in p)) == (terms, postings, total)


def test_sample_searches(spark, sample):
    docs, index, queries = sample
    hits = S.search_top_k(index, docs, queries, k=5).collect()
    got = defaultdict(list)
    for r in sorted(hits, key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append((r["doc"], r["score"]))
    for i, q in enumerate(EXPECTED):
        assert got.get(i, []) == EXPECTED[q], q
    ands = defaultdict(set)
    for r in S.match_all(index, queries).collect():
        ands[r["query_id"]].add(r["doc"])
    for i, q in enumerate(EXPECTED):
        if q in AND_SETS:
            assert ands.get(i, set()) == AND_SETS[q], q


def test_signatures_score_repeated_queries_once(spark, sample):
    docs, index, _ = sample
    many = spark.createDataFrame([(i, "cloud computing") for i in range(50)] + [(99, "clouds")],
                                 "query_id bigint, query string")
    groups, members = S.signature_groups(S.query_signatures(many))
    assert groups.count() == 2 and members.count() == 51
    hits = S.search_top_k(index, docs, many, k=5)
    assert hits.where("query_id < 50").count() == 250


def test_phrases_of_a_much_ranked_document_are_split_over_lists(spark, monkeypatch):
    monkeypatch.setattr(S, "PHRASES_PER_LIST", 3)
    texts = spark.createDataFrame([("a", "One two\nthree"), ("a", "w17 w18"), ("b", None), ("c", "")], "doc string, text string")
    phrases = ["one two", "two three", "wo", *(f"w{i}" for i in range(15, 25))]
    pairs = spark.createDataFrame([(d, p) for d in "abcd" for p in phrases], "doc string, phrase_text string")
    assert collect(S.phrase_matches(pairs, texts)) == {("a", "one two"), ("a", "wo"), ("a", "w17"), ("a", "w18")}


def test_phrase_scan_and_join_agree(spark, odd_dir):
    from termgrove.plans.common import current_docs
    docs = current_docs(spark, odd_dir)
    index = searching.search_index(spark, odd_dir, docs=docs)
    log = spark.read.parquet(f"{odd_dir}/search_log.parquet")
    texts = docs.select("doc", "text")
    scanned = collect(S.search_top_k(index, texts, log, k=5))
    joined = collect(S.search_top_k(index, texts, log, k=5, max_phrases=None))
    assert scanned == joined


def test_saved_index_answers_as_a_fresh_one(spark, odd_dir, scratch_dir):
    want = M.top5(search_index(odd_dir), M.texts_by_name(odd_dir), M.log_queries(odd_dir))
    saved = scratch_dir + "/index"
    searching.save_search_index(spark, odd_dir, saved, parts=3)
    assert len(glob.glob(saved + "/*.parquet")) == 3
    assert collect(searching.search_saved_index(spark, odd_dir, saved)) == want
    assert collect(searching.search_saved_index(spark, odd_dir, parts=0)) == want
    with pytest.raises(FileNotFoundError, match="no saved index"):
        searching.search_saved_index(spark, odd_dir, scratch_dir + "/none")


def test_term_cooccurrence_top(spark, folder):
    together = defaultdict(Counter)
    for _, query in M.log_queries(folder):
        analyzed = M.analyze(query)
        stems = set(analyzed[0]) if analyzed else set()
        for a, b in permutations(stems, 2):
            together[a][b] += 1
    want = {(a, b, n, rank) for a, others in together.items()
            for rank, (b, n) in enumerate(sorted(others.items(), key=lambda o: (-o[1], o[0]))[:5], 1)}
    assert collect(searching.term_cooccurrence_top(spark, folder)) == want


def test_search_top5_by_dataset(spark, folder):
    want = set()
    for ds, docs in M.docs_by_dataset(folder).items():
        index = M.normalize(M.postings_of(docs, M.CORE, M.fold))
        texts = defaultdict(list)
        for name, text in docs:
            texts[name].append(text.lower())
        for qid, d, tf_sum, all_terms, ph, score, rank in M.top5(index, texts, M.log_queries(folder)):
            want.add((qid, ds, d, tf_sum, all_terms, ph, score, rank))
    got = collect(searching.search_top5_by_dataset(spark, folder))
    assert got == want
    assert len({r[1] for r in got}) > 1


def test_zero_result_rate_by_day(spark, folder):
    import datetime as dt

    idx, texts = search_index(folder), M.texts_by_name(folder)
    n, zero = Counter(), Counter()
    for r in M.rows(folder, "search_log"):
        day = r["submitted_at"].astimezone(dt.timezone.utc).date()
        n[day] += 1
        words = M.ws_split(r["query"] or "")
        if not words or all(w.lower() in M.CORE for w in words) or not M.score_all(idx, texts, r["query"]):
            zero[day] += 1
    got = {(d, q, z): rate for d, q, z, rate in collect(searching.zero_result_rate_by_day(spark, folder))}
    assert set(got) == {(d, n[d], zero[d]) for d in n}
    assert all(abs(rate - z / q) < 1e-12 for (_, q, z), rate in got.items())


def test_phrases_beyond_the_byte_limit_are_not_fetched(spark, monkeypatch):
    from termgrove.operators import phrases
    texts = spark.createDataFrame([("a", "Rain over the cloud sea"), ("b", "sun")], "doc string, text string")
    asked = spark.createDataFrame([("cloud sea",), ("sun",), ("",)], "phrase_text string")
    assert collect(phrases.phrase_occurrences(texts, asked, max_bytes=100)) == {("a", "cloud sea"), ("b", "sun")}
    fetch = type(asked).collect
    monkeypatch.setattr(type(asked), "collect", lambda df: fetch(df) if df.columns != ["phrase_text"] else pytest.fail("the phrases were fetched"))
    assert phrases.phrase_occurrences(texts, asked, max_bytes=20) is None
    assert phrases.phrase_occurrences(texts, asked, max_phrases=1) is None
