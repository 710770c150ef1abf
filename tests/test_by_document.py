"""Matching a batch of queries with one document after another."""

from __future__ import annotations

import random

import pytest

from termgrove.operators import  by_document
from termgrove.operators import search as S
from termgrove.plans import searching


@pytest.fixture(scope="module")
def corpus(spark):
    """Postings with a frequent term and some negative counts, texts, and more queries than fit one best list."""
    rng = random.Random(3)
    words = [f"w{chr(97 + i)}" for i in range(12)]
    docs = {f"{rng.choice('xyz')}/d{i}": rng.choices(words, range(12, 0, -1), k=rng.randint(1, 30)) for i in range(120)}
    postings = [(w, d, t.count(w) if rng.random() > 0.02 else -t.count(w)) for d, t in docs.items() for w in sorted(set(t))]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 4)))) for i in range(60)]
    return (spark.createDataFrame(postings, "term string, doc string, tf bigint").repartition(4).cache(),
            spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()], "doc string, text string"),
            spark.createDataFrame(queries, "query_id bigint, query string"))


def test_top_k_needs_no_table_of_candidates(corpus):
    index, _, queries = corpus
    groups, _ = S.signature_groups(S.query_signatures(queries))
    candidates = S.match_candidates(index, groups).count()
    positive = index.where("tf > 0")
    best = by_document.match_documents(positive.coalesce(1), None, groups, k=3).coalesce(1)
    assert best.count() < candidates / 4


@pytest.mark.parametrize("sliced", [False, True])
def test_best_documents_equal_those_of_all_candidates(corpus, sliced):
    index, texts, queries = corpus
    facet = S.F.substring_index("doc", "/", 1) if sliced else None
    for postings in (index, index.where("tf > 0")):
        one_pass = S.search_top_k(postings, texts, queries, k=3, facet=facet)
        joined = S.search_top_k(postings, texts, queries, k=3, facet=facet, max_phrases=None)
        assert sorted(one_pass.collect()) == sorted(joined.collect())


@pytest.mark.parametrize("job", ["search_porter", "search_saved_index", "search_phrase_keep_stop_words", "search_excerpts",
                                 "search_imported_index", "search_top5_by_dataset", "search_all_terms", "score_documents"])
def test_searches_join_no_candidates(spark, small_dir, monkeypatch, job):
    def join(*_, **__):
        raise AssertionError("all candidates were joined")

    monkeypatch.setattr(S, "match_candidates", join)
    assert getattr(searching, job)(spark, small_dir).count() > 0


@pytest.fixture
def many_partitions(spark):
    """As with large tables: many shuffle partitions, and no side small enough to be broadcast unasked."""
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("sliced", [False, True])
def test_no_more_best_lists_than_cores(spark, corpus, many_partitions, sliced):
    index, _, queries = corpus
    groups, _ = S.signature_groups(S.query_signatures(queries))
    facet = S.F.substring_index("doc", "/", 1) if sliced else None
    best = by_document.match_documents(index, None, groups, k=3, facet=facet)
    assert best.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_matches_reach_their_queries_without_a_shuffle(spark, many_partitions):
    matches = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b")], "sig_id bigint, doc string")
    members = spark.createDataFrame([(1, 1), (2, 2), (3, 1)], "query_id bigint, sig_id bigint")
    found = S.fan_out(matches, members)
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.select("query_id", "doc").collect())) == [(1, "a"), (1, "b"), (2, "b"), (3, "a"), (3, "b")]
