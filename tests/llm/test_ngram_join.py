import random
import re

import numpy as np
import pytest
from odd_texts import ODD_TEXTS

from termgrove.llm import ngram_join


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def linked(texts, n, percent):
    """Compares all pairs; the smallest id reachable from each text."""
    sets = [shingles(t, n) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * (len(a) + len(sets[j]) - common) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), x) for s, x in zip(sets, label, strict=True)]


def edited(text, edits, rng):
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words) + 1)
        words[at : at + rng.randint(0, 1)] = [f"new{rng.randrange(10**6)}"] * rng.randint(0, 1)
    return " ".join(words)


@pytest.mark.parametrize(("n", "percent", "block"), [(3, 90, 4000), (5, 80, 20)])
def test_components_equal_those_of_all_pairs(make_docs, prose, monkeypatch, n, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    rng = random.Random(n)
    seeds = [t for t in prose(60, 150, seed=n) if len(t.split()) > 5]
    copies = [edited(rng.choice(seeds), rng.randint(0, 5), rng) for _ in range(150)]
    chain = [seeds[0] * 3]
    for _ in range(60):  # each resembles the one before it, the last not the first
        chain.append(edited(chain[-1], 1, rng))
    texts = seeds + copies + chain + ["a b", "A  b", "b a", "a b c"] + ODD_TEXTS
    rng.shuffle(texts)
    rows = ngram_join.link_documents(make_docs(texts), n, percent).collect()
    assert len(rows) == len(texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert [found[i] for i in range(len(texts))] == linked(texts, n, percent)


def test_one_document_of_each_component_stays(make_docs, prose):
    text = " ".join(prose(1, 400, seed=5) * 3) + " closing words"
    docs = make_docs([text, text + " more", "another text altogether", None, None, ""])
    kept = ngram_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4, 5]


def test_empty_table(make_docs):
    assert ngram_join.link_documents(make_docs([])).count() == 0


def test_rows_with_repeated_or_missing_ids_are_told_apart(spark, prose):
    text = " ".join(prose(1, 400, seed=5) * 3)
    rows = [(1, text), (2, text + " more"), (2, "a clean text that is like no other one"), (None, text + " and more"), (None, "another clean text without an id"),
            (3, "twice the same words in one row"), (3, "twice the same words in one row"), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = sorted(map(tuple, ngram_join.drop_similar(docs).collect()), key=str)
    assert kept == sorted([rows[0], rows[2], *rows[4:6], *rows[7:]], key=str)
    linked = {r["component_id"] for r in ngram_join.link_documents(docs.where("doc_id is null or doc_id = 1")).collect()}
    assert linked == {1, None}


def test_tiles_of_one_large_cluster_grow_with_its_size(spark, monkeypatch):
    """Sets of 100 shingles that differ in one each, and one set in the group that is unlike them."""
    monkeypatch.setattr(ngram_join, "BLOCK", 50)

    def compared_rows(members):
        sets = [np.arange(100, dtype=np.uint64) for _ in range(members)]
        for i, s in enumerate(sets):
            s[-1] = 1000 + i
        sets.append(np.arange(500, 600, dtype=np.uint64))
        found = [(7, i, i, 100, s.tobytes(), len(sets) // 50 + 1, 40) for i, s in enumerate(sets)]
        rows = spark.createDataFrame(found, "component long, node long, label long, size long, shingles binary, blocks long, band long")
        first = ngram_join._first_tiles(rows, 8)
        components = ngram_join.connected_components(ngram_join._links(first, 90))
        assert {r["node"] for r in components.collect()} == set(range(members))
        assert components.select("component").distinct().count() == 1
        remaining = ngram_join._remaining_tiles(rows, components)
        assert ngram_join._links(remaining, 90).isEmpty()
        return first.count() + remaining.count()

    assert compared_rows(2000) < 2.2 * compared_rows(1000)
