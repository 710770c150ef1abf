from collections import Counter, defaultdict

import pytest
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from termgrove.llm import mixing


def targets(sizes):
    """Shares the total by weight, source after source, until none is above three times its size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    found, rest, left = {}, sum(sizes.values()), set(sizes)
    while left:
        share = {s: rest * weight[s] / sum(weight[x] for x in left) for s in left}
        over = {s for s in left if share[s] > 3 * sizes[s]}
        if not over:
            return found | share
        for s in over:
            found[s] = 3 * sizes[s]
            rest -= found[s]
        left -= over
    return found


def test_targets_are_met_and_shared_by_weight(make_docs, prose):
    texts = prose(600, 40) + ODD_TEXTS
    sources = [[None, "a", "b", "b", "b", "c", "Z", "c"][i % 8] for i in range(len(texts))]
    docs = make_docs(texts, sources=sources)
    rows = mixing.mix_sizes(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    size, taken, largest = Counter(), Counter(), defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode().split())
        assert 0 <= r["taken"] <= 3 * r["size"]
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    expected = targets(size)
    for r in rows:
        assert r["source_size"] == size[r["source"]]
        assert r["target"] == pytest.approx(expected[r["source"]])
    for s in size:
        assert abs(taken[s] - expected[s]) <= largest[s]

    again = {r["doc_id"]: r["taken"] for r in mixing.mix_sizes(docs.repartition(3)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in rows}
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert Counter(r["doc_id"] for r in mixed.select("doc_id").collect()) == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})


def test_one_source_and_no_rows(make_docs):
    assert [r["taken"] for r in mixing.mix_sizes(make_docs(["a b", "c"])).orderBy("doc_id").collect()] == [2, 1]
    assert mixing.mix_sizes(make_docs([])).count() == 0


@pytest.mark.parametrize("every, heavy, expected_heavy, expected_light", [(2, 3.0, 1.5, 0.5), (10, 50.0, 3.0, 7 / 9)])
def test_documents_are_taken_in_proportion_to_their_weights(make_docs, every, heavy, expected_heavy, expected_light):
    """Heavy documents get their multiple of copies, or three where that would be more."""
    docs = make_docs(["one two three"] * 4000)
    rows = mixing.mix_sizes(docs, F.when(F.col("doc_id") % every == 0, heavy).otherwise(1.0)).collect()
    copies = {True: [], False: []}
    for r in rows:
        copies[r["doc_id"] % every == 0].append(r["copies"])
    assert sum(copies[True]) / len(copies[True]) == pytest.approx(expected_heavy, abs=0.05)
    assert sum(copies[False]) / len(copies[False]) == pytest.approx(expected_light, abs=0.05)
    assert set(copies[True]) <= {1, 2, 3} and set(copies[False]) <= {0, 1}
    assert abs(sum(r["taken"] for r in rows) - 12000) <= 3


def test_short_texts_are_taken_half_as_often(make_docs):
    docs = make_docs(["word " * 10, "word " * 200] * 1500)
    copies = Counter()
    for r in mixing.mix_sizes(docs).collect():
        copies[r["size"]] += r["copies"]
    assert copies[10] / copies[200] == pytest.approx(0.5, abs=0.06)
