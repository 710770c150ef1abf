"""The distributed model against one written out word by word."""

import math
import re
from collections import Counter

import pytest
import xxhash
from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from termgrove.llm import katz

START, END = object(), object()


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


class Model:
    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in tokens(t))
        self.pairs = Counter(p for t in texts for p in zip([START, *tokens(t)], tokens(t), strict=False))
        self.size = self.words.total()
        by_count = Counter(self.pairs.values())
        self.discount = katz.discounts([by_count[r] for r in range(1, 7)])
        self.unseen = min(0.5, max(Counter(self.words.values())[1], 1) / max(1, self.size))
        self.after = {}
        for (v, w), n in self.pairs.items():
            self.after.setdefault(v, {})[w] = n
        self.times = self.words | {START: len(texts)}

    def word(self, w):
        return (1 - self.unseen) * self.words[w] / self.size if self.words[w] else self.unseen

    def discounted(self, n):
        return n * self.discount[n - 1] if n <= 5 else n

    def weight(self, v):
        after = self.after.get(v, {})
        freed = 1 + sum(n - self.discounted(n) for n in after.values())
        return freed / (self.times.get(v, 0) + 1) / (1 - sum(map(self.word, after)))

    def probability(self, v, w):
        n = self.after.get(v, {}).get(w)
        return self.discounted(n) / (self.times[v] + 1) if n else self.weight(v) * self.word(w)

    def score(self, text):
        return sum(math.log10(self.probability(v, w)) for v, w in zip([START, *tokens(text)], tokens(text), strict=False))


@pytest.mark.parametrize("buckets", [1, 7])
def test_scores_equal_the_written_out_model(make_docs, prose, buckets):
    texts = prose(150, 60) + [t for t in ODD_TEXTS if len(t or "") < 1000] + ["never seen before", "w1 unseen w2"]
    model = Model([t for i, t in enumerate(texts) if i % 5])
    rows = katz.score_texts(make_docs(texts), F.col("doc_id") % 5 == 0, buckets).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        text = texts[r["doc_id"]]
        found = tokens(text)
        assert r["held_out"] == (r["doc_id"] % 5 == 0)
        assert (r["n_tokens"], r["train_tokens"]) == (len(found), model.size)
        assert r["n_known"] == sum(model.words[w] > 0 for w in found)
        base = sum(math.log10((model.words[w] + 1) / (model.size + len(model.words) + 1)) for w in found)
        assert r["base_score"] == pytest.approx(base, rel=1e-4)
        assert r["score"] == pytest.approx(model.score(text), rel=1e-4)


def test_every_context_sums_to_one(prose):
    model = Model(prose(100, 40))
    for context in [START, "w0", "w5", "unseen"]:
        known = sum(model.probability(context, w) for w in model.words)
        assert known + model.probability(context, "unseen") == pytest.approx(1)


def test_tables_without_training_rows(make_docs):
    assert katz.score_texts(make_docs([]), F.lit(False)).count() == 0
    rows = katz.score_texts(make_docs(["a b", None]), F.lit(True)).collect()
    assert {(r["n_tokens"], r["n_known"], r["train_tokens"]) for r in rows} == {(3, 0, 0), (1, 0, 0)}
    assert all(math.isfinite(r["score"]) and r["base_score"] == 0 for r in rows)


def test_more_tokens_go_to_more_buckets(make_docs, prose, monkeypatch):
    texts, most = prose(300, 60), []
    want = {r["doc_id"]: r["score"] for r in katz.score_texts(make_docs(texts), F.lit(False)).collect()}
    monkeypatch.setattr(katz, "TOKENS_PER_BUCKET", 200)
    pairs = katz.pair_buckets
    monkeypatch.setattr(katz, "pair_buckets", lambda docs, frequent, buckets: most.append(buckets) or pairs(docs, frequent, buckets))
    got = {r["doc_id"]: r["score"] for r in katz.score_texts(make_docs(texts), F.lit(False)).collect()}
    assert most == [sum(len(t.split()) for t in texts) // 200] and got == pytest.approx(want, rel=1e-5)


def test_frequent_words_are_found_wherever_they_stand(spark):
    rare = [" ".join(f"r{i}" for i in range(first, first + 50)) for first in range(0, 50_000, 50)]
    texts = ["der Hund"] * 1500 + rare + ["the dog"] * 1500
    docs = spark.createDataFrame([(t, False) for t in texts], "text string, held_out boolean").coalesce(1)
    found = katz.frequent_words(docs)
    counts = dict(zip(found.hashes.tolist(), found.counts.tolist(), strict=True))
    expected = {xxhash.xxh3_64_intdigest(w): 1500 for w in (b"der", b"hund", b"the", b"dog")}
    assert counts == expected | {int(katz.END): len(texts)}
    assert found.train_tokens == sum(len(t.split()) + 1 for t in texts)


def test_a_frequent_pair_is_spread_over_the_buckets(make_docs, prose, monkeypatch):
    monkeypatch.setattr(katz, "BATCH_DOCS", 10)
    texts = [t + " of the" * 60 for t in prose(400, 20)]
    docs = make_docs(texts).withColumn("held_out", F.lit(False))
    frequent = katz.frequent_words(docs)
    assert frequent.pair_counts.max() == 400 * 60
    packed = katz.pair_buckets(docs, frequent, 8)
    sizes = [r["n"] for r in packed.groupBy("bucket").agg(F.sum(F.length("places") / 2).alias("n")).collect()]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 3


def test_each_task_writes_its_counts_to_one_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(katz, "new_work_dir", lambda *_: str(tmp_path / "counts"))
    docs = spark.createDataFrame([(i, f"a b{i % 3} c{i}") for i in range(40)], "doc_id bigint, text string")
    assert katz.score_texts(docs, F.col("doc_id") % 7 == 2).count() == 40
    writers = [p.name.split("-")[1] for p in (tmp_path / "counts").rglob("part-*.parquet")]
    assert writers and len(writers) == len(set(writers))
