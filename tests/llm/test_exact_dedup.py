import hashlib
import re
from collections import defaultdict

from odd_texts import ODD_TEXTS

from termgrove.llm import exact_dedup


def expected(texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append(i)
    out = {}
    for text, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        out |= {i: (keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids}
    return out


def test_groups_equal_a_plain_comparison(make_docs, prose):
    texts = prose(100, 4, vocabulary=6) + ODD_TEXTS + ["a b", "ab ", "a\tb\n", "a b", "🙂 🙂", "🙂🙂", "one copy"] + ["hot text"] * 200
    docs = make_docs(texts)
    rows = exact_dedup.group_copies(docs).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == expected(texts)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.select("doc_id").collect()) == sorted(r["doc_id"] for r in rows if r["kept"])


def test_a_filter_in_parts_changes_nothing(make_docs, prose, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_WORDS", 16)
    texts = prose(200, 3, vocabulary=20)
    rows = exact_dedup.group_copies(make_docs(texts)).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in rows} == expected(texts)
    assert {r["doc_id"] for r in exact_dedup.drop_copies(make_docs(texts)).collect()} == {r["doc_id"] for r in rows if r["kept"]}


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y y")], "doc_id long, text string")
    assert sorted(map(str, exact_dedup.drop_copies(docs).collect())) == ["Row(doc_id=1, text='x')", "Row(doc_id=None, text='y y')"]
    assert sum(r["kept"] for r in exact_dedup.group_copies(docs).collect()) == 2


def test_empty_table(make_docs):
    assert exact_dedup.group_copies(make_docs([])).count() == 0
    assert exact_dedup.drop_copies(make_docs([])).count() == 0
