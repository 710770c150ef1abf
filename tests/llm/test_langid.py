import random

import numpy as np
from odd_texts import ODD_TEXTS

from termgrove.llm import langid

# Made-up languages with different typical syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "ß"], "cc": ["жи", "по", "ра", "ту"]}


def written(lang, rng):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 40)))


def test_gradients_agree_with_finite_differences():
    network = langid.ByteNetwork(["a", "b", "c"], hidden=3)
    network.weights = {k: v.astype(float) for k, v in network.weights.items()}
    x, y = langid._bytes([b"abc", b"cab", b"bbb"]), np.array([0, 1, 2])
    _, grads = network.gradients(x, y)
    rng = np.random.default_rng(1)
    for name, weights in network.weights.items():
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in weights.shape)
            if name.endswith("_in"):
                at = (int(rng.choice([32, 97, 98, 99])), at[1])
            before, loss = weights[at], []
            for step in (1e-3, -1e-3):
                weights[at] = before + step
                loss.append(network.gradients(x, y)[0])
            weights[at] = before
            assert abs((loss[0] - loss[1]) / 2e-3 - grads[name][at]) < 1e-4, (name, at)


def test_held_out_texts_are_recognised(make_docs):
    rng = random.Random(3)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(240)]
    texts = [written(lang, rng) for lang in langs]
    network = langid.train(make_docs(texts[:120], langs[:120]))
    rows = langid.identify(make_docs(texts[120:] + ODD_TEXTS + ["123 !?"], first=120), network).collect()
    assert len(rows) == 120 + len(ODD_TEXTS) + 1
    assert sum(r["lang_pred"] == langs[r["doc_id"]] for r in rows if r["doc_id"] < 240) >= 114
    for r in rows:
        assert 0 <= r["score"] <= 1
        if r["doc_id"] >= 240:
            text = [*ODD_TEXTS, "123 !?"][r["doc_id"] - 240]
            assert (r["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))


def test_without_labels_every_language_is_unknown(make_docs):
    assert langid.train(make_docs([])) is None
    assert [r["lang_pred"] for r in langid.identify(make_docs(["some words"]), None).collect()] == ["und"]


def test_long_words_are_cut_between_characters():
    for word in ["語" * 50, "a" + "ж" * 40, "😀" * 9, "x" * 70]:
        found = langid.runs(word)
        assert max(map(len, found)) <= langid.RUN
        assert "".join(run.decode() for run in found) == word


def test_languages_with_long_texts_only_are_learned(make_docs):
    long = " ".join(["start"] + [f"wort{i}" for i in range(5000)] + ["end"])
    rows = langid.learning_sample(make_docs(["a short text", long], ["aa", "bb"])).collect()
    texts = {r["lang"]: r["text"] for r in rows}
    assert texts["aa"] == "a short text"
    words = texts["bb"].split()
    assert set(words) <= set(long.split()) and len(texts["bb"]) <= langid.SAMPLE_TEXT_CHARS + langid.EXTRACTS
    assert {"wort1", "wort4998"} <= set(words) and len(words) > 1000
