"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a word's bytes in both directions and gives each position a
probability for every language.  A document's probabilities are the mean over all
positions of all its words.  Words are lower-cased in A-Z, stand between two blanks, and
are read in runs of at most 32 bytes that end between characters, so each distinct run of a
batch is read once.

Training is backpropagation through time in numpy on the driver, over the distinct words
of a bounded sample: at most ``DOCS_PER_LANGUAGE`` labelled texts of each language, those of
up to ``SAMPLE_TEXT_CHARS`` characters first.  Longer ones give as many characters, in
extracts from all over the text.  Prediction reads every whole text.

Null texts and texts without a letter get ``und`` and score 0, as do all texts when no
labelled row exists.  Repeated rows are predicted row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termgrove.session import checkpoint_table

DOCS_PER_LANGUAGE = 150
SAMPLE_TEXT_CHARS = 20_000
EXTRACTS = 20  # from a longer text
RUN = 32
HIDDEN = 16
STEPS = 1500
BATCH = 256


def runs(text: str) -> list[bytes]:
    """The text's words as bytes, long ones in runs of at most 32."""
    words = text.encode().lower().split()
    if len(max(words, key=len, default=b"")) <= RUN:
        return words
    return [run for w in words for run in _cut(w)]


def _cut(word: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(word):
        end = start + RUN
        while end < len(word) and word[end] & 0xC0 == 0x80:  # inside a character
            end -= 1
        yield word[start:end]
        start = end


def _bytes(words: list[bytes]) -> np.ndarray:
    """Words of one length as a matrix of byte values, with a blank on either side."""
    inner = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
    return np.pad(inner, ((0, 0), (1, 1)), constant_values=32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one per direction, and a softmax at every position."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        self.weights = {"out": rng.normal(0, 0.1, (2 * hidden, len(languages))), "out_bias": np.zeros(len(languages))}
        for way in ("forth", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, 0.3, (256, 3 * hidden))  # update gate, reset gate, candidate
            self.weights[f"{way}_state"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden))
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each byte of ``x`` (batch, time), and what the gradient needs."""
        into, state, n = self.weights[f"{way}_in"][x], self.weights[f"{way}_state"], self.hidden
        h, states, kept = np.zeros((len(x), n), np.float32), [], []
        for t in range(x.shape[1]):
            mixed = h @ state
            gates = _sigmoid(into[:, t, : 2 * n] + mixed[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(into[:, t, 2 * n :] + reset * mixed[:, 2 * n :])
            kept.append((h, update, reset, new, mixed[:, 2 * n :]))
            h = new + update * (h - new)
            states.append(h)
        return np.stack(states, 1), kept

    def _states(self, x: np.ndarray) -> tuple[np.ndarray, list, list]:
        forth, kept_forth = self._read("forth", x)
        back, kept_back = self._read("back", x[:, ::-1])
        return np.concatenate([forth, back[:, ::-1]], 2), kept_forth, kept_back

    def _softmax(self, states: np.ndarray) -> np.ndarray:
        logits = states @ self.weights["out"] + self.weights["out_bias"]
        e = np.exp(logits - logits.max(-1, keepdims=True))
        return e / e.sum(-1, keepdims=True)

    def label(self, x: np.ndarray) -> np.ndarray:
        """Language probabilities at every position: (batch, time, language)."""
        return self._softmax(self._states(x)[0])

    def _through_time(self, way: str, x: np.ndarray, kept: list, d_states: np.ndarray, grads: dict) -> None:
        state, n = self.weights[f"{way}_state"], self.hidden
        d_state, d_into = np.zeros_like(state), np.zeros((*x.shape, 3 * n), np.float32)
        dh = np.zeros((len(x), n), np.float32)
        for t in reversed(range(x.shape[1])):
            h, update, reset, new, mixed = kept[t]
            dh = dh + d_states[:, t]
            d_new = dh * (1 - update) * (1 - new**2)
            d_update = dh * (h - new) * update * (1 - update)
            d_reset = d_new * mixed * reset * (1 - reset)
            d_into[:, t] = np.concatenate([d_update, d_reset, d_new], 1)
            d_mixed = np.concatenate([d_update, d_reset, d_new * reset], 1)
            d_state += h.T @ d_mixed
            dh = dh * update + d_mixed @ state.T
        grads[f"{way}_state"] = d_state
        grads[f"{way}_in"] = np.zeros_like(self.weights[f"{way}_in"])
        np.add.at(grads[f"{way}_in"], x, d_into)

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient for every weight."""
        states, forth, back = self._states(x)
        d = self._softmax(states)
        rows = np.arange(len(x))
        loss = -float(np.log(d[rows, :, y] + 1e-9).mean())
        d[rows, :, y] -= 1
        d /= x.size
        grads = {"out": np.tensordot(states, d, ((0, 1), (0, 1))), "out_bias": d.sum((0, 1))}
        d_states = d @ self.weights["out"].T
        self._through_time("forth", x, forth, d_states[:, :, : self.hidden], grads)
        self._through_time("back", x[:, ::-1], back, d_states[:, ::-1, self.hidden :], grads)
        return loss, grads

    def fit(self, words: list[bytes], languages: np.ndarray, steps: int = STEPS, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over batches of words of equal length, each language equally often."""
        rng = np.random.default_rng(seed)
        lengths = np.array([len(w) for w in words])
        pools = []
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            pools.append((_bytes([words[i] for i in at]), languages[at]))
        share = np.array([len(y) for _, y in pools], float)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            x, y = pools[rng.choice(len(pools), p=share / share.sum())]
            weight = 1 / np.bincount(y)[y]
            chosen = rng.choice(len(y), BATCH, p=weight / weight.sum())
            _, grads = self.gradients(x[chosen], y[chosen])
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= now * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)

    def pool(self, texts: list[list[bytes]]) -> np.ndarray:
        """Mean language probabilities over all positions of each text's words."""
        index: dict[bytes, int] = {}
        at = [np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words)) for words in texts]
        distinct = list(index)
        lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
        sums = np.zeros((len(distinct), len(self.languages)), np.float32)
        for n in np.unique(lengths):
            same = np.flatnonzero(lengths == n)
            for part in np.array_split(same, -(-len(same) // 4096)):
                sums[part] = self.label(_bytes([distinct[i] for i in part]))[:, 1:-1].sum(1)
        return np.array([sums[i].sum(0) / max(1, lengths[i].sum()) for i in at]).reshape(len(texts), -1)


def _extracts(text: Column) -> Column:
    """Evenly spaced parts of a long text, without the words cut at their ends."""
    size = SAMPLE_TEXT_CHARS // EXTRACTS
    step = (F.length(text) - size) / (EXTRACTS - 1)
    parts = [F.substr(text, (step * i).cast("int") + 1, F.lit(size)) for i in range(EXTRACTS)]
    return F.concat_ws(" ", *[F.regexp_replace(part, r"^\S{0,40}\s|\s\S{0,40}$", " ") for part in parts])


def learning_sample(labelled: DataFrame) -> DataFrame:
    """Up to ``DOCS_PER_LANGUAGE`` texts of each language, short ones first, chosen by a hash of doc_id."""
    known = labelled.where("text is not null and lang is not null")
    long = F.length("text") > SAMPLE_TEXT_CHARS
    by_hash = Window.partitionBy("lang").orderBy("long", F.xxhash64("doc_id"), "doc_id")
    ranked = known.select("doc_id", "lang", long.alias("long")).withColumn("n", F.row_number().over(by_hash))
    ids = checkpoint_table(ranked.where(F.col("n") <= DOCS_PER_LANGUAGE).select("doc_id", "long").distinct(), "language-sample")
    chosen = known.select("doc_id", "text", "lang", long.alias("long")).join(F.broadcast(ids), ["doc_id", "long"], "left_semi")
    return chosen.select(F.when(F.col("long"), _extracts(F.col("text"))).otherwise(F.col("text")).alias("text"), "lang")


def train(labelled: DataFrame) -> ByteNetwork | None:
    """A network trained on a bounded sample of ``labelled`` (doc_id, text, lang); None without labels."""
    rows = sorted(tuple(r) for r in learning_sample(labelled).collect())
    languages = sorted({lang for _, lang in rows})
    words = sorted({(w, lang) for text, lang in rows for w in runs(text)})
    if not words:
        return None
    network = ByteNetwork(languages)
    network.fit([w for w, _ in words], np.array([languages.index(lang) for _, lang in words]))
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """doc_id, lang_pred and score (the language's pooled probability) for every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = [bool(t and network and any(map(str.isalpha, t))) for t in texts]
            label, score = ["und"] * len(texts), [0.0] * len(texts)
            if any(known):
                at = np.flatnonzero(known)
                pooled = network.pool([runs(texts[i]) for i in at])
                for i, p in zip(at, pooled, strict=True):
                    label[i], score[i] = network.languages[int(p.argmax())], float(min(1.0, p.max()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(label, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
