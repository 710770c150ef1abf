"""Scoring texts with a Katz backoff model over words.

Tokens are white-space words, lower-cased in A-Z, and one end token per text.  A token
seen after its predecessor in training has the probability of its Good-Turing discounted
count; any other gets its word probability times the predecessor's backoff weight.  The
weight spreads exactly what the discounts have freed, and one reserved event, over the
words not seen there, so each context sums to one.

The corpus is read once.  Token pairs go to buckets by word, packed as arrays, and one
pass over a bucket counts its pairs and scores their occurrences.  It leaves one table of
sums per document, sums per context (from which the backoff weights follow), and
the occurrences that back off, which meet their context's weight in a join.  Frequent
words and pairs are found over all texts beforehand and counted.  A frequent word is
spread over all buckets by predecessor, a frequent pair by batch of documents.

Null texts are empty and hold the end token alone.  Repeated rows count as often as they
occur.  Without training rows every word is unknown.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from termgrove.llm.words import whole_text
from termgrove.session import new_work_dir

FREQUENT_SHARE = 0.001
KEPT_WORDS = 10_000  # counts that a task keeps while it looks for frequent words
DISCOUNTED = 5  # counts up to this are discounted
TOKENS_PER_BUCKET = 1_300_000  # as many have been counted in executors of 3 GB
BATCH_DOCS = 2000  # per row of packed pairs; at most 32,767
START, END = np.uint64(0), np.uint64(1)
IDS = pa.list_(pa.struct([("id", pa.string()), ("tokens", pa.int64()), ("held_out", pa.bool_())]))
COUNTS = ["once", "twice", "three", "four", "five"]


class Frequent(NamedTuple):
    """Hashes of frequent words and pairs (sorted) with their training counts; the size of the training texts and of all.

    ``before`` and ``followers`` have each pair's first word and the training count of its second.
    """

    hashes: np.ndarray
    counts: np.ndarray
    pairs: np.ndarray
    pair_counts: np.ndarray
    before: np.ndarray
    followers: np.ndarray
    train_tokens: int
    all_tokens: int


def _words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def _hash(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _largest(found: Counter, size: int) -> Counter:
    """The ``size`` largest counts, less the next one.

    However often this is applied while words are added, no count falls short by more than
    the number of all words divided by ``size``: what one count loses, ``size`` others lose too.
    """
    if len(found) <= size:
        return found
    counts = np.fromiter(found.values(), np.int64, len(found))
    least = int(np.partition(counts, -size - 1)[-size - 1])
    return Counter({w: n - least for w, n in found.items() if n > least})


def _candidates(docs: DataFrame) -> tuple[list[bytes], int]:
    """Every word with at least ``FREQUENT_SHARE`` of all words, and some just below; the number of all words."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = Counter(), 0
        for batch in batches:
            for text in batch.column("text"):
                words = _words(text.as_py())
                found.update(words)
                total += len(words)
                if len(found) > 2 * KEPT_WORDS:
                    found = _largest(found, KEPT_WORDS)
        found = _largest(found, KEPT_WORDS)
        # The row without a word has the number of all words.
        yield pa.RecordBatch.from_arrays([pa.array([None, *found], pa.binary()), pa.array([total, *found.values()], pa.int64())], ["word", "n"])

    share = FREQUENT_SHARE - 1 / KEPT_WORDS
    merged = docs.select("text").mapInArrow(summarize, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # No more words than this can have the share.
    top = merged.orderBy(F.desc("n"), F.asc_nulls_first("word")).limit(int(1 / share) + 2).collect()
    total = top[0]["n"] if top else 0
    return sorted(bytes(r["word"]) for r in top if r["word"] is not None and r["n"] >= share * total), total


def _pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return word ^ (before * np.uint64(0x9E3779B97F4A7C15))


def frequent_words(docs: DataFrame) -> Frequent:
    """Exact training counts of the words and pairs that make up a large share of all texts.

    ``docs`` has text and held_out.  Both words of a frequent pair are frequent too, so only
    pairs of these are counted.
    """
    words, total = _candidates(docs)
    # Positions: 0 for all other words, then the frequent ones, the end and the start.
    size, places = len(words) + 3, {w: i for i, w in enumerate(words, 1)}
    end, start = size - 2, size - 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((2, size * size), np.int64)  # by held_out
        for batch in batches:
            for held, text in zip(batch.column("held_out").to_pylist(), batch.column("text"), strict=True):
                split = _words(text.as_py())
                line = np.empty(len(split) + 2, np.int64)
                line[0], line[-1] = start, end
                line[1:-1] = np.fromiter(map(places.get, split, repeat(0)), np.int64, len(split))
                np.add.at(found[int(held)], line[:-1] * size + line[1:], 1)
        learned, every = found[0].reshape(size, size), found.sum(0).reshape(size, size)
        before, word = np.nonzero(every[1:, 1:])
        before, word = before + 1, word + 1
        # Rows without a first word have the counts of the second alone.
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*[-1] * size, *before.tolist()], pa.int32()),
                pa.array([*range(size), *word.tolist()], pa.int32()),
                pa.array(np.concatenate([learned.sum(0), learned[before, word]])),
                pa.array(np.concatenate([every.sum(0), every[before, word]])),
            ],
            ["before", "word", "learned", "every"],
        )

    counted = docs.select("text", "held_out").mapInArrow(count, "before int, word int, learned bigint, every bigint")
    summed = counted.groupBy("before", "word").agg(F.sum("learned").alias("learned"), F.sum("every").alias("every"))
    # Few pairs can have the share, as each of them takes as much of the texts.
    rows = summed.where((F.col("before") < 0) | (F.col("every") >= FREQUENT_SHARE * total)).collect()
    totals = np.zeros(size, np.int64)
    for r in rows:
        if r["before"] < 0:
            totals[r["word"]] = r["learned"]
    hashes = np.concatenate([[np.uint64(0)], _hash(words), [END, START]])
    pairs = np.array([(r["before"], r["word"], r["learned"]) for r in rows if r["before"] >= 0], np.int64).reshape(-1, 3)
    keys = _pair_hash(hashes[pairs[:, 0]], hashes[pairs[:, 1]])
    pairs = pairs[np.argsort(keys)]
    order = 1 + np.argsort(hashes[1:start])
    return Frequent(
        hashes[order],
        totals[order],
        np.sort(keys),
        pairs[:, 2],
        hashes[pairs[:, 0]],
        totals[pairs[:, 1]],
        int(totals.sum()),
        total,
    )


def _runs(*sorted_keys: np.ndarray) -> np.ndarray:
    """Starts of runs of equal keys."""
    new = np.ones(len(sorted_keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in sorted_keys])
    return np.flatnonzero(new)


def _known(keys: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are among the sorted hashes, and their counts, which mean nothing for the others."""
    if not len(hashes):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    return hashes[at] == keys, counts[at]


def pair_buckets(docs: DataFrame, frequent: Frequent, buckets: int) -> DataFrame:
    """Token pairs by bucket, each row one batch of documents.

    ``words`` are distinct words with their number of predecessors, ``before`` those with
    their number of occurrences, ``places`` the documents of these (twice the position in
    the batch, plus one if held out).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 24
        for whole in batches:
            for batch in (whole.slice(i, BATCH_DOCS) for i in range(0, whole.num_rows, BATCH_DOCS)):
                tokens = [np.concatenate([[START], _hash(_words(t)), [END]]) for t in batch.column("text").to_pylist()]
                held = batch.column("held_out").to_numpy(zero_copy_only=False)
                sizes = np.array([len(t) - 1 for t in tokens])
                place = np.repeat(2 * np.arange(len(tokens)) + held, sizes).astype("<u2")
                before = np.concatenate([t[:-1] for t in tokens])
                word = np.concatenate([t[1:] for t in tokens])
                by_pair = np.flatnonzero(_known(word, frequent.hashes, frequent.counts)[0])
                key = word.copy()
                key[by_pair] = _pair_hash(before[by_pair], word[by_pair])
                by_batch = by_pair[_known(key[by_pair], frequent.pairs, frequent.pair_counts)[0]]
                key[by_batch] = _pair_hash(np.uint64([name + 1]), key[by_batch])
                bucket = (key >> np.uint64(20)) % np.uint64(buckets)
                order = np.lexsort((before, word, bucket))
                bucket, word, before, place = bucket[order], word[order], before[order], place[order]
                starts = _runs(bucket)
                rows = {k: [] for k in ("bucket", "batch", "words", "befores", "before", "times", "places", "docs")}
                for start, end in zip(starts, np.append(starts[1:], len(bucket)), strict=True):
                    w, v = word[start:end], before[start:end]
                    pairs = _runs(w, v)
                    words = _runs(w[pairs])
                    rows["bucket"].append(int(bucket[start]))
                    rows["words"].append(w[pairs][words].tobytes())
                    rows["befores"].append(np.diff(words, append=len(pairs)).astype("<u4").tobytes())
                    rows["before"].append(v[pairs].tobytes())
                    rows["times"].append(np.diff(pairs, append=len(w)).astype("<u4").tobytes())
                    rows["places"].append(place[start:end].tobytes())
                n = len(rows["bucket"])
                rows["batch"], rows["docs"] = [name] * n, [len(tokens)] * n
                # The documents themselves travel with the first row.
                ids = zip(batch.column("doc_id").to_pylist(), sizes.tolist(), held.tolist(), strict=True)
                first = [{"id": i, "tokens": k, "held_out": h} for i, k, h in ids]
                rows["ids"] = [first] + [None] * (n - 1)
                name += 1
                yield pa.RecordBatch.from_pydict(rows, schema=packed)

    binary = ["words", "befores", "before", "times", "places"]
    packed = pa.schema(
        [("bucket", pa.int32()), ("batch", pa.int64()), *[(k, pa.binary()) for k in binary], ("docs", pa.int32()), ("ids", IDS)]
    )
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text", "held_out")
    return rows.mapInArrow(pack, from_arrow_schema(packed))


COUNTED = pa.schema(
    [
        ("kind", pa.string()),
        ("batch", pa.int64()),
        ("context", pa.int64()),
        ("place", pa.int32()),
        ("followers", pa.int64()),
        *[(c, pa.int64()) for c in COUNTS],
        ("logs", pa.binary()),
        ("tallies", pa.binary()),
        ("totals", pa.list_(pa.int64())),
        ("ids", IDS),
    ]
)


def _decoded(column: pa.ChunkedArray, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The packed arrays of a column joined, and the row of each element."""
    arrays = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate(arrays), np.repeat(np.arange(len(arrays)), [len(a) for a in arrays])


def count_bucket(rows: pa.Table, frequent: Frequent) -> pa.Table:
    """Counts all pairs of a bucket and sums up what their occurrences contribute."""
    words, _ = _decoded(rows["words"], "<u8")
    word = np.repeat(words, _decoded(rows["befores"], "<u4")[0])
    before, row = _decoded(rows["before"], "<u8")
    times = _decoded(rows["times"], "<u4")[0].astype(np.int64)
    place = _decoded(rows["places"], "<u2")[0]
    pair = np.repeat(np.arange(len(word), dtype=np.int32), times)
    learned = times - np.bincount(pair, place & 1, len(word)).astype(np.int64)

    # Training counts of the pairs and of their words.
    order = np.lexsort((before, word))
    pairs, words = _runs(word[order], before[order]), _runs(word[order])
    pair_counts, word_counts = np.add.reduceat(learned[order], pairs), np.add.reduceat(learned[order], words)
    pair_count, word_count = np.empty_like(learned), np.empty_like(learned)
    pair_count[order] = np.repeat(pair_counts, np.diff(pairs, append=len(order)))
    word_count[order] = np.repeat(word_counts, np.diff(words, append=len(order)))
    is_frequent, known = _known(word, frequent.hashes, frequent.counts)
    word_count = np.where(is_frequent, known, word_count)
    # Frequent pairs lie in many buckets; what they add to totals and contexts is counted once, outside.
    common, known = _known(_pair_hash(before, word), frequent.pairs, frequent.pair_counts)
    pair_count = np.where(common, known, pair_count)
    pair_counts = np.where(common[order][pairs], 0, pair_counts)
    rare = word_counts[~is_frequent[order][words]]
    totals = [int((rare > 0).sum()), int((rare == 1).sum()), *[int((pair_counts == r).sum()) for r in range(1, DISCOUNTED + 2)]]

    # Contexts: the words seen after each, and how many pairs have a discounted count.
    seen = np.flatnonzero(pair_counts > 0)
    seen = seen[np.argsort(before[order][pairs[seen]], kind="stable")]
    context = before[order][pairs[seen]]
    starts = _runs(context) if len(seen) else np.zeros(0, np.int64)

    def per_context(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(np.int64), starts) if len(seen) else np.zeros(0, np.int64)

    contexts = {"context": context[starts].view(np.int64), "followers": per_context(word_count[order][pairs[seen]])}
    for r, column in enumerate(COUNTS, 1):
        contexts[column] = per_context(pair_counts[seen] == r)

    # Documents: logarithms that need no further table, and tallies of what does.
    starts = np.cumsum([0, *rows["docs"].to_pylist()])
    slot = starts[row].astype(np.int32)[pair] + (place >> 1)
    size = int(starts[-1])
    logs = np.empty((size, 2), "<f4")
    logs[:, 0] = np.bincount(slot, np.log10(word_count + 1.0)[pair], size)
    logs[:, 1] = np.bincount(slot, np.log10(np.where(pair_count > 0, pair_count, np.maximum(word_count, 1)))[pair], size)
    # Per occurrence: 0 to 4 for a discounted count, 5 for backing off to a known word, 6 to an unknown one, 7 else.
    backs_off = np.where(word_count > 0, DISCOUNTED, DISCOUNTED + 1)
    event = np.where(pair_count == 0, backs_off, np.where(pair_count <= DISCOUNTED, pair_count - 1, DISCOUNTED + 2)).astype(np.int8)
    events = DISCOUNTED + 3
    tallies = np.bincount(slot * np.int64(events) + event[pair], minlength=size * events).reshape(size, events)[:, :-1]
    spans = list(zip(starts[:-1], starts[1:], strict=True))
    documents = {
        "batch": rows["batch"],
        "ids": rows["ids"],
        "logs": [logs[a:b].tobytes() for a, b in spans],
        "tallies": [tallies[a:b].astype("<u2" if tallies[a:b].max() < 1 << 16 else "<u4").tobytes() for a, b in spans],
    }
    off = np.flatnonzero((pair_count == 0)[pair])
    backoff = {
        "batch": rows["batch"].to_numpy()[row[pair[off]]],
        "place": (place[off] >> 1).astype(np.int32),
        "context": before[pair[off]].view(np.int64),
    }
    kinds = {"context": contexts, "document": documents, "backoff": backoff, "total": {"totals": [totals]}}
    return pa.concat_tables([_counted(kind, columns) for kind, columns in kinds.items()])


def _counted(kind: str, columns: dict) -> pa.Table:
    """A table of the common schema, with nulls where ``columns`` has nothing."""
    size = len(next(iter(columns.values())))
    given = {f.name: pa.nulls(size, f.type) for f in COUNTED} | columns | {"kind": [kind] * size}
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, f.type) for f, c in zip(COUNTED, given.values(), strict=True)], COUNTED)


def discounts(pairs_by_count: list[int]) -> list[float]:
    """Good-Turing discount factors for counts 1 to 5, from the number of pairs seen 1 to 6 times."""
    n = [0, *pairs_by_count]
    last = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 0.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - last) / (1 - last) if n[r] and last < 1 else 0.0
        out.append(d if 0 < d < 1 else 1 - 0.5 / r)  # too few pairs for an estimate
    return out


def frequent_contexts(spark: SparkSession, frequent: Frequent) -> DataFrame:
    """What the frequent pairs seen in training add to their contexts."""
    rows = zip(frequent.before.view(np.int64).tolist(), frequent.followers.tolist(), frequent.pair_counts.tolist(), strict=True)
    return spark.createDataFrame(
        [(v, followers, *[int(n == r) for r in range(1, DISCOUNTED + 1)]) for v, followers, n in rows if n],
        ", ".join(f"{c} bigint" for c in ("context", "followers", *COUNTS)),
    )


def _document_sums(rows: pd.DataFrame) -> pd.DataFrame:
    """Adds up the buckets' sums for the documents of one batch."""
    ids = next(x for x in rows["ids"] if x is not None)
    logs = sum(np.frombuffer(x, "<f4").astype(float).reshape(len(ids), 2) for x in rows["logs"])
    tallies = 0
    for x in rows["tallies"]:
        wide = len(x) // (len(ids) * (DISCOUNTED + 2))
        tallies = tallies + np.frombuffer(x, f"<u{wide}").astype(np.int64).reshape(len(ids), -1)
    out = pd.DataFrame({"batch": rows["batch"].iloc[0], "place": np.arange(len(ids))})
    out["doc_id"] = [x["id"] for x in ids]
    out["n_tokens"] = [x["tokens"] for x in ids]
    out["held_out"] = [x["held_out"] for x in ids]
    out["base"], out["logs"], out["tallies"] = logs[:, 0], logs[:, 1], list(tallies)
    return out


def score_texts(docs: DataFrame, held_out: Column, buckets: int | None = None) -> DataFrame:
    """Scores every document with a model of those for which ``held_out`` is false.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (add-one word
    probabilities) and score, both as log10 of the text's probability.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", whole_text().alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    frequent = frequent_words(rows)
    buckets = buckets or max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), frequent.all_tokens // TOKENS_PER_BUCKET)
    path, columns = new_work_dir(spark, "katz"), from_arrow_schema(COUNTED)
    counted = pair_buckets(rows, frequent, buckets).groupBy("bucket").applyInArrow(lambda b: count_bucket(b, frequent), columns)
    # Not partitioned by kind: that would sort all rows in memory and start four files per task.
    counted.write.parquet(path)
    table = spark.read.schema(columns).parquet(path)

    totals = table.where("kind = 'total'").select(F.posexplode("totals").alias("i", "n")).groupBy("i").agg(F.sum("n").alias("n"))
    found = {r["i"]: r["n"] for r in totals.collect()}
    n = max(1, frequent.train_tokens)
    vocabulary = found.get(0, 0) + int((frequent.counts > 0).sum())
    discount = discounts([found.get(r + 1, 0) + int((frequent.pair_counts == r).sum()) for r in range(1, DISCOUNTED + 2)])
    unseen = min(0.5, max(found.get(1, 0), 1) / n)  # probability of all unknown words together

    freed = sum((F.sum(c) * r * (1 - d) for r, (c, d) in enumerate(zip(COUNTS, discount, strict=True), 1)), F.lit(1.0))
    contexts = table.where("kind = 'context'").select("context", "followers", *COUNTS).union(frequent_contexts(spark, frequent))
    weights = contexts.groupBy("context").agg(
        (F.log10(freed) - F.log10(1 - F.sum("followers") * ((1 - unseen) / n))).alias("weight")
    )
    backoff = table.where("kind = 'backoff'").groupBy("context", "batch", "place").agg(F.count("*").alias("times"))
    corrections = backoff.join(weights, "context").groupBy("batch", "place").agg(F.sum(F.col("weight") * F.col("times")).alias("backoff"))

    sums = table.where("kind = 'document'").select("batch", "logs", "tallies", "ids").groupBy("batch").applyInPandas(
        _document_sums,
        "batch bigint, place bigint, doc_id string, n_tokens bigint, held_out boolean, base double, logs double, tallies array<bigint>",
    )
    factors = [*map(np.log10, discount), np.log10((1 - unseen) / n), np.log10(unseen)]
    tallied = sum(F.get("tallies", F.lit(i)) * float(f) for i, f in enumerate(factors))
    return sums.join(corrections, ["batch", "place"], "left").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.get("tallies", F.lit(DISCOUNTED + 1))).alias("n_known"),
        F.lit(frequent.train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * float(np.log10(frequent.train_tokens + vocabulary + 1))).alias("base_score"),
        # A word's count plus one divides the probabilities of what follows it, so their sum is that of the base score.
        (F.col("logs") - F.col("base") + tallied + F.coalesce("backoff", F.lit(0.0))).alias("score"),
    )
