"""A whole batch of queries matched against one document after another.

A table of (query, document) matches grows with the number of queries times the number of
documents, far beyond both inputs.  Here the postings and phrase occurrences of a document
come together in one row, and a task scores the document for all queries at once with
arrays.  Only the results leave the task: every match where all are asked for, or else the
best ``k`` of the task's documents per query.

Most of those cannot be among the best of all documents, which two bounds from the ``k``
highest counts of each term show: a score below the k-th highest count of a query's term is
beaten, and so is a document outside of a term's best ``k`` that has nothing but this term.

Every task may still return ``k`` documents per query, so there are no more tasks than cores:
what they return then grows with the queries alone.  Terms and phrases travel as numbers.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termgrove.session import broadcast_if_bounded, checkpoint_table, proven_small

# Largest batch of distinct queries that the tasks hold as arrays, in query terms and bytes.
MAX_QUERY_TERMS = 10_000_000
MAX_QUERY_BYTES = 512 * 1024 * 1024
LOWEST = -(1 << 62)
# Rows that a task returns at once.
ROWS = 200_000


def fits(groups: DataFrame) -> bool:
    """Whether the tasks can hold the terms and phrases of all ``groups``."""
    return proven_small(groups.select("phrase_text", F.inline("terms")), MAX_QUERY_TERMS, MAX_QUERY_BYTES)


def term_bounds(postings: DataFrame, keys: list[str], doc_col: str, k: int) -> DataFrame:
    """Per term (and facet) its k-th best posting, ``kth_tf`` and ``kth_doc``, null where it has fewer, and its lowest count."""
    best = Window.partitionBy(*keys).orderBy(F.col("tf").desc(), F.col(doc_col))
    kth = postings.select(*keys, "tf", doc_col, F.row_number().over(best).alias("n")).where(F.col("n") <= k).where(F.col("n") == k)
    lowest = postings.groupBy(*keys).agg(F.min("tf").alias("lowest"))
    return lowest.join(kth.select(*keys, F.col("tf").alias("kth_tf"), F.col(doc_col).alias("kth_doc")), keys, "left")


class QueryArrays:
    """The signatures as arrays: for each term the signatures that hold it, with its repeat count there."""

    def __init__(self, groups: DataFrame, phrases: list[str], all_bonus: int, phrase_bonus: int):
        table = groups.select("sig_id", "phrase_text", F.transform("terms", lambda t: t["term"]).alias("terms"),
                              F.transform("terms", lambda t: t["qtf"]).alias("qtf"),
                              *(c for c in groups.columns if c == "time")).toArrow().combine_chunks()
        lists = table["terms"].combine_chunks()
        coded = pc.dictionary_encode(lists.flatten())
        codes, qtf = coded.indices.to_numpy(), table["qtf"].combine_chunks().flatten().to_numpy()
        self.terms, self.ids = coded.dictionary, table["sig_id"].to_numpy()
        self.n_terms = pc.list_value_length(lists).to_numpy().astype(np.int32)
        spoken = pc.index_in(table["phrase_text"].combine_chunks(), value_set=pa.array(phrases, table["phrase_text"].type))
        self.n_phrases, self.phrase = len(phrases), pc.fill_null(spoken, len(phrases)).to_numpy()
        sig = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.n_terms)
        order = np.argsort(codes, kind="stable")
        self.sig, self.qtf = sig[order], qtf[order]
        self.starts = np.searchsorted(codes[order], np.arange(len(self.terms) + 1))
        self.all_bonus, self.phrase_bonus = all_bonus, phrase_bonus
        self.time = table["time"].to_numpy() if "time" in table.column_names else None
        self.floor = np.full(len(self.ids), LOWEST)
        self.negative = np.zeros(len(self.ids), bool)

    @classmethod
    def of(cls, fields: dict) -> "QueryArrays":
        """From its plain fields, which need no import of this package where they are read."""
        out = cls.__new__(cls)
        vars(out).update(fields)
        return out

    def set_floor(self, bounds: DataFrame, whole: bool) -> None:
        """Scores that k documents reach (of the ``whole`` index); negative counts of a query's other terms may lower theirs."""
        found = bounds.groupBy("term").agg(F.max("kth_tf").alias("kth_tf"), F.min("lowest").alias("lowest")).toArrow()
        at, codes = found["term"].to_numpy(), np.repeat(np.arange(len(self.terms)), np.diff(self.starts))
        kth, lowest = np.full(len(self.terms), LOWEST), np.zeros(len(self.terms), np.int64)
        kth[at] = pc.fill_null(found["kth_tf"], LOWEST).to_numpy()
        lowest[at] = np.minimum(found["lowest"].to_numpy(), 0)
        loss = np.zeros(len(self.ids), np.int64)
        np.add.at(loss, self.sig, lowest[codes] * self.qtf)
        self.negative = loss < 0
        reached = np.where(kth[codes] == LOWEST, LOWEST, kth[codes] * self.qtf + loss[self.sig])
        if whole:
            np.maximum.at(self.floor, self.sig, reached)
            self.floor += self.all_bonus * (self.n_terms == 1)

    def numbered(self, postings: DataFrame) -> DataFrame:
        """The postings of the queries' terms, with a term's number in place of its text."""
        numbers = pa.table({"term": self.terms, "number": np.arange(len(self.terms), dtype=np.int32)})
        numbers = broadcast_if_bounded(postings.sparkSession.createDataFrame(numbers))
        return postings.join(numbers, "term").drop("term").withColumnRenamed("number", "term")

    def plain_fields(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "terms"}

    def match(self, terms, tf, best, since=None, until=None):
        """(signatures, tf_sum, number of terms met, whether one is among the term's best) of one document."""
        lengths = self.starts[terms + 1] - self.starts[terms]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self.starts[terms] - ends + lengths, lengths)
        sig, counts = self.sig[at], self.qtf[at] * np.repeat(tf, lengths)
        is_best, first = np.repeat(best, lengths), slice(None)
        if self.time is not None:
            shown = (self.time[sig] >= np.repeat(since, lengths)) & (self.time[sig] < np.repeat(until, lengths))
            sig, counts, is_best = sig[shown], counts[shown], is_best[shown]
            # A term in two files of the document is one term met.
            first = np.unique(sig.astype(np.int64) * len(self.starts) + np.repeat(terms, lengths)[shown], return_index=True)[1]
        if total * 8 < len(self.ids):
            found, slot = np.unique(sig, return_inverse=True)
        else:
            found, slot = np.arange(len(self.ids)), sig
        met = np.bincount(slot[first], minlength=len(found))
        if len(tf) and float(np.abs(tf).max()) * float(self.qtf.max()) * len(tf) < 2**53:
            tf_sum = np.bincount(slot, counts, len(found)).astype(np.int64)
        else:
            tf_sum = np.zeros(len(found), np.int64)
            np.add.at(tf_sum, slot, counts)
        top = np.zeros(len(found), bool)
        top[slot[is_best]] = True
        return found, tf_sum, met, top

    def spoken(self, sig, phrases, since=None, until=None):
        """Whether the phrase of each signature is among those of one document."""
        said, out = np.zeros(self.n_phrases + 1, bool), np.zeros(len(sig), bool)
        if self.time is None:
            said[phrases] = True
            return said[self.phrase[sig]]
        for start, end in set(zip(since.tolist(), until.tolist())):
            said[:] = False
            said[phrases[(since == start) & (until == end)]] = True
            out |= said[self.phrase[sig]] & (self.time[sig] >= start) & (self.time[sig] < end)
        return out


class Best:
    """The best ``k`` documents of each signature so far; documents come in order, so of equal scores the first stay."""

    def __init__(self, floor, k: int, doc_type):
        self.lowest = floor - 1
        self.score = np.repeat(self.lowest[:, None], k, axis=1)
        self.doc, self.tf_sum = np.full(self.score.shape, -1, np.int32), np.zeros(self.score.shape, np.int64)
        self.all_terms, self.phrase = np.zeros(self.score.shape, bool), np.zeros(self.score.shape, bool)
        self.docs, self.doc_type = [], doc_type

    def add(self, doc, sig, tf_sum, all_terms, phrase, score) -> None:
        scores = self.score[sig]
        last = np.where(scores == scores.min(axis=1)[:, None], self.doc[sig], -2).argmax(axis=1)
        for kept, new in ((self.score, score), (self.tf_sum, tf_sum), (self.all_terms, all_terms), (self.phrase, phrase), (self.doc, len(self.docs))):
            kept[sig, last] = new
        self.lowest[sig] = self.score[sig].min(axis=1)
        self.docs.append(doc)

    def found(self):
        at = np.nonzero(self.doc >= 0)
        return at[0], pa.array(self.docs, self.doc_type).take(pa.array(self.doc[at])), self.tf_sum[at], self.all_terms[at], self.phrase[at]


def _matcher(bc, doc_col: str, k: int | None, only_all: bool):
    def rows(q, sig, docs, tf_sum, all_terms, phrase):
        names = ["sig_id", doc_col, "tf_sum", "all_terms", "phrase"]
        for i in range(0, len(sig), ROWS):
            part = slice(i, i + ROWS)
            yield pa.RecordBatch.from_arrays([pa.array(q.ids[sig[part]]), docs[part], *(pa.array(x[part]) for x in (tf_sum, all_terms, phrase))], names=names)

    def match(batches):
        q, best, facet = QueryArrays.of(bc.value), None, None
        for batch in batches:
            docs, facets = batch.column(doc_col), batch.column("facet").to_pylist()
            terms, phrases = batch.column("terms"), batch.column("phrases")
            codes, *counts = (x.to_numpy(zero_copy_only=False) for x in terms.flatten().flatten())
            said, *spans = (x.to_numpy() for x in phrases.flatten().flatten())
            ends, said_ends = (np.cumsum([0, *pc.list_value_length(x).to_numpy()]) for x in (terms, phrases))
            for i in range(len(docs)):
                own, occur = slice(ends[i], ends[i + 1]), slice(said_ends[i], said_ends[i + 1])
                sig, tf_sum, met, top = q.match(codes[own], *(x[own] for x in counts))
                phrase = q.spoken(sig, said[occur], *(x[occur] for x in spans)) if said_ends[i] < said_ends[i + 1] else np.zeros(len(sig), bool)
                all_terms = met == q.n_terms[sig]
                if k is None:
                    at = np.flatnonzero(all_terms if only_all else met)
                    yield from rows(q, sig[at], pa.repeat(docs[i], len(at)), tf_sum[at], all_terms[at], phrase[at])
                    continue
                if best is None or facets[i] != facet:
                    if best:
                        yield from rows(q, *best.found())
                    best, facet = Best(q.floor, k, docs.type), facets[i]
                score = tf_sum + q.all_bonus * all_terms + q.phrase_bonus * phrase
                at = np.flatnonzero((met > 0) & (score > best.lowest[sig]) & ((met > 1) | phrase | top | q.negative[sig]))
                if len(at):
                    best.add(docs[i].as_py(), sig[at], tf_sum[at], all_terms[at], phrase[at], score[at])
        if best:
            yield from rows(q, *best.found())
    return match


def match_documents(postings: DataFrame, phrases: tuple[DataFrame, list[str]] | None, groups: DataFrame, doc_col: str = "doc", k: int | None = None,
                    facet: Column | None = None, only_all: bool = False, all_bonus: int = 5, phrase_bonus: int = 10) -> DataFrame:
    """Matches of the signatures ``groups``: (sig_id, doc, tf_sum, all_terms, phrase).

    ``postings`` has one row per term and document.  ``phrases`` are the phrases that occur in
    each document, as numbers (``phrase``) into the list beside them, repeats allowed.  With ``k``
    the result holds the ``k`` best documents of every signature (and ``facet``) and few others;
    with ``only_all`` those that hold all its terms.

    When ``groups`` has a ``time``, postings and phrases count from their ``since`` to before their
    ``until`` only, and a document may have several rows per term, one for each of its files.
    """
    span = ["since", "until"] if "time" in groups.columns else []
    spark, facet_of = postings.sparkSession, F.lit("") if facet is None else facet
    spoken, phrase_list = phrases or (None, [])
    queries = QueryArrays(groups, phrase_list, all_bonus, phrase_bonus)
    postings = queries.numbered(postings.select("term", doc_col, F.col("tf").cast("bigint").alias("tf"), *span))
    best = F.lit(True)
    if k is not None and not span:
        keys = ["term", "facet"]
        postings = checkpoint_table(postings.withColumn("facet", facet_of), "query-postings")
        bounds = checkpoint_table(term_bounds(postings, keys, doc_col, k), "term-bounds")
        queries.set_floor(bounds, facet is None)
        kth_tf, kth_doc = F.col("kth_tf"), F.col("kth_doc")
        best = kth_tf.isNull() | (F.col("tf") > kth_tf) | ((F.col("tf") == kth_tf) & (F.col(doc_col) <= kth_doc))
        postings = postings.join(broadcast_if_bounded(bounds.select(*keys, "kth_tf", "kth_doc")), keys)
    held = postings.select(doc_col, F.struct("term", "tf", best.alias("best"), *span).alias("held"))
    if spoken is None:
        held = held.withColumn("said", F.lit(None).cast("struct<phrase:int>"))
    else:
        held = held.unionByName(spoken.select(doc_col, F.struct("phrase", *span).alias("said")), allowMissingColumns=True)
    docs = held.groupBy(doc_col).agg(F.collect_list("held").alias("terms"), F.collect_set("said").alias("phrases")).where(F.size("terms") > 0)
    docs = docs.select(doc_col, facet_of.alias("facet"), "terms", "phrases")
    if k is not None:
        cores = spark.sparkContext.defaultParallelism
        docs = docs.coalesce(cores) if facet is None else docs.repartitionByRange(cores, "facet", doc_col)
    schema = T.StructType([T.StructField("sig_id", T.LongType()), T.StructField(doc_col, postings.schema[doc_col].dataType), T.StructField("tf_sum", T.LongType()),
                           T.StructField("all_terms", T.BooleanType()), T.StructField("phrase", T.BooleanType())])
    matcher = _matcher(spark.sparkContext.broadcast(queries.plain_fields()), doc_col, k, only_all)
    return docs.sortWithinPartitions("facet", doc_col).mapInArrow(matcher, schema)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
