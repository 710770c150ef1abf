"""Index builds and index reshaping jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.stemming import fold_plurals as fold_plurals_expr
from termgrove.functions.stopwords import CORE_STOP_WORDS
from termgrove.operators import postings as P
from termgrove.operators import stats as ST
from termgrove.plans.common import corpus_index, current_docs, dump_lines
from termgrove.session import broadcast_if_bounded, new_work_dir, reducers, spread
from termgrove.sources.corpus import is_text_file
from termgrove.sources.index_text import import_index, render_sorted_lines, render_tab_lines, write_lines
from termgrove.sources.stopword_files import clean_stop_words, log_list_sizes
from termgrove.sources.tables import read_table

log = logging.getLogger(__name__)


def _write_and_read(postings: DataFrame, job: str, doc_col: str = "doc") -> tuple[DataFrame, str]:
    spark = postings.sparkSession
    out = new_work_dir(spark, job)
    P.write_postings(postings, out + "/postings", doc_col=doc_col)
    return spark.read.parquet(out + "/postings"), out


def build_index_stemmed(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Default build over the current corpus, keyed by base name.

    Writes the postings clustered by term and the tab-separated index text
    (one line per term, in ``partitions`` part files) next to them.
    """
    postings, out = _write_and_read(corpus_index(spark, data_dir, P.STEMMED), "build_index_stemmed")
    write_lines(render_tab_lines(postings), out + "/text", partitions or reducers(spark))
    return postings


def build_index_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default build keyed by full path, so equal names in different folders stay apart."""
    return corpus_index(spark, data_dir, P.STEMMED, by_path=True)


def build_index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default build over the shared ``documents`` table, keyed by doc_id; written clustered by term."""
    docs = spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    postings = P.build_index(docs, P.STEMMED, doc_col="doc_id")
    written, _ = _write_and_read(postings, "build_index_documents", doc_col="doc_id")
    return written


def _text_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = current_docs(spark, data_dir)
    return docs.where(is_text_file("path"))


def build_index_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential profile: current '.txt' files, extended stop list, no stemming.

    The postings are written once; from them the globally sorted index text is
    exported (terms in order, items sorted by name and separated by spaces), and
    the run report is logged: files found, indexed and empty, distinct terms and
    postings.
    """
    docs = _text_docs(spark, data_dir)
    out = new_work_dir(spark, "build_index_filtered")
    P.build_index(docs, P.FILTERED).write.mode("overwrite").parquet(out + "/postings")
    postings = spark.read.parquet(out + "/postings")
    render_sorted_lines(postings, out)
    report = ST.index_stats(docs.select("path", "text")).first()
    log.info("sequential build: %d files found, %d indexed, %d empty, %d distinct terms, %d postings",
             report["n_files"], report["n_indexed"], report["n_empty"], report["n_terms"], report["n_postings"])
    return postings


def build_index_custom_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequential profile once per custom stop list, each list replacing the default one.

    Postings are counted once without any stop list, fanned out to every list,
    and each list's words are removed with an anti join keyed by (list_name, term)
    against the stop-word table.  Logs each list's word count.
    """
    stop_lines = read_table(spark, data_dir, "stopword_lines")
    words = clean_stop_words(stop_lines)
    # The stop-word file set is fixed in size, so its list names are collected and
    # every posting is fanned out to each list with an explode, not a join.
    names = sorted(log_list_sizes(stop_lines))
    tokens = P.token_stream(_text_docs(spark, data_dir), ["doc"], "text", "unicode")
    per_doc = tokens.groupBy(F.col("token").alias("term"), "doc").agg(F.count(F.lit(1)).alias("tf"))
    fanned = per_doc.select(F.explode(F.array(*[F.lit(n) for n in names])).alias("list_name"), "term", "doc", "tf")
    # Stop lists are small, but the broadcast still waits for a count to prove it;
    # past the bound the anti join shuffles on (list_name, term) instead.
    stop = broadcast_if_bounded(words.select("list_name", F.col("word").alias("term")))
    kept = fanned.join(stop, ["list_name", "term"], "left_anti")
    return kept.select("list_name", "term", "doc", "tf")


def build_index_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain profile over the dump files read line by line: ASCII words, nothing removed.

    The postings are written once and exported as index text, one line per term
    with tab-separated doc:tf items, hash-partitioned by term into one part file
    per shuffle partition (reducer).
    """
    lines = dump_lines(spark, data_dir).select("doc", F.col("line").alias("text"))
    out = new_work_dir(spark, "build_index_raw")
    P.build_index(lines, P.RAW).write.mode("overwrite").parquet(out + "/postings")
    postings = spark.read.parquet(out + "/postings")
    write_lines(render_tab_lines(postings), out + "/text", reducers(spark))
    return postings


def build_index_lines_stemmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default profile over the dump files read line by line; written clustered by term."""
    lines = dump_lines(spark, data_dir).select("doc", F.col("line").alias("text"))
    written, _ = _write_and_read(P.build_index(lines, P.STEMMED), "build_index_lines_stemmed")
    return written


def normalize_raw_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw dump index in searchable form (stop words dropped, plurals folded), marked normalized."""
    return P.normalize_index(build_index_raw(spark, data_dir))


def conflate_porter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default index re-keyed by full Porter stems."""
    return P.conflate_porter(corpus_index(spark, data_dir, P.STEMMED))


def posting_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested posting list per term of the default index."""
    return P.posting_lists(corpus_index(spark, data_dir, P.STEMMED))


def merge_index_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported indexes plus the fresh normalized default build, counts added; written clustered by term."""
    imported = import_index(read_table(spark, data_dir, "index_lines")).select("term", "doc", "tf")
    fresh = corpus_index(spark, data_dir, P.STEMMED, normalize=True)
    written, _ = _write_and_read(P.merge_postings(imported, fresh), "merge_index_shards")
    return written


def tokenize_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token stream (path, pos, token) of the current corpus under the Unicode rule."""
    return P.token_stream(current_docs(spark, data_dir), ["path"], "text", "unicode", with_position=True)


def tokenize_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token stream (path, line_no, pos, token) of the dump lines under the ASCII rule."""
    lines = read_table(spark, data_dir, "dump_lines")
    t = P.token_stream(lines, ["path", "line_no"], "line", "ascii", with_position=True)
    return t.select("path", "line_no", F.col("pos").cast("int").alias("pos"), "token")


def fold_plurals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary map: each non-stop token of the current corpus, its folded term and occurrences."""
    t = P.token_stream(current_docs(spark, data_dir), [], "text", "unicode")
    t = t.where(~F.col("token").isin(list(CORE_STOP_WORDS)))
    counts = t.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("token", fold_plurals_expr("token").alias("folded"), "occurrences")


def compare_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, doc) pairs where the default and sequential builds of the '.txt' files disagree."""
    docs = _text_docs(spark, data_dir)
    s = P.build_index(docs, P.STEMMED).withColumnRenamed("tf", "tf_stemmed")
    f = P.build_index(docs, P.FILTERED).withColumnRenamed("tf", "tf_filtered")
    both = s.join(f, ["term", "doc"], "full_outer")
    return both.where(~F.col("tf_stemmed").eqNullSafe(F.col("tf_filtered"))).select(
        "term", "doc", "tf_stemmed", "tf_filtered")
