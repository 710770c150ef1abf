"""Corpus, document and index reports over the current file listing and the dump files."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.stopwords import CORE_STOP_WORDS, EXTENDED_STOP_WORDS
from termgrove.functions.text import base_name, decode_utf8_lenient, parent_folder, segment_after
from termgrove.functions.tokens import tokens
from termgrove.operators import postings as P
from termgrove.operators import stats as ST
from termgrove.plans.common import corpus_index, corpus_listing, current_docs, dataset_keyed_docs, dump_lines
from termgrove.session import broadcast_if_bounded, checkpoint_table, new_work_dir
from termgrove.sources.corpus import CORPUS_ROOT, current_files, current_listing, is_text_file
from termgrove.sources.index_text import import_index
from termgrove.sources.tables import read_table

log = logging.getLogger(__name__)

DATASET_PREFIX = CORPUS_ROOT + "/"


def current_corpus_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current version per path, with the number of distinct versions seen; written as a table."""
    snap = current_listing(corpus_listing(spark, data_dir), with_versions=True).select(
        "path", "file_id", "modified_at", "listed_at", "length", "n_versions")
    out = new_work_dir(spark, "current_corpus_snapshot")
    snap.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def list_corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current '.txt' and '.xml' files at any depth, with path relative to the corpus root."""
    cur = current_listing(corpus_listing(spark, data_dir))
    name = base_name("path")
    kept = cur.where(name.endswith(".txt") | name.endswith(".xml"))
    rel = F.when(F.col("path").startswith(DATASET_PREFIX),
                 F.substring(F.col("path"), len(DATASET_PREFIX) + 1, 1 << 30)).otherwise(F.col("path"))
    return kept.select("path", rel.alias("rel_path"), F.col("length").alias("bytes"),
                       F.col("modified_at").alias("mtime"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder below the corpus root: its direct '.txt' files, their total MiB, smallest first."""
    cur = current_listing(corpus_listing(spark, data_dir))
    folder = parent_folder("path")
    txt = cur.where(base_name("path").endswith(".txt")).select(folder.alias("path"), "length")
    txt = txt.where(F.col("path").startswith(DATASET_PREFIX))
    per = txt.groupBy("path").agg(
        F.count(F.lit(1)).alias("num_files"),
        (F.sum("length") / F.lit(1048576.0)).alias("size_mb"))
    per = per.select("path", base_name("path").alias("name"), "num_files", "size_mb")
    ranked = ST.global_row_number(per, F.col("size_mb").asc(), F.col("path").asc())
    return ranked.select("path", "name", "num_files", "size_mb", "rank")


def latest_files_per_folder(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Newest ``n`` '.txt' or '.xml' files of each folder by modification time."""
    cur = current_listing(corpus_listing(spark, data_dir))
    name = base_name("path")
    files = cur.where(name.endswith(".txt") | name.endswith(".xml")).select(
        parent_folder("path").alias("folder"), "path", F.col("modified_at").alias("mtime"))
    return ST.top_n_per_group(files, ["folder"], [F.col("mtime").desc(), F.col("path").asc()], n).select(
        "folder", "path", "mtime", "rank")


def base_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by two or more current paths, with the sorted list of those paths."""
    cur = current_listing(corpus_listing(spark, data_dir)).select("path", base_name("path").alias("doc"))
    per = cur.groupBy("doc").agg(F.count(F.lit(1)).alias("n_paths"),
                                 F.array_sort(F.collect_list("path")).alias("paths"))
    return per.where(F.col("n_paths") >= 2).select("doc", "n_paths", "paths")


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current file: tokens, distinct terms after the extended stop list, and emptiness."""
    return ST.document_stats(current_docs(spark, data_dir), EXTENDED_STOP_WORDS)


def dump_document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file read line by line: lines, blank lines, tokens, distinct terms, longest line."""
    return ST.line_file_stats(dump_lines(spark, data_dir).select("path", "line"), EXTENDED_STOP_WORDS)


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row report of the sequential build over the current '.txt' files."""
    docs = current_docs(spark, data_dir).where(is_text_file("path"))
    return ST.index_stats(docs.select("path", "text"), EXTENDED_STOP_WORDS)


def corpus_summary_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset folder: files, bytes, tokens, distinct default-profile terms and empty files.

    Per-file figures are array expressions on the file's row; distinct terms per
    dataset come from (dataset, term) pairs combined map-side, so a dataset holding
    a third of all files is spread over many tasks by term.
    """
    listing = corpus_listing(spark, data_dir)
    files = current_files(listing).select(
        segment_after("path", DATASET_PREFIX).alias("dataset"), "length",
        decode_utf8_lenient("content").alias("text"))
    toks = tokens("text")
    terms = ST.default_terms("text")
    per_file = files.select(
        "dataset", "length", F.size(toks).alias("n_tok"), terms.alias("terms"))
    sums = per_file.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("length").cast("bigint").alias("n_bytes"),
        F.sum("n_tok").cast("bigint").alias("n_tokens"),
        F.count_if(F.size("terms") == 0).alias("n_empty"),
    )
    distinct_terms = (per_file.select("dataset", F.explode("terms").alias("term")).distinct()
                      .groupBy("dataset").agg(F.count(F.lit(1)).alias("n_terms")))
    return sums.join(distinct_terms, "dataset", "left").select(
        "dataset", "n_files", "n_bytes", "n_tokens",
        F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms"),
        F.col("n_empty").cast("bigint").alias("n_empty"))


def approx_distinct_terms(spark: SparkSession, data_dir: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated vocabulary size per dataset folder and overall ('*'), from mergeable HLL sketches.

    Each task keeps one sketch per dataset, so the shuffle carries sketches, not
    terms; the overall figure is the union of the dataset sketches, so no term is
    counted twice over.  With ``lg_config_k`` 16 the relative standard error is
    about 0.4%, so the estimate stays well within 2% of the exact count.
    """
    listing = corpus_listing(spark, data_dir)
    files = current_files(listing).select(
        segment_after("path", DATASET_PREFIX).alias("dataset"),
        decode_utf8_lenient("content").alias("text"))
    terms = files.select("dataset", F.explode(ST.default_terms("text")).alias("term"))
    per = terms.groupBy("dataset").agg(F.hll_sketch_agg("term", lg_config_k).alias("sketch"))
    each = per.select("dataset", F.hll_sketch_estimate("sketch").cast("double").alias("n_terms"))
    overall = per.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit("*").alias("dataset"),
        F.coalesce(F.hll_sketch_estimate("sketch").cast("double"), F.lit(0.0)).alias("n_terms"))
    return each.unionByName(overall)


def _search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_index(spark, data_dir, P.STEMMED, normalize=True)


def top_terms(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent terms of the searchable default index, with cf and df."""
    return ST.top_terms(_search_index(spark, data_dir), n)


def approx_top_terms(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most frequent terms with their total counts.

    Term totals come from one partial-then-final aggregation on ``term`` and the
    cut is a distributed top-n, so the counts are exact and well inside any error
    bound an approximate answer would allow.
    """
    top = ST.top_terms(_search_index(spark, data_dir), n)
    return top.select("rank", "term", F.col("cf").alias("cf_approx"))


def approx_posting_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 0.999 of posting-list length (df)."""
    return ST.posting_length_quantiles(_search_index(spark, data_dir))


def posting_length_by_dataset(spark: SparkSession, data_dir: str,
                              qs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Per dataset folder: approximate quantiles of document frequency in that dataset's searchable index.

    Sizes term-partitioned index shards per corpus slice: the per-dataset index
    keys documents by dataset and name, document frequencies come from one
    partial-then-final count per (dataset, term), and the quantile sketches merge
    map-side, so a dataset holding a third of the corpus is still spread over many
    tasks.  Columns: dataset, q, df_q (dataset null for files outside the root).
    """
    idx = P.build_index(dataset_keyed_docs(current_docs(spark, data_dir)), P.STEMMED, normalize=True)
    per_dataset = idx.select(F.substring_index(F.col("doc"), "/", 1).alias("dataset"), "term")
    return ST.posting_length_quantiles(per_dataset, qs, by=["dataset"]).select(
        F.nullif(F.col("dataset"), F.lit("")).alias("dataset"), "q", "df_q")


def term_top_documents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every term of the searchable default index, its ``n`` documents with the highest counts."""
    idx = _search_index(spark, data_dir)
    return ST.top_n_per_group(idx, ["term"], [F.col("tf").desc(), F.col("doc").asc()], n).select(
        "term", "rank", "doc", "tf")


QUARANTINE_REASONS = ("unreadable", "zero_bytes", "invalid_utf8", "no_terms")


def quarantine_reason(content_col: str = "content") -> F.Column:
    """First problem of a file's bytes, or null: unreadable, zero_bytes, invalid_utf8, no_terms."""
    c = F.col(content_col)
    text = c.cast("string")
    has_term = F.exists(tokens(text), lambda t: ~t.isin(list(CORE_STOP_WORDS)))
    return (F.when(c.isNull(), F.lit("unreadable"))
            .when(F.length(c) == 0, F.lit("zero_bytes"))
            .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
            .when(~has_term, F.lit("no_terms")))


def quarantine_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current files that are unreadable, empty, not UTF-8 or without terms, with the first reason.

    Writes the quarantine to its own table and indexes only the remaining files
    (decoded leniently) next to it.
    """
    listing = corpus_listing(spark, data_dir)
    cur = current_files(listing).select("path", "file_id", "content",
                                        quarantine_reason("content").alias("reason"))
    out = new_work_dir(spark, "quarantine_bad_files")
    cur.where(F.col("reason").isNotNull()).select("path", "file_id", "reason").write.mode(
        "overwrite").parquet(out + "/quarantine")
    good = cur.where(F.col("reason").isNull()).select(
        base_name("path").alias("doc"), decode_utf8_lenient("content").alias("text"))
    P.write_postings(P.build_index(good, P.STEMMED), out + "/postings")
    return spark.read.parquet(out + "/quarantine")


# Reference SQL (DuckDB) over the raw tables, stating what each job returns.

_CURRENT_FILES_SQL = """
current_files AS (
    SELECT * EXCLUDE (content) FROM corpus_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1
)"""

CURRENT_CORPUS_SNAPSHOT_SQL = f"""
WITH {_CURRENT_FILES_SQL},
versions AS (SELECT path, count(DISTINCT file_id)::BIGINT AS n_versions FROM corpus_files GROUP BY path)
SELECT c.path, c.file_id, c.modified_at, c.listed_at, c.length, v.n_versions
FROM current_files c JOIN versions v USING (path)
"""

LIST_CORPUS_FILES_SQL = f"""
WITH {_CURRENT_FILES_SQL}
SELECT path,
       CASE WHEN starts_with(path, '{DATASET_PREFIX}') THEN substr(path, {len(DATASET_PREFIX) + 1}) ELSE path END
           AS rel_path,
       length AS bytes, modified_at AS mtime
FROM current_files
WHERE suffix(path, '.txt') OR suffix(path, '.xml')
"""

LATEST_FILES_PER_FOLDER_SQL = f"""
WITH {_CURRENT_FILES_SQL},
files AS (
    SELECT regexp_extract(path, '^(.*)/', 1) AS folder, path, modified_at AS mtime
    FROM current_files WHERE suffix(path, '.txt') OR suffix(path, '.xml')
), ranked AS (
    SELECT folder, path, mtime,
           CAST(row_number() OVER (PARTITION BY folder ORDER BY mtime DESC, path ASC) AS INTEGER) AS rank
    FROM files
)
SELECT * FROM ranked WHERE rank <= 10
"""

DATASET_PROFILE_SQL = f"""
WITH {_CURRENT_FILES_SQL},
folders AS (
    SELECT regexp_extract(path, '^(.*)/', 1) AS path, count(*)::BIGINT AS num_files,
           sum(length) / 1048576.0 AS size_mb
    FROM current_files
    WHERE suffix(path, '.txt')
    GROUP BY 1
)
SELECT path, regexp_extract(path, '[^/]*$') AS name, num_files, CAST(size_mb AS DOUBLE) AS size_mb,
       CAST(row_number() OVER (ORDER BY size_mb, path) AS INTEGER) AS rank
FROM folders
WHERE starts_with(path, '{DATASET_PREFIX}')
"""

BASE_NAME_COLLISIONS_SQL = f"""
WITH {_CURRENT_FILES_SQL}
SELECT regexp_extract(path, '[^/]*$') AS doc, count(*)::BIGINT AS n_paths, list_sort(list(path)) AS paths
FROM current_files
GROUP BY 1
HAVING count(*) >= 2
"""


def _built_at(index) -> Column:
    """The first time of the form YYYY-MM-DD_HH:MM:SS in a name, read as UTC; null if it is no real time."""
    text = F.regexp_extract(index, r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}:[0-9]{2}:[0-9]{2}", 0)
    return F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd_HH:mm:ssXXX"))


def stored_index_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every stored index with the current corpus, to see which are out of date.

    Columns: index, built_at (from the folder's name), n_docs in the index, n_gone without a
    current file, n_stale with a file modified after built_at (null without built_at) and
    n_missing, the indexable documents that the index lacks.
    """
    lines = read_table(spark, data_dir, "index_lines")
    held = import_index(lines).select("index", "doc").distinct()
    modified = current_listing(corpus_listing(spark, data_dir)).groupBy(base_name("path").alias("doc")).agg(
        F.max("modified_at").alias("modified_at"), F.lit(True).alias("current"))
    has_terms = F.exists(tokens("text"), lambda t: ~t.isin(list(CORE_STOP_WORDS)))
    indexable = current_docs(spark, data_dir).where(has_terms).select("doc").distinct()
    files = checkpoint_table(modified.join(indexable.withColumn("indexable", F.lit(True)), "doc", "left"), "current-documents")
    n_indexable = files.where("indexable").count()
    counted = held.join(broadcast_if_bounded(files), "doc", "left").withColumn("built_at", _built_at("index")).groupBy("index").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("current").isNull()).alias("n_gone"),
        F.count_if(F.col("modified_at") > F.col("built_at")).alias("n_stale"), F.count_if("indexable").alias("n_held"))
    every = lines.select(parent_folder("file").alias("index")).distinct().join(counted, "index", "left").withColumn("built_at", _built_at("index"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return every.select("index", "built_at", count("n_docs").alias("n_docs"), count("n_gone").alias("n_gone"),
                        F.when(F.col("built_at").isNotNull(), count("n_stale")).alias("n_stale"), (n_indexable - count("n_held")).alias("n_missing"))
