"""Shared loading steps of the jobs: table folders to the DataFrames the operators take."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.text import base_name, segment_after
from termgrove.operators.postings import STEMMED, Profile, build_index
from termgrove.sources.corpus import CORPUS_ROOT, read_corpus_listing, read_documents_lenient
from termgrove.session import spread
from termgrove.sources.tables import read_table, table_path


def corpus_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_listing(spark, table_path(data_dir, "corpus_files"))


def current_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, file_id, doc, text) for the current version of every corpus path."""
    return read_documents_lenient(corpus_listing(spark, data_dir))


def corpus_index(spark: SparkSession, data_dir: str, profile: Profile = STEMMED, normalize: bool = False,
                 by_path: bool = False, docs: DataFrame | None = None) -> DataFrame:
    """Postings (term, doc, tf) of the current corpus under ``profile``."""
    docs = current_docs(spark, data_dir) if docs is None else docs
    if by_path:
        docs = docs.select(F.col("path").alias("doc"), "text")
    return build_index(docs, profile, normalize=normalize)


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, line_no, line, doc) of the dump files, doc being the base name."""
    return spread(read_table(spark, data_dir, "dump_lines")).withColumn("doc", base_name("path"))


def dataset_keyed_docs(docs: DataFrame) -> DataFrame:
    """(doc, text) with ``doc`` = '<dataset>/<base name>', the dataset being the folder below the corpus root.

    Files outside the corpus root key as '/<base name>' (no dataset).  A base name
    never holds '/', so the key splits back at its first '/'.
    """
    dataset = F.coalesce(segment_after("path", CORPUS_ROOT + "/"), F.lit(""))
    return docs.select(F.concat(dataset, F.lit("/"), F.col("doc")).alias("doc"), "text")
