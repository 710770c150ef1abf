"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.llm import exact_dedup, katz, langid, licenses, mixing, ngram_join, packing, quality, tokens, url_rules
from termgrove.sources.tables import read_table

SEQUENCE_TOKENS = 1024

# Sites that the crawl leaves out, and the parts of them that it keeps.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _fold(folds: int) -> Column:
    """A fixed assignment of documents to folds, by a checksum of doc_id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return quality.judge(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and how much of it fits into one sequence."""
    counted = tokens.count_tokens(read_table(spark, folder, "documents"), tokenizer_path(), SEQUENCE_TOKENS)
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document."""
    return licenses.detect_licenses(read_table(spark, folder, "documents"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Word-model scores of every document; one fold in seven is held out of training."""
    return katz.score_texts(read_table(spark, folder, "documents"), _fold(7) == 2)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mixing.mix_sizes(read_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in packed sequences."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizer_path(), SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def join_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 90 percent or more."""
    return ngram_join.link_documents(read_table(spark, folder, "documents"), n=3, percent=90)


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, ignoring white space."""
    return exact_dedup.group_copies(read_table(spark, folder, "documents"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in four is held out of training."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    network = langid.train(docs.where("not held_out"))
    predicted = langid.identify(docs, network)
    return predicted.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)
