"""From raw documents to packed training sequences.

Each stage takes what the one before it has kept, written as Parquet in between:
quality rules drop junk, exact and near copies are reduced to one document each, the
sources are mixed to their target weights, and the result is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termgrove.llm import exact_dedup, mixing, ngram_join, packing, quality
from termgrove.llm.queries import SEQUENCE_TOKENS, tokenizer_path
from termgrove.session import checkpoint_table
from termgrove.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return ngram_join.drop_similar(docs, n=5, percent=80)


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(packing.token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packing table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
