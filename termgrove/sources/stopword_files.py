"""Custom stop-word files: one word per line, trimmed and lower-cased, blanks skipped."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termgrove.functions.text import base_name, strip_white_space

log = logging.getLogger(__name__)


def _clean_word(line: Column) -> Column:
    return F.lower(strip_white_space(line))


def clean_stop_words(lines: DataFrame, list_col: str = "list_name", line_col: str = "line") -> DataFrame:
    """(list_name, word): each line stripped of outer white space and lower-cased, empties skipped.

    Inner spaces and punctuation stay ('two words' is one entry, which can never
    match a token).  Repeated lines collapse.
    """
    return (lines.select(F.col(list_col).alias("list_name"), _clean_word(F.col(line_col)).alias("word"))
            .where(F.col("word") != "").distinct())


def read_stop_word_files(spark: SparkSession, paths) -> DataFrame:
    """(list_name, word) from plain text stop-word files; list_name is the file's base name."""
    lines = spark.read.text(paths).select(
        base_name(F.col("_metadata.file_path")).alias("list_name"), F.col("value").alias("line"))
    return clean_stop_words(lines)


def log_list_sizes(lines: DataFrame) -> dict[str, int]:
    """Log and return the number of words per list, lists without any word included."""
    words = F.count_distinct(F.nullif(_clean_word(F.col("line")), F.lit("")))
    sizes = {r["list_name"]: r["words"] for r in lines.groupBy("list_name").agg(words.alias("words")).collect()}
    for name, n in sorted(sizes.items()):
        log.info("stop list %s: %d words", name, n)
    return sizes
