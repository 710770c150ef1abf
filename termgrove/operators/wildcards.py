"""Wildcard search: ``*`` stands for any characters or none, ``?`` for exactly one.

Terms are indexed by their pairs of neighbouring characters, with marks for start and end.
A pattern is looked up under the pair of its own that the fewest terms have, and only those
terms are tested against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.operators.search import restrict_to_terms
from termgrove.operators.stats import top_n_per_group
from termgrove.session import checkpoint_table

START, END = "\x02", "\x03"
# Every term is also indexed under this pair, for patterns without one of their own.
NO_PAIR = ""


def _pairs(text: Column) -> Column:
    return F.when(F.length(text) > 1, F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2)))).otherwise(
        F.array().cast("array<string>"))


def _marked(text: Column) -> Column:
    return F.concat(F.lit(START), text, F.lit(END))


def match_patterns(patterns: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(pattern, term) for every term of ``vocabulary`` that a ``pattern`` covers as a whole."""
    runs = F.split(_marked(F.col("pattern")), r"[*?]+")
    own = F.array_distinct(F.flatten(F.transform(runs, _pairs)))
    asked = checkpoint_table(patterns.where("pattern is not null").select("pattern").distinct().select(
        "pattern", F.explode(F.when(F.size(own) > 0, own).otherwise(F.array(F.lit(NO_PAIR)))).alias("pair")), "pattern-pairs")
    terms = vocabulary.select("term", F.explode(F.array_distinct(F.concat(_pairs(_marked(F.col("term"))), F.array(F.lit(NO_PAIR))))).alias("pair"))
    common = terms.join(asked.select("pair").distinct(), "pair", "left_semi").groupBy("pair").agg(F.count(F.lit(1)).alias("n_terms"))
    rarest = asked.join(common, "pair", "left").groupBy("pattern").agg(F.min(F.struct(F.coalesce("n_terms", F.lit(0)), "pair")).alias("rarest"))
    escaped = F.regexp_replace("pattern", r"([\\%_])", r"\\$1")
    like = F.translate(escaped, "*?", "%_")
    return terms.join(rarest.select("pattern", "rarest.pair", like.alias("like")), "pair").where(F.like("term", F.col("like"))).select("pattern", "term")


def search_wildcard(index: DataFrame, patterns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` documents that hold a pattern's terms most often: (pattern, doc, n_terms, tf_sum, rank).

    ``index`` is read twice, first for its vocabulary and then for the matching terms alone, so
    a stored index clustered by term is best.
    """
    matched = checkpoint_table(match_patterns(patterns, index.select("term").distinct()), "matching-terms")
    found = restrict_to_terms(index, matched.select("term").distinct()).join(matched, "term")
    counted = found.groupBy("pattern", "doc").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("tf").alias("tf_sum"))
    return top_n_per_group(counted, ["pattern"], [F.col("tf_sum").desc(), F.col("doc")], k)
