"""Spelling corrections: the closest indexed term for a word that no document holds.

Two words at an edit distance of at most two share a form that is left when up to two
characters are deleted from each.  Every term's and every word's forms are hashed and
joined, so a word only meets terms that look like it; the distance is then computed for
these pairs alone.  A word of n characters has about n*n/2 such forms, too many for long
ones.  Words beyond ``LONG_WORD`` characters meet by intact pieces instead: of three equal
pieces of a term, two edits leave at least one unchanged, moved by two places at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.session import broadcast_if_bounded, checkpoint_table

MAX_DISTANCE = 2
LONG_WORD = 24


def _one_deleted(words: Column) -> Column:
    """Every word of an array and what is left of it without one of its characters."""
    def shorter(word: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(word)),
                           lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.flatten(F.transform(words, lambda w: F.when(w == "", F.array(w)).otherwise(F.concat(F.array(w), shorter(w))))))


def _deletion_forms(word: Column) -> Column:
    return F.transform(_one_deleted(_one_deleted(F.array(word))), lambda form: F.xxhash64(form))


def _numbers(first: int, last: int) -> Column:
    return F.array(*[F.lit(i) for i in range(first, last + 1)])


def _piece(word: Column, length: Column, number: Column, shift: Column) -> Column:
    """Hash of the characters of ``word`` where a term of ``length`` characters has its piece ``number`` (0 to 2)."""
    start, end = (F.floor(length * n / 3).cast("int") for n in (number, number + 1))
    return F.xxhash64(length, number, F.substring(word, F.greatest(start + shift, F.lit(0)) + 1, end - start))


def _term_pieces(term: Column) -> Column:
    return F.transform(_numbers(0, 2), lambda i: _piece(term, F.length(term), i, F.lit(0)))


def _word_pieces(word: Column) -> Column:
    """The pieces by which a word may meet terms up to two characters shorter or longer."""
    near = _numbers(-MAX_DISTANCE, MAX_DISTANCE)
    return F.array_distinct(F.flatten(F.flatten(F.transform(near, lambda longer: F.transform(
        _numbers(0, 2), lambda i: F.transform(near, lambda shift: _piece(word, F.length(word) + longer, i, shift)))))))


def _keyed(words: DataFrame, column: str, pieces) -> DataFrame:
    """``words`` with one row per ``key`` under which a word can meet a similar one."""
    length = F.length(column)
    short = words.where(length <= LONG_WORD + MAX_DISTANCE).select("*", F.explode(_deletion_forms(F.col(column))).alias("key"))
    return short.unionByName(words.where(length > LONG_WORD).select("*", F.explode(pieces(F.col(column))).alias("key")))


def closest_terms(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(term, suggestion, distance, df) for each of ``words`` (column ``term``) with an indexed term at most two edits away.

    ``vocabulary`` has (term, df).  Of equally close terms the one in more documents wins,
    then the first by code point.  A word that is itself indexed gets itself, at distance 0.
    """
    asked = broadcast_if_bounded(checkpoint_table(_keyed(words.select("term").distinct(), "term", _word_pieces), "spelling-forms"))
    terms = _keyed(vocabulary.select(F.col("term").alias("suggestion"), "df"), "suggestion", _term_pieces)
    distance = F.levenshtein("term", "suggestion", MAX_DISTANCE)
    close = terms.join(asked, "key").select("term", "suggestion", "df", distance.alias("distance")).where("distance >= 0")
    best = close.groupBy("term").agg(F.min(F.struct("distance", (-F.col("df")).alias("rarity"), "suggestion")).alias("best"))
    return best.select("term", "best.suggestion", "best.distance", (-F.col("best.rarity")).alias("df"))
