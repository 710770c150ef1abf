"""Stemmers.

``fold_plurals`` is a pure column expression (Porter's step 1a with a short-word
guard).  ``porter_stem`` is the complete suffix-stripping algorithm of
M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980.  On
DataFrames it runs as an Arrow-batched pandas UDF and is meant for a *distinct
vocabulary* or for short query-word arrays, never for a raw token stream.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termgrove.functions.text import col_of


def fold_plurals(word) -> Column:
    """Plural folding: length <= 2 stays; 'sses'/'ies' lose two letters; 'ss' stays; final 's' goes."""
    w = col_of(word)
    n = F.char_length(w)
    return (
        F.when(n <= 2, w)
        .when(w.endswith("sses") | w.endswith("ies"), w.substr(F.lit(1), n - 2))
        .when(w.endswith("ss"), w)
        .when(w.endswith("s"), w.substr(F.lit(1), n - 1))
        .otherwise(w)
    )


# ---------------------------------------------------------------------------
# Porter (1980)
# ---------------------------------------------------------------------------

_VOWELS = frozenset("aeiou")


def _consonant_flags(word: str) -> list[bool]:
    """True where the letter is a consonant: not a, e, i, o, u, and not a 'y' after a consonant."""
    flags: list[bool] = []
    for i, ch in enumerate(word):
        if ch in _VOWELS:
            flags.append(False)
        elif ch == "y":
            flags.append(i == 0 or not flags[i - 1])
        else:
            flags.append(True)
    return flags


def _measure(flags: list[bool], end: int) -> int:
    """m of the stem word[:end]: the number of vowel-consonant transitions in [C](VC)^m[V]."""
    m = 0
    for i in range(1, end):
        if flags[i] and not flags[i - 1]:
            m += 1
    return m


def _has_vowel(flags: list[bool], end: int) -> bool:
    return not all(flags[:end])


def _ends_double_consonant(word: str, flags: list[bool], end: int) -> bool:
    return end >= 2 and word[end - 1] == word[end - 2] and flags[end - 1]


def _ends_cvc(word: str, flags: list[bool], end: int) -> bool:
    return (
        end >= 3
        and flags[end - 1]
        and not flags[end - 2]
        and flags[end - 3]
        and word[end - 1] not in "wxy"
    )


# Step tables of the 1980 paper: (suffix, replacement).  Within a step only the
# longest matching suffix is considered; if its condition fails the step does nothing.
_STEP2 = (
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
    ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
    ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
    ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
)
_STEP3 = (
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
    ("ful", ""), ("ness", ""),
)
_STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
    "ou", "ism", "ate", "iti", "ous", "ive", "ize",
)

_STEP2_BY_LENGTH = sorted(_STEP2, key=lambda r: -len(r[0]))
_STEP3_BY_LENGTH = sorted(_STEP3, key=lambda r: -len(r[0]))
_STEP4_BY_LENGTH = sorted(_STEP4, key=len, reverse=True)


def _longest(word: str, rules):
    for rule in rules:
        suffix = rule[0] if isinstance(rule, tuple) else rule
        if word.endswith(suffix):
            return rule
    return None


def porter_stem(word: str) -> str:
    """Stem one lower-case word with Porter's algorithm, steps 1a to 5b.

    Words of two characters or fewer are returned unchanged.  Any character other
    than a, e, i, o, u (and 'y' after a consonant) counts as a consonant.
    """
    if word is None or len(word) <= 2:
        return word
    w = word

    # Step 1a
    if w.endswith("sses"):
        w = w[:-2]
    elif w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("ss"):
        pass
    elif w.endswith("s"):
        w = w[:-1]

    # Step 1b
    flags = _consonant_flags(w)
    tidy = False
    if w.endswith("eed"):
        if _measure(flags, len(w) - 3) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _has_vowel(flags, len(w) - 2):
        w, tidy = w[:-2], True
    elif w.endswith("ing") and _has_vowel(flags, len(w) - 3):
        w, tidy = w[:-3], True
    if tidy:
        flags = _consonant_flags(w)
        if w.endswith(("at", "bl", "iz")):
            w = w + "e"
        elif _ends_double_consonant(w, flags, len(w)) and w[-1] not in "lsz":
            w = w[:-1]
        elif _measure(flags, len(w)) == 1 and _ends_cvc(w, flags, len(w)):
            w = w + "e"

    # Step 1c
    flags = _consonant_flags(w)
    if w.endswith("y") and _has_vowel(flags, len(w) - 1):
        w = w[:-1] + "i"

    # Steps 2 and 3: (m > 0) SUFFIX -> REPLACEMENT
    for table in (_STEP2_BY_LENGTH, _STEP3_BY_LENGTH):
        rule = _longest(w, table)
        if rule is not None:
            suffix, replacement = rule
            stem_end = len(w) - len(suffix)
            if _measure(_consonant_flags(w), stem_end) > 0:
                w = w[:stem_end] + replacement

    # Step 4: (m > 1) SUFFIX -> '' ; 'ion' also needs the stem to end in 's' or 't'
    suffix = _longest(w, _STEP4_BY_LENGTH)
    if suffix is not None:
        stem_end = len(w) - len(suffix)
        if _measure(_consonant_flags(w), stem_end) > 1:
            if suffix != "ion" or (stem_end > 0 and w[stem_end - 1] in "st"):
                w = w[:stem_end]

    # Step 5a
    if w.endswith("e"):
        flags = _consonant_flags(w)
        m = _measure(flags, len(w) - 1)
        if m > 1 or (m == 1 and not _ends_cvc(w, flags, len(w) - 1)):
            w = w[:-1]

    # Step 5b
    flags = _consonant_flags(w)
    if _measure(flags, len(w)) > 1 and _ends_double_consonant(w, flags, len(w)) and w.endswith("l"):
        w = w[:-1]
    return w


# Ship the stemmer to Python workers with the UDF itself, so executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def porter_stem_udf(words: pd.Series) -> pd.Series:
    """Porter stems of a column of lower-case words (Arrow batches)."""
    return words.map(porter_stem, na_action="ignore")


@F.pandas_udf(T.StringType())
def _porter_stem_pinned(words: pd.Series) -> pd.Series:
    return words.map(porter_stem, na_action="ignore")


# The same stemmer for vocabulary maps, marked nondeterministic only so that the
# optimizer evaluates it where it is written (over distinct words): a filter on
# its output is then never inferred across a join onto the token stream, which
# would run Python once per token occurrence.
porter_stem_vocab_udf = _porter_stem_pinned.asNondeterministic()


@F.pandas_udf(T.ArrayType(T.StringType()))
def porter_stem_array_udf(word_lists: pd.Series) -> pd.Series:
    """Porter stems of each element of an array column of lower-case words."""
    return word_lists.map(lambda ws: None if ws is None else [porter_stem(w) for w in ws])


STEMMERS = ("plural", "porter", "none")


def stem_column(word, stemmer: str) -> Column:
    """Apply a stemmer to a column of lower-case words."""
    if stemmer == "plural":
        return fold_plurals(word)
    if stemmer == "porter":
        return porter_stem_udf(col_of(word))
    if stemmer == "none":
        return col_of(word)
    raise ValueError(f"unknown stemmer {stemmer!r}; use one of {STEMMERS}")
