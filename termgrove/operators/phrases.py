"""Literal phrase occurrence for a whole batch of queries in one pass over the texts.

Testing each (candidate document, phrase) pair on its own reads a document once
per query that ranks it, which for a document that most queries rank (a large
dump file, say) is one full read per query.  Here every text line is scanned
once against *all* phrases with an Aho-Corasick automaton, so the work is one
pass over the candidate texts whatever the number of queries.

The texts are lower-cased and split at line breaks inside the JVM; a phrase is
words joined by single spaces, so it never spans a line break and matching
line by line is exact.  Python only runs the automaton, in Arrow batches.  The
phrase set is shipped to the executors as a broadcast variable, and only when a
count proves it small; beyond that bound callers fall back to a join.
"""

from __future__ import annotations

import sys
import uuid

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.session import broadcast_if_bounded, proven_small

# Largest number of distinct phrases scanned for in one pass, and of bytes in them.
DEFAULT_MAX_PHRASES = 1_000_000
DEFAULT_MAX_PHRASE_BYTES = 64 * 1024 * 1024

try:
    import ahocorasick
except ImportError:
    ahocorasick = None

_AUTOMATA: dict[str, object] = {}


def _automaton(bc, key: str):
    if key not in _AUTOMATA:
        a = ahocorasick.Automaton()
        for i, p in enumerate(bc.value):
            a.add_word(p, i)
        a.make_automaton()
        _AUTOMATA.clear()
        _AUTOMATA[key] = a
    return _AUTOMATA[key]


def _scanner(bc, key: str, doc_col: str):
    def scan(batches):
        a = _automaton(bc, key)
        for pdf in batches:
            found = set()
            for doc, line in zip(pdf[doc_col], pdf["line"]):
                if line:
                    for _, i in a.iter(line):
                        found.add((doc, i))
            if found:
                yield pd.DataFrame({doc_col: [d for d, _ in found], "phrase": [i for _, i in found]}, columns=[doc_col, "phrase"])
    return scan


def numbered_occurrences(texts: DataFrame, phrases: DataFrame, doc_col: str = "doc", text_col: str = "text",
                         max_phrases: int = DEFAULT_MAX_PHRASES, max_bytes: int = DEFAULT_MAX_PHRASE_BYTES) -> tuple[DataFrame, list[str]] | None:
    """(doc, phrase) where the lower-cased text of some row of doc contains the phrase, and the list of all phrases.

    ``phrase`` is a number into the list, which keeps the rows small; they may repeat.
    ``phrases`` has a ``phrase_text`` column of lower-cased phrases.  Returns None
    when the automaton library is missing or the distinct phrases exceed
    ``max_phrases`` or ``max_bytes``, so the caller can use a join instead.
    """
    if ahocorasick is None:
        return None
    distinct = phrases.select("phrase_text").where(F.col("phrase_text") != "").distinct()
    if not proven_small(distinct, max_phrases, max_bytes):
        return None
    values = sorted(r["phrase_text"] for r in distinct.collect())
    bc = texts.sparkSession.sparkContext.broadcast(values)
    lines = texts.select(F.col(doc_col), F.explode(F.split(F.lower(F.col(text_col)), "\n")).alias("line"))
    schema = f"{doc_col} {texts.schema[doc_col].dataType.simpleString()}, phrase int"
    return lines.mapInPandas(_scanner(bc, uuid.uuid4().hex, doc_col), schema), values


def phrase_occurrences(texts: DataFrame, phrases: DataFrame, doc_col: str = "doc", text_col: str = "text",
                       max_phrases: int = DEFAULT_MAX_PHRASES, max_bytes: int = DEFAULT_MAX_PHRASE_BYTES) -> DataFrame | None:
    """Distinct (doc, phrase_text) of :func:`numbered_occurrences`, or None as there."""
    found = numbered_occurrences(texts, phrases, doc_col, text_col, max_phrases, max_bytes)
    if found is None:
        return None
    rows, values = found
    names = texts.sparkSession.createDataFrame(list(enumerate(values)), "phrase int, phrase_text string")
    return rows.distinct().join(broadcast_if_bounded(names), "phrase").select(doc_col, "phrase_text")


# Ship these helpers with the tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
