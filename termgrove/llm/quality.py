"""Quality rules as a short-circuit cascade, ordered by measured rejection per cost.

A document fails at the first rule that rejects it, and later rules are not evaluated for
it (``CASE WHEN`` stops at the first match), nor the statistics that only they need.  The
order of the rules is chosen on a bounded sample, so it changes the running time, never
which documents are kept.

Null texts count as empty and fail, as do texts under ten words.  Repeated rows and
ties are judged row by row; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.words import let, whole_text, word_list
from termgrove.session import checkpoint_table

WINDOW = 5
SAMPLE_ROWS = 1000
SAMPLE_TEXT_CHARS = 20_000


# Finds a statistic of the text by its name in STATISTICS.
Lookup = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` makes the condition under which a text fails, from the statistics that it looks up."""

    name: str
    rejects: Callable[[Lookup], Column]


def _found(pattern: str) -> Callable[[Lookup], Column]:
    """Texts with more matches of a pattern than half their words."""
    return lambda of: F.regexp_count(of("text"), F.lit(pattern)) > 0.5 * of("n_words")


BASE = (
    Rule("too_short", lambda of: of("n_words") < 10),
    Rule("repetition", lambda of: 100 * of("n_repeat_words") > 20 * of("n_words")),
)
RULES = (
    Rule("symbols", lambda of: of("n_symbols") > 0.1 * of("n_words")),
    Rule("duplicate_lines", lambda of: of("n_dup_lines") > 0.5 * of("n_lines")),
    Rule("word_length", lambda of: ~of("word_chars").between(2 * of("n_words"), 15 * of("n_words"))),
    Rule("capitals", _found(r"\p{Lu}{2,}")),
    Rule("few_letters", lambda of: F.regexp_count(of("text"), F.lit(r"\p{L}+")) < 0.5 * of("n_words")),
    Rule("exclamations", _found("!")),
    Rule("placeholder", lambda of: F.contains(F.lower(of("text")), F.lit("lorem ipsum"))),
)


def _repeated_words(words: Column) -> Column:
    """Words lying in some window of five words that occurs at least twice in the text."""

    def covered(starts: Column) -> Column:
        # Each repeated window covers up to five words, less what the next one covers again.
        return F.aggregate(
            F.transform(
                starts,
                lambda s, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW))),
            ),
            F.lit(0),
            lambda total, n: total + n,
        )

    def repeated_starts(ordered: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["h"] == b["h"], F.lit(False))

        flagged = F.filter(
            F.transform(
                ordered,
                lambda x, i: F.when(
                    same(x, F.get(ordered, i + 1)) | ((i > 0) & same(x, F.get(ordered, F.greatest(i - 1, F.lit(0))))), x["i"]
                ),
            ),
            lambda i: i.isNotNull(),
        )
        return let(F.sort_array(flagged), covered)

    def over_windows(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ordered, repeated_starts))

    def of_words(w: Column) -> Column:
        windows = F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        )
        return F.when(F.size(w) <= WINDOW, F.lit(0)).otherwise(let(windows, over_windows))

    return let(words, of_words).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))


# Each statistic from a struct of the text and its words.
STATISTICS: dict[str, Callable[[Column], Column]] = {
    "text": lambda t: t["text"],
    "n_words": lambda t: F.size(t["words"]).cast("long"),
    "word_chars": lambda t: F.length(F.array_join(t["words"], "")).cast("long"),
    "n_symbols": lambda t: F.regexp_count(t["text"], F.lit(r"[#*$%&|<>]")).cast("long"),
    "n_lines": lambda t: F.size(_lines(t["text"])).cast("long"),
    "n_dup_lines": lambda t: let(_lines(t["text"]), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    "n_repeat_words": lambda t: _repeated_words(t["words"]),
}


def _of_text(body: Callable[[Column], Column]) -> Column:
    return let(whole_text(), lambda x: let(F.struct(x.alias("text"), word_list(x).alias("words")), body))


def first_rejection(rules: Sequence[Rule], of: Lookup) -> Column:
    """Name of the first rule that rejects the text, else null; later rules are not evaluated."""
    cascade = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        cascade = cascade.when(rule.rejects(of), F.lit(rule.name))
    return cascade


def _lazily(rules: Sequence[Rule]) -> Column:
    """The cascade over the text itself: a statistic is computed when a rule first asks for it."""
    return _of_text(lambda t: first_rejection(rules, lambda name: STATISTICS[name](t)))


def order_rules(docs: DataFrame, rules: Sequence[Rule] = (*BASE, *RULES), sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules by rejected documents per second, measured on up to ``sample_rows`` texts.

    The sample is spread over the whole table by a hash of doc_id.  It holds texts of at
    most 20,000 characters, so its size is bounded.
    """
    spark = docs.sparkSession
    every = max(1, docs.count() // sample_rows)
    chosen = (F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) & (F.length("text") <= SAMPLE_TEXT_CHARS)
    texts = docs.where(chosen).select("text").limit(sample_rows).collect()
    if not texts:
        return list(rules)
    sample = checkpoint_table(spark.createDataFrame(texts, "text string").coalesce(1), "rule-sample")

    def timed(rule: Rule) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.select(F.count(_lazily([rule]))).first()[0]
        return time.perf_counter() - began, rejected

    # What every rule needs, the words, is no cost of any one of them.
    nothing = Rule("nothing", lambda of: of("n_words") < 0)
    timed(nothing)
    idle, _ = timed(nothing)
    score = {}
    for rule in rules:
        seconds, rejected = timed(rule)
        score[rule.name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda r: -score[r.name])


def judge(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """One row per document: its statistics, whether it is kept, and the rule that rejected it.

    The measured order decides; the reported rule is the first in listed order, so that
    it is the same in every run.
    """
    listed = (*BASE, *(RULES if rules is None else rules))
    ordered = order_rules(docs, listed) if rules is None else listed
    statistics = _of_text(lambda t: F.struct(*[value(t).alias(name) for name, value in STATISTICS.items()]))
    judged = docs.select("doc_id", statistics.alias("s")).select("doc_id", "s.*")
    judged = judged.withColumn("kept", first_rejection(ordered, F.col).isNull())
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        first_rejection(BASE, F.col).isNotNull().alias("base_failed"),
        "kept",
        F.when(~F.col("kept"), first_rejection(listed, F.col)).alias("rejected_by"),
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """The documents that every rule accepts, with their columns unchanged.

    Statistics that only later rules need are not computed for rejected documents.
    """
    return docs.where(_lazily(order_rules(docs) if rules is None else (*rules, *BASE)).isNull())
