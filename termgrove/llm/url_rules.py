"""Allow and block lists for URLs, answered by a cascade of Bloom filters.

A rule is a host and the start of a path, such as ``example.com/de/``.  It fits its host
and all subdomains when the URL's path starts with the rule's.  Of the rules that fit,
the longest decides; of equally long ones the last by code point, and ``block`` before
``allow`` where both lists name the same rule.  A URL without a rule gets ``default``.

Every URL is looked up under the few keys that some rule could have: its last host labels
and first path characters, in the lengths that occur among the rules.  The first filter
of the cascade holds the listed keys, the second those keys of the given URLs that the
first accepts wrongly, the third the listed keys that the second accepts, and so on until
none is left.  So the answer is exact for every key of these URLs, no URL is shuffled or
joined, and the first filter's error rate is chosen so that all filters together grow with
the list, not with the URLs.

A list of more than ``LISTED_AT_ONCE`` rules is applied in parts, one pass each.  A null URL
or one without ``://`` has an empty host and path, which no rule fits.  Repeated pages and
rules change nothing; rules that are null or have no host are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termgrove.llm.words import let
from termgrove.session import checkpoint_table

LISTED_AT_ONCE = 500_000
LATER_ERROR_RATE = 1 / 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty when it has no ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER), F.coalesce(path, F.lit(""))


@dataclass(frozen=True)
class Level:
    """One Bloom filter: ``bits`` bits in comma-joined 64-bit ``words``, ``hashes`` of them per key."""

    number: int
    bits: int
    hashes: int
    words: str = ""

    def positions(self, key: Column, body) -> Column:
        """``body`` of a function that gives the key's i-th bit position."""
        start = F.pmod(F.xxhash64(key, F.lit(self.number)), F.lit(self.bits))
        step = F.pmod(F.xxhash64(key, F.lit(-self.number)), F.lit(self.bits))
        return let(F.struct(start.alias("start"), step.alias("step")),
                   lambda h: body(lambda i: F.pmod(h["start"] + i * h["step"], F.lit(self.bits))))

    def has(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded into one constant

        def is_set(position: Column) -> Column:
            word = F.get(words, F.floor(position / 64).cast("int"))
            return F.getbit(word, F.pmod(position, F.lit(64)).cast("int")) == 1

        numbers = F.array(*[F.lit(i) for i in range(self.hashes)])
        return self.positions(key, lambda place: F.forall(numbers, lambda i: is_set(place(i))))


def build_level(keys: DataFrame, count: int, error_rate: float, number: int) -> Level:
    """A filter over the ``key`` column of ``keys`` that accepts other keys at about ``error_rate``."""
    hashes = max(1, round(-math.log2(error_rate)))
    level = Level(number, 64 * math.ceil(max(1, count) * hashes / math.log(2) / 64), hashes)
    numbers = F.array(*[F.lit(i) for i in range(hashes)])
    places = keys.select(F.explode(level.positions(F.col("key"), lambda place: F.transform(numbers, place))).alias("place"))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("place", F.lit(64)).cast("int"))
    words = [0] * (level.bits // 64)
    for row in places.groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.bit_or(one).alias("bits")).collect():
        words[row["word"]] = row["bits"]
    return Level(number, level.bits, hashes, ",".join(map(str, words)))


def member(levels: list[Level], key: Column) -> Column:
    """Whether a key is listed, exact for the keys that the cascade was built against."""
    listed = F.lit(False)
    for level in reversed(levels):
        listed = level.has(key) & ~listed
    return listed


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> list[Level]:
    """Filters that tell the keys of ``listed`` from all other keys of ``universe`` (both with ``key``)."""
    count = listed.count()
    rate = min(LATER_ERROR_RATE, count / max(1, universe_size))
    levels = [build_level(listed, count, rate, 1)] if count else []
    accepted = universe.where(member(levels, F.col("key"))).distinct()
    inside, outside = listed, checkpoint_table(accepted.join(listed, "key", "left_anti"), "wrongly-accepted")
    while levels and (count := outside.count()):
        levels.append(build_level(outside, count, LATER_ERROR_RATE, len(levels) + 1))
        accepted = inside.where(levels[-1].has(F.col("key")))
        inside, outside = outside, checkpoint_table(accepted, "wrongly-accepted")
    return levels


def _keyed_rules(rules: DataFrame) -> DataFrame:
    """Distinct usable rules with the shape of their keys: host labels and path characters."""
    host = F.regexp_extract("rule", r"(?s)^[^/]*", 0)
    return rules.select(
        F.concat_ws(" ", "verdict", "rule").alias("key"), "rule", "verdict",
        F.size(F.split(host, "[.]")).alias("labels"), (F.length("rule") - F.length(host)).alias("chars"),
    ).where((host != "") & F.col("verdict").isNotNull()).distinct()


def _candidates(shapes: list, host: Column, path: Column) -> Column:
    """The rules that would fit a URL, longest last in order: (length, rule, verdict, key)."""
    made = []
    for shape in shapes:
        rule = F.concat(F.substring_index(host, ".", -shape["labels"]), F.substring(path, 1, shape["chars"]))
        made.append(F.struct(F.length(rule).alias("length"), rule.alias("rule"), F.lit(shape["verdict"]).alias("verdict"),
                             F.concat(F.lit(shape["verdict"] + " "), rule).alias("key")))
    return F.array(*made)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url",
               listed_at_once: int = LISTED_AT_ONCE) -> DataFrame:
    """``pages`` (all columns but ``url_col``) with ``host``, ``path``, the deciding ``rule`` (or null) and ``verdict``.

    ``rules`` has the columns ``rule`` and ``verdict``.
    """
    host, path = split_url(F.col(url_col))
    others = [c for c in pages.columns if c not in (url_col, "host", "path", "rule", "verdict")]
    judged = pages.select(*others, host.alias("host"), path.alias("path"),
                          F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("rule"))
    keyed = checkpoint_table(_keyed_rules(rules), "url-rules")
    pages_read, parts = pages.count(), math.ceil(keyed.count() / listed_at_once)
    for part in range(parts):
        listed = keyed.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part)
        shapes = listed.select("labels", "chars", "verdict").distinct().orderBy("labels", "chars", "verdict").collect()
        if not shapes:
            continue
        found = _candidates(shapes, F.col("host"), F.col("path"))
        universe = judged.select(F.explode(found).alias("found")).select("found.key")
        levels = build_cascade(listed.select("key"), universe, pages_read * len(shapes))
        best = F.array_max(F.filter(found, lambda f: member(levels, f["key"])))
        best = F.when(best.isNotNull(), F.struct(best["length"].alias("length"), best["rule"].alias("rule"), best["verdict"].alias("verdict")))
        judged = judged.withColumn("rule", F.greatest("rule", best))
        if part + 1 < parts:
            judged = checkpoint_table(judged, "judged-urls")
    return judged.select(*others, "host", "path", F.col("rule.rule").alias("rule"),
                         F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))
