"""URL rules against a plain lookup of every rule."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from termgrove.llm import url_rules as U

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"), ("org/fr/", "allow"),
         ("twice.org/", "allow"), ("twice.org/", "block"), ("noslash.com", "block"), ("a.b.c.d/x", "block"), ("/nohost", "block"), (None, "block"), ("nul.com/", None)]
ODD_URLS = [
    None, "", "example.net/en/1", "http://", "http://net", "http://net/", "HTTP://WWW.Example.NET/en/7?x=/de/", "http://example.net/EN/",
    "https://blog.example.com/de/9#top", "https://blog.example.com/de", "https://notexample.com/de/", "http://x.org/fr/", "http://x.org/fr", "http://x.org?u=http://y.net/",
    "ftp://a.b.c.d/xyz", "ftp://b.c.d/xyz", "http://m.noslash.com", "http://noslash.com/a", "http://twice.org/", "http://é.net/ü/", "x://y://net/", "http://x.net/a\nb", "http://x.net/a\nb",
    "http://" + "sub." * 3000 + "net/" + "deep/" * 3000,
]


def judge(url, rules):
    """Host, path, rule and verdict by trying every rule."""
    m = re.match(r"(?s)(?:.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule, verdict in rules:
        where, start = re.match(r"(?s)([^/]*)(.*)", rule or "").groups()
        if where and verdict and ("." + host).endswith("." + where) and path.startswith(start):
            fits.append((len(rule), rule, verdict))
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def judged(spark, urls, rules, **options):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, key string, verdict string").repartition(3)
    table = spark.createDataFrame(rules, "rule string, verdict string")
    rows = U.judge_urls(pages, table, **options).collect()
    assert all(r["key"] == "x" for r in rows) and len(rows) == len(urls)
    return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}


def test_odd_urls_and_rules(spark):
    assert judged(spark, ODD_URLS, RULES) == {i: judge(u, RULES) for i, u in enumerate(ODD_URLS)}


@pytest.mark.parametrize("at_once", [10_000, 400])
def test_many_rules_and_wrong_first_answers(spark, monkeypatch, at_once):
    rng = random.Random(at_once)
    host = lambda: ".".join(f"h{rng.randrange(12)}" for _ in range(rng.randint(1, 3)))
    rules = [(f"{host()}/{'p' * rng.randrange(4)}", rng.choice(["allow", "block"])) for _ in range(1200)]
    urls = [f"http://{host()}/{'p' * rng.randrange(5)}q" for _ in range(3000)]
    assert judged(spark, urls, rules, listed_at_once=at_once) == {i: judge(u, rules) for i, u in enumerate(urls)}


def test_a_cascade_of_poor_filters_is_exact(spark, monkeypatch):
    monkeypatch.setattr(U, "LATER_ERROR_RATE", 0.5)
    keys = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    levels = U.build_cascade(keys.where("key % 10 = 0"), keys, 0)
    assert len(levels) > 3
    assert keys.where(U.member(levels, F.col("key")) != (F.col("key") % 10 == 0)).count() == 0


def test_empty_tables(spark):
    assert judged(spark, [], RULES) == {}
    assert judged(spark, ["http://a.net/"], []) == {0: ("a.net", "/", None, "allow")}
