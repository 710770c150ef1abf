"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise

import pytest

from termgrove.llm import turn_repair as R

# Made-up turns, some of them deliberately damaged for the test.
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None, ""]
TEXTS = ["Yes.", "No!", "Why?", "It breaks off", "", " \n", None, "Ends in space. \t", "é."]


def cheapest(rows):
    """(cost, edits, repaired turns) by trying every edit, with a bound on insertions."""
    best = []

    def go(i, cost, edits, out, added):
        if best and cost > best[0][0] or added > 2:
            return
        wanted = "assistant" if out and out[-1][0][0] == "u" else "user"
        if i == len(rows):
            if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in out)):
                best.append((cost, edits, out))
                best.sort(key=lambda b: b[:2])
        else:
            role, text, fault = rows[i]
            go(i + 1, cost + 2, edits + "D", out, 0)
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                if re.fullmatch("s?(ua)*u?", "".join(r[0] for r, _ in out) + (role[:1] or "-")):
                    go(i + 1, cost + extra, edits + "K", out + [(role, text)], 0)
                go(i + 1, cost + extra + 1, edits + "R", out + [(wanted, text)], 0)
        go(i, cost + 5, edits + "I", out + [(wanted, "")], added + 1)

    go(0, 0, "", [], 0)
    return best[0]


def expected(turns):
    """Report of one conversation whose turns are in order: (turn, role, text)."""
    seen, rows, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0, "": 0}
    for _, role, text in turns:
        role, text = role or "", text or ""
        ending = text.rstrip(R.SPACES)
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "" if ending[-1] in ".!?" else "truncated"
        seen.add((role, text))
        count[fault] += 1
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows))
    cost, edits, repaired = cheapest(rows)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
    return gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, edits, digest


def reports(spark, conversations):
    rows = [(c, t, role, text, 7, "x") for c, turns in conversations.items() for t, role, text in turns]
    random.Random(3).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long, audit string").repartition(4)
    got = R.repair_report(table.select("conv_id", "turn", "role", "text", "place", "audit")).collect()
    assert len(got) == len(conversations)
    return {r["conv_id"]: tuple(r)[1:] for r in got}


def test_equals_a_search_through_all_edits(spark):
    rng = random.Random(11)
    conversations = {None: [(0, "user", "Hello."), (1, "assistant", "Hi.")]}
    for c in range(400):
        turns = sorted(rng.sample(range(12), rng.randint(1, 6)))
        conversations[c] = [(t, rng.choice(ROLES), rng.choice(TEXTS)) for t in turns]
    conversations[500] = [(None, "user", "One.")]
    conversations[501] = [(None, "user", "One."), (2**60, "assistant", "Two."), (2**60 + 3, "user", "Three.")]
    conversations[502] = [(1, "user", "Same."), (1, "user", "Same."), (2, "assistant", "Two.")]
    assert reports(spark, conversations) == {c: expected(turns) for c, turns in conversations.items()}


def test_long_conversations_cross_batches_and_spill(spark, monkeypatch):
    monkeypatch.setattr(R, "BYTES_IN_MEMORY", 100)
    monkeypatch.setattr(R, "BLOCK", 64)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        # One user turn in a hundred is missing.  Deleting an assistant turn is cheapest, the earlier of two first.
        turns = [(i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(5000) if i % 100]
        got = reports(spark, {1: turns, 2: [(0, "user", "x" * 300_000 + ".")], 3: turns[1:3]})
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    kept = [t for t in turns if t[0] != 1 and (t[0] % 100 != 99 or t[0] == 4999)]
    edits = "".join("K" if t in kept else "D" for t in turns)
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in kept).encode()).hexdigest()
    assert got[1] == (49, 0, 0, 0, 49, 100, edits, digest)
    assert got[2] == expected([(0, "user", "x" * 300_000 + ".")])


def test_repaired_turns(spark):
    table = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Still there?"), (2, 0, "user", "")], "conv_id long, turn long, role string, text string")
    audits = R.audit_conversations(table)
    assert sorted(map(tuple, R.repair_conversations(table, audits).collect())) == [(1, 0, "user", "Hi."), (1, 1, "assistant", "Still there?")]


def test_no_conversations(spark):
    assert R.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


@pytest.mark.parametrize("role, initial, after", [(R.START, "s", R.SYSTEM), (R.USER, "u", None), (R.ASSISTANT, "s", None), (R.USER, "", None)])
def test_grammar(role, initial, after):
    assert R.after_keeping(role, initial) == after
