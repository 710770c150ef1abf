"""Repairs conversations with the cheapest edits, however long they are.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn.  Each turn is kept, given another role or deleted, and empty turns can be
inserted; ``COSTS`` are the prices.  Blank turns and repeats of an earlier turn (same role
and text) must go; a turn that stays although its text breaks off costs extra.

The rows of a conversation are read in one pass, last turn first.  The cheapest way to
finish from each state of the role grammar is carried from one Arrow batch to the next, and
every turn leaves two bytes that say which edit to choose in each state; beyond
``BYTES_IN_MEMORY`` they go to a temporary file of the task.  Read from the first turn on,
they give the edits.  A second pass over the texts, first turn first, applies them.  So
memory does not grow with a conversation, except for its string of edits.

Turns are ordered by ``turn``, null first; turns with equal numbers by a hash of role and text.
Null roles and texts count as empty.  Rows without a ``conv_id`` form one conversation.  A
conversation without rows does not appear, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import sys
import tempfile
from functools import lru_cache

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrove.session import checkpoint_table

SPACES = " \t\n\x0b\x0c\r"
# Prices of the edits, named by their initials: delete, insert, keep, rerole (change the role).
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
BREAKS_OFF = 5
BYTES_IN_MEMORY = 1 << 24
BLOCK = 1 << 16

# States of the role grammar: nothing yet, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that can be inserted or given a new role in each state, and the state after it.
WANTED = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NEVER = 1 << 40

REPORT = "conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def after_keeping(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role, or None where the grammar forbids it."""
    said = INITIALS.get(initial)
    allowed = said is not None and (said == WANTED[state] or (state, said) == (START, SYSTEM))
    return said if allowed else None


def _choose(options: list[dict]) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Per state the lowest cost and the first letter that reaches it; insertions are added here."""
    costs = [min(o.values(), default=NEVER) for o in options]
    for _ in costs:
        costs = [min(c, COSTS["I"] + costs[WANTED[state]]) for state, c in enumerate(costs)]
    for state, option in enumerate(options):
        option["I"] = COSTS["I"] + costs[WANTED[state]]
    return tuple(costs), tuple(min(x for x, c in o.items() if c == costs[state]) for state, o in enumerate(options))


#: Costs and edits once all turns are read.
END_COSTS, END_EDITS = _choose([{"": 0}, {}, {}, {"": 0}])


@lru_cache(maxsize=100_000)
def edit_turn(costs: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Costs from before a turn to the end, and the edit to choose in each state, given the costs after it."""
    options = []
    for state in range(4):
        option = {"D": COSTS["D"] + costs[state]}
        if fault not in ("blank", "duplicate"):
            extra, kept = BREAKS_OFF * (fault == "truncated"), after_keeping(state, initial)
            option["R"] = COSTS["R"] + extra + costs[WANTED[state]]
            if kept is not None:
                option["K"] = COSTS["K"] + extra + costs[kept]
        options.append(option)
    return _choose(options)


class Audit:
    """One conversation, read from its last turn to its first."""

    def __init__(self, conv_id):
        self.conv_id, self.costs, self.paid, self.later = conv_id, END_COSTS, 0, None
        self.first = self.last = self.number = None
        self.numbers = self.illegal = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.chosen = tempfile.SpooledTemporaryFile(max_size=BYTES_IN_MEMORY)

    def add(self, turn, initial: str, fault: str) -> None:
        if turn is not None:
            self.first, self.last = int(turn), int(turn) if self.last is None else self.last
            self.numbers += turn != self.number
            self.number = turn
        if fault:
            self.faults[fault] += 1
        if self.later is not None and initial + self.later not in ("su", "ua", "au"):
            self.illegal += 1
        self.later = initial
        costs, edits = edit_turn(self.costs, initial, fault)
        # Only differences count from here on, so the same few cases come again and again.
        self.paid, self.costs = self.paid + min(costs), tuple(c - min(costs) for c in costs)
        packed = sum("DIKR".index(edit) << 2 * state for state, edit in enumerate(edits))
        self.chosen.write(bytes((packed, INITIALS.get(initial, START))))

    def edits(self) -> str:
        """The edits' initials from the first turn on: of the cheapest ones, the least string."""
        state, said = START, []
        end = self.chosen.tell()
        while end:
            start = max(0, end - BLOCK)
            self.chosen.seek(start)
            block, letters = self.chosen.read(end - start), []
            for i in range(len(block) - 2, -1, -2):
                while (edit := "DIKR"[block[i] >> 2 * state & 3]) == "I":
                    letters.append(edit)
                    state = WANTED[state]
                letters.append(edit)
                state = {"D": state, "K": block[i + 1], "R": WANTED[state]}[edit]
            said.append("".join(letters))
            end = start
        while END_EDITS[state]:
            said.append(END_EDITS[state])
            state = WANTED[state]
        self.chosen.close()
        return "".join(said)

    def report(self) -> tuple:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.numbers
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.paid + self.costs[START], self.edits()


def _audit(batches):
    columns, now = [c.split()[0] for c in REPORT.split(", ")], None
    for batch in batches:
        done = []
        for conv_id, turn, initial, fault in zip(batch["conv_id"], batch["turn"], batch["initial"], batch["fault"]):
            if now is None or conv_id != now.conv_id:
                done += [now.report()] if now else []
                now = Audit(conv_id)
            now.add(turn, initial, fault)
        yield pd.DataFrame(done, columns=columns)
    if now:
        yield pd.DataFrame([now.report()], columns=columns)


def _apply(batches):
    """Each conversation's first row holds its edits; its turns follow in order."""
    edits, at, state, place, conv_id = "", 0, START, 0, None
    for batch in batches:
        out = []

        def put(role, text):
            nonlocal place
            out.append((conv_id, place, role, text))
            place += 1

        def insert():
            nonlocal at, state
            while edits[at : at + 1] == "I":
                state, at = WANTED[state], at + 1
                put(ROLES[state], "")

        for conv, audit, role, text in zip(batch["conv_id"], batch["audit"], batch["role"], batch["text"]):
            if audit is not None:
                edits, at, state, place, conv_id = audit, 0, START, 0, conv
            else:
                edit, at = edits[at], at + 1
                if edit == "K":
                    state = after_keeping(state, role[:1])
                    put(role, text)
                elif edit == "R":
                    state = WANTED[state]
                    put(ROLES[state], text)
            insert()
        yield pd.DataFrame(out, columns=["conv_id", "place", "role", "text"])


def _digest(batches):
    now, digest = None, None
    for batch in batches:
        done = []
        for conv_id, place, role, text in zip(batch["conv_id"], batch["place"], batch["role"], batch["text"]):
            if place == 0:
                done += [(now, digest.hexdigest())] if digest else []
                now, digest = conv_id, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "sha256"])
    if digest:
        yield pd.DataFrame([(now, digest.hexdigest())], columns=["conv_id", "sha256"])


def _turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, said) as strings without nulls in role and text; ``said`` hashes these two."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return turns.select(F.col("conv_id").cast("string"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"), said.alias("said"))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation: faults, gaps in the numbering, illegal neighbours, and the cheapest edits with their cost.

    ``gaps`` counts missing turn numbers.  Each turn counts for its first fault only: ``blank``,
    ``duplicate`` or ``truncated`` (its text does not end in ``.``, ``!`` or ``?``).
    ``illegal`` counts neighbours whose roles cannot follow each other.  ``audit`` holds the edits'
    initials in order; of equally cheap ones it is the least string.
    """
    ending = F.rtrim("text", F.lit(SPACES))
    fault = F.when(ending == "", "blank").when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    marked = _turns(turns).select("conv_id", "turn", "said", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy(F.col("turn").asc_nulls_first()))
    marked = marked.withColumn("copy", copy).withColumn(
        "fault", F.when((F.col("copy") > 1) & (F.col("fault") != "blank"), "duplicate").otherwise(F.col("fault")))
    ordered = marked.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").desc_nulls_last(), F.col("said").desc(), F.col("copy").desc())
    audited = ordered.select("conv_id", F.col("turn").cast("string"), "initial", "fault").mapInPandas(_audit, REPORT)
    return audited.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text), after the edits of :func:`audit_conversations`.

    The turns of a conversation come together and in order, ``place`` counting from 0.
    """
    edits = audits.select(F.col("conv_id").cast("string"), "audit")
    rows = _turns(turns).unionByName(edits, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "said")
    repaired = ordered.select("conv_id", "audit", "role", "text").mapInPandas(_apply, "conv_id string, place long, role string, text string")
    return repaired.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_report(turns: DataFrame) -> DataFrame:
    """The audit of every conversation with ``repaired_sha256``, the hash of its repaired ``role:text`` lines."""
    audits = checkpoint_table(audit_conversations(turns), "conversation-audits")
    # The digest reads the repaired turns in the order in which they are made, without another shuffle.
    digests = repair_conversations(turns, audits).select(F.col("conv_id").cast("string"), "place", "role", "text").mapInPandas(
        _digest, "conv_id string, sha256 string")
    digests = digests.select(F.col("conv_id").alias("of"), "sha256")
    joined = audits.join(digests, F.col("conv_id").cast("string").eqNullSafe(F.col("of")), "left")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return joined.select(*audits.columns, F.coalesce("sha256", nothing).alias("repaired_sha256"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
