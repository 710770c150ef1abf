"""Formatting conversations for training, with loss flags per text segment.

A declarative template names the control strings, the roles whose texts are learned,
and the allowed turns of speaking as a finite-state machine.  Each conversation becomes
a list of text segments, each with a flag that says whether its tokens count towards
the loss; joined, the segments are the training text.

Control strings all start with ``<|``.  Where a text itself holds ``<|``, a backslash is
put between the two characters (and one more where backslashes already stand there), so
no text can pose as control and the original can be read back.

Turns are ordered by number, then role, then text (nulls first); repeated rows are
repeated turns; null texts and roles count as empty.  Conversations that break the turn
order are formatted too, with ``valid`` false.  A conversation is one training text and
is therefore gathered into one row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTROL = r"<(\\*)\|"
ESCAPED = r"<(\\*)\\\|"


@dataclass(frozen=True)
class Template:
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    learned: tuple[str, ...] = ("assistant",)
    # State after each role; "start" before the first turn.  A missing entry is an error.
    turns: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "system", "user": "user"},
            "system": {"user": "user"},
            "user": {"assistant": "assistant"},
            "assistant": {"user": "user"},
        }
    )
    final: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "<$1|")


def _valid(turns: Column, template: Template) -> Column:
    """Whether the roles walk through the template's states to a final one."""
    steps = [F.lit(x) for state, after in template.turns.items() for role, to in after.items() for x in (f"{state} {role}", to)]
    end = F.aggregate(
        turns,
        F.lit("start"),
        lambda state, turn: F.coalesce(F.try_element_at(F.create_map(*steps), F.concat_ws(" ", state, turn["role"])), F.lit("error")),
    )
    return end.isin(*template.final)


def format_conversations(conversations: DataFrame, template: Template | None = None) -> DataFrame:
    """conv_id, segments (array of text and loss flag), valid."""
    template = template or Template()

    def segments(turn: Column) -> Column:
        def segment(text: Column, loss: Column) -> Column:
            return F.struct(text.alias("text"), loss.alias("loss"))

        opening = F.concat(F.lit(template.turn), escape(turn["role"]), F.lit(template.text))
        return F.array(
            segment(opening, F.lit(False)),
            segment(escape(turn["text"]), turn["role"].isin(*template.learned)),
            segment(F.lit(template.end), F.lit(False)),
        )

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select(
        "conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), _valid(F.col("turns"), template).alias("valid")
    )


def read_back(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Digests of the turns and of the learned text, read from the formatted segments."""
    template = template or Template()

    def turn(chunk: Column) -> Column:
        role = F.substring_index(chunk, template.text, 1)
        text = F.substring_index(F.substring_index(chunk, template.text, -1), template.end, 1)
        return F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))

    quoted = template.turn.replace("|", r"\|")
    learned = F.filter("segments", lambda s: s["loss"])
    texts = (
        formatted.select("conv_id", "valid", F.array_join("segments.text", "").alias("formatted"), learned.alias("learned"))
        .withColumn("turns", F.transform(F.slice(F.split("formatted", quoted, -1), 2, 1 << 30), turn))
        .withColumn("loss", F.array_join(F.transform("learned", lambda s: unescape(s["text"])), ""))
    )
    return texts.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
