"""Format conversations for training from a declarative template.

A template says, for every role, how a turn opens and closes, whether its text
is learned, and which roles may come before it. A finite-state machine over the
roles checks the order of turns; the state is the last role seen. Formatting
gives segments of text, each with a loss flag.

Control strings inside texts are escaped: a backslash goes in after their first
character, and one more where there are backslashes already. Control strings
begin with ``[`` or ``<`` and hold neither character again, so an escaped text
holds no control string, none can arise where a text meets a marker, and the
original text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class Role:
    """How turns of one role are written, and the states they may follow."""

    opening: str
    closing: str
    learned: bool
    after: tuple[str, ...]


INSTRUCT = {
    "system": Role("[SYS]", "[/SYS]", False, (START,)),
    "user": Role("[INST]", "[/INST]", False, (START, "system", "assistant")),
    "assistant": Role("<s>", "</s>", True, ("user",)),
}
# Turns of any other role carry its name; they are never learned and never in order.
OTHER_OPENING, OTHER_NAMED, OTHER_CLOSING = "[ROLE]", "[TEXT]", "[/ROLE]"


def _controls(template: Mapping[str, Role]) -> str:
    """Pattern of the control strings without their first character."""
    marks = {OTHER_OPENING, OTHER_NAMED, OTHER_CLOSING} | {m for r in template.values() for m in (r.opening, r.closing)}
    if any(m[:1] not in ("[", "<") or re.search(r"[\[<\\]", m[1:]) for m in marks):
        raise ValueError("a control string begins with [ or < and holds neither again, nor a backslash")
    return "|".join(re.escape(m[1:]) for m in sorted(marks))


def escape(text: Column, template: Mapping[str, Role] = INSTRUCT) -> Column:
    return F.regexp_replace(text, rf"([\[<])(\\*)(?={_controls(template)})", r"$1\\$2")


def unescape(text: Column, template: Mapping[str, Role] = INSTRUCT) -> Column:
    return F.regexp_replace(text, rf"([\[<])\\(\\*)(?={_controls(template)})", "$1$2")


def format_conversations(turns: DataFrame, template: Mapping[str, Role] = INSTRUCT) -> DataFrame:
    """One row per conversation: its segments, the whole text and the order check.

    ``turns`` has conv_id, turn, role, text; other columns are left out. Turns
    are put in order of turn, null first, then role and text; repeated rows stay.
    Null roles and texts count as empty. Every conversation is formatted;
    ``first_bad_turn`` is the place (from 1) of the first turn that breaks the
    template's order, null if all are in order. A conversation is one training
    sample, so its turns meet in one row.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.coalesce("text", F.lit("")), template)
    pick = lambda value, other: F.coalesce(*[F.when(role == name, F.lit(value(r))) for name, r in template.items()], other)
    unnamed = F.concat(F.lit(OTHER_OPENING), escape(role, template), F.lit(OTHER_NAMED))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    segments = F.array(
        segment(pick(lambda r: r.opening, unnamed), F.lit(False)),
        segment(text, pick(lambda r: r.learned, F.lit(False))),
        segment(pick(lambda r: r.closing, F.lit(OTHER_CLOSING)), F.lit(False)),
    )
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), segments.alias("segments")).alias("t"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    moves = F.array(*[F.lit(f"{state} {name}") for name, r in template.items() for state in r.after])
    begin = F.struct(F.lit(START).alias("state"), F.lit(0).alias("place"), F.lit(None).cast("int").alias("bad"))
    step = lambda at, t: F.struct(
        t["role"].alias("state"),
        (at["place"] + 1).alias("place"),
        F.coalesce(
            at["bad"], F.when(~F.array_contains(moves, F.concat_ws(" ", at["state"], t["role"])), at["place"] + 1)
        ).alias("bad"),
    )
    return whole.select(
        "conv_id",
        F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"),
        F.aggregate("turns", begin, step, lambda at: at["bad"]).alias("first_bad_turn"),
    ).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: Mapping[str, Role] = INSTRUCT) -> Column:
    """The turns of a formatted text, as an array of (role, text)."""
    closing = "|".join(re.escape(m) for m in [OTHER_CLOSING, *(r.closing for r in template.values())])
    pieces = F.split(formatted, closing, -1)
    named = re.escape(OTHER_NAMED)

    def turn(piece: Column) -> Column:
        known = [(piece.startswith(r.opening), name, len(r.opening)) for name, r in template.items()]
        rest = F.substring(piece, len(OTHER_OPENING) + 1, 1 << 30)
        role = F.coalesce(*[F.when(is_it, F.lit(n)) for is_it, n, _ in known], F.split(rest, named, 2)[0])
        text = F.coalesce(
            *[F.when(is_it, F.substring(piece, k + 1, 1 << 30)) for is_it, _, k in known], F.split(rest, named, 2)[1]
        )
        return F.struct(unescape(role, template).alias("role"), unescape(text, template).alias("text"))

    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def formatted_digests(turns: DataFrame, template: Mapping[str, Role] = INSTRUCT) -> DataFrame:
    """Format conversations and read them back: sizes and digests that show nothing was lost.

    turns_sha256 covers the role and text of every turn; loss_sha256 covers the
    learned texts, unescaped, one after the other.
    """
    done = format_conversations(turns, template)
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"], template))
    done = done.select(
        "conv_id",
        read_turns(F.col("formatted"), template).alias("turns"),
        F.array_join(learned, "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "first_bad_turn",
    )
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "first_bad_turn",
    )
