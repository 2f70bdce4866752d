"""Formatting conversations as training texts, and reading them back.

A template declares, for each role, the strings around a turn and whether the
model learns its text.  A finite-state machine over roles checks the order of
turns.  Each turn becomes three segments (opening, text, closing), each with a
loss flag; a formatted conversation is the segments' text and the spans whose
loss counts.

Texts may hold the template's own control strings.  A backslash is put behind
the first character of each, or one more where backslashes already stand, so
reading back restores every text exactly.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailpulse.llm.batches import with_text_columns


@dataclass(frozen=True)
class Turn:
    """How one role's turns are written, and which roles may follow."""

    opening: str
    closing: str
    learned: bool
    then: frozenset[str]


#: A conversation may end after a learned turn.
TEMPLATE: dict[str, Turn] = {
    "system": Turn("<<SYS>>", "<</SYS>>", False, frozenset({"user"})),
    "user": Turn("[INST]", "[/INST]", False, frozenset({"assistant"})),
    "assistant": Turn("<s>", "</s>", True, frozenset({"user"})),
}
FIRST_ROLES = frozenset({"system", "user"})
#: Any other role is written with its name.
OTHER_ROLE = ("[ROLE]", "[/ROLE]")

CONTROLS = sorted({s for t in TEMPLATE.values() for s in (t.opening, t.closing)} | set(OTHER_ROLE))
_HEADS = "".join(sorted({re.escape(c[0]) for c in CONTROLS}))
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROLS)
_ESCAPE = re.compile(rf"([{_HEADS}])(?=\\*(?:{_TAILS}))")
_UNESCAPE = re.compile(rf"([{_HEADS}])\\(?=\\*(?:{_TAILS}))")
_CONTROL = re.compile("|".join(map(re.escape, CONTROLS)))


def escape(text: str) -> str:
    """The text with no control string left in it."""
    return _ESCAPE.sub(r"\1" + r"\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def segments(turns: list[tuple[str | None, str | None]]) -> tuple[list[tuple[str, bool]], int | None]:
    """The segments of a conversation with their loss flags, and the first turn out of order.

    Every turn is written, also those after a fault.  A conversation that ends
    without a learned turn is at fault behind its last one.
    """
    out: list[tuple[str, bool]] = []
    allowed, fault, learned = FIRST_ROLES, None, False
    for k, (role, text) in enumerate(turns):
        turn = TEMPLATE.get(role or "")
        if fault is None and role not in allowed:
            fault = k
        if turn is None:
            opening, closing = OTHER_ROLE
            out += [(opening + escape(role or "") + closing + opening, False), (escape(text or ""), False),
                    (closing, False)]
            allowed, learned = frozenset(), False
        else:
            out += [(turn.opening, False), (escape(text or ""), turn.learned), (turn.closing, False)]
            allowed, learned = turn.then, turn.learned
    return out, len(turns) if fault is None and not learned else fault


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as (role, text)."""
    roles = {t.opening: role for role, t in TEMPLATE.items()}
    pieces, marks = _CONTROL.split(formatted), _CONTROL.findall(formatted)
    turns, k = [], 0
    while k < len(marks):
        if marks[k] in roles:
            turns.append((roles[marks[k]], unescape(pieces[k + 1])))
            k += 2
        else:
            turns.append((unescape(pieces[k + 1]), unescape(pieces[k + 3])))
            k += 4
    return turns


TURNS = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def format_conversations(df: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, ``formatted`` text, ``loss_spans`` and ``fault``.

    ``loss_spans`` are the learned parts in code points, end exclusive, one per
    learned turn also where it is empty.  ``fault`` is the place of the first
    turn out of order, null if none.  Turns are sorted by number, then role and
    text, nulls first; repeated rows are turns of their own.  A null text or
    role is written as an empty one.  A conversation is one training text, so
    its turns meet in one task, as they do in one row.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    grouped = df.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    packed = grouped.select(id_col, F.to_json(F.transform(
        "turns", lambda t: F.array(t["role"], t["text"]))).alias("turns"))

    def run(conversations: list[str | None]) -> list[list]:
        texts, spans, faults = [], [], []
        for turns in conversations:
            parts, fault = segments(json.loads(turns or "[]"))
            at, own = 0, []
            for part, loss in parts:
                if loss:
                    own.append((at, at + len(part)))
                at += len(part)
            texts.append("".join(part for part, _ in parts))
            spans.append(own)
            faults.append(fault)
        return [texts, spans, faults]

    new = T.StructType([T.StructField("formatted", T.StringType()), T.StructField("loss_spans", SPANS),
                        T.StructField("fault", T.IntegerType())])
    return with_text_columns(packed, "turns", new, lambda: run, [id_col])


def read_conversations(df: DataFrame) -> DataFrame:
    """Add ``turns``, read back from ``formatted``."""
    new = T.StructType([T.StructField("turns", TURNS)])
    return with_text_columns(df, "formatted", new, lambda: lambda texts: [[read_turns(t or "") for t in texts]])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: digests of its turns and of its learned text, both read back from the formatted text."""
    read = read_conversations(formatted)
    turns = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    masked = F.concat_ws("", F.transform("loss_spans", lambda s: _unescaped(
        F.substring(F.col("formatted"), s["start"] + 1, s["end"] - s["start"]))))
    return read.withColumn("_learned", masked).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("_learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("_learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _UNESCAPE.pattern, "$1")
