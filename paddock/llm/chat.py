"""Chat formatting: conversations become one training text each, with a loss mask.

A template declares the marks around a turn, which role may follow which, and
whose text is trained on.  The roles of a conversation run through the
finite-state machine that the template declares; the output is a list of text
segments, each with its loss flag, whose concatenation is the training text.
Everything is DataFrame functions; no row leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """What a formatted conversation looks like.

    A turn is ``turn_mark``, the role, ``text_mark``, the text, ``end_mark``.
    ``reserved`` holds further strings that a tokenizer would read as control
    tokens.  ``follows`` maps the state before a turn to the roles that may
    come next; a role is also the state after it, and ``start`` is the first
    state.  Texts of the roles in ``trained`` are under the loss mask.
    """

    turn_mark: str = "<|turn|>"
    text_mark: str = "<|text|>"
    end_mark: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "<unk>", "[INST]", "[/INST]", "<|endoftext|>")
    trained: tuple[str, ...] = ("assistant",)
    follows: Mapping[str, tuple[str, ...]] = field(
        default_factory=lambda: {
            START: ("system", "user"),
            "system": ("user",),
            "user": ("assistant",),
            "assistant": ("user",),
        }
    )

    def __post_init__(self) -> None:
        heads = {c[0] for c in self.controls if c}
        if any(len(c) < 2 or "\\" in c or heads & set(c[1:]) for c in self.controls):
            raise ValueError("a control string needs two characters, no backslash, and no other's first character inside")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_mark, self.text_mark, self.end_mark, *self.reserved)

    def _inner(self, body: str) -> str:
        """A pattern for ``body`` between the first character of a control string and its rest."""
        by_head: dict[str, list[str]] = {}
        for c in self.controls:
            by_head.setdefault(c[0], []).append(_quote(c[1:]))
        return "|".join(f"(?<={_quote(h)}){body.format('|'.join(rests))}" for h, rests in by_head.items())

    def escape(self, text: Column) -> Column:
        """Put one more backslash after the first character of each control string in ``text``.

        ``<s>`` becomes ``<\\s>`` and ``<\\s>`` becomes ``<\\\\s>``, so no control
        string is left and ``unescape`` gives the text back exactly.
        """
        return F.regexp_replace(text, self._inner(r"\\*+(?={})"), r"\\$0")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._inner(r"\\(?=\\*(?:{}))"), "")


def _quote(text: str) -> str:
    return re.sub(r"([^\w\s])", r"\\\1", text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted``, ``bad_turns`` and ``complete``.

    ``segments`` is an array of (text, loss) whose texts concatenated give
    ``formatted``.  ``bad_turns`` counts turns whose role the template doesn't
    allow at that place; after such a turn the machine goes on from its role.
    ``complete`` says that no turn is bad and the last one is trained on.

    Turns are ordered by ``turn``, then role, then text, NULLs first; repeated
    rows are turns like any other.  A NULL role or text is empty, rows with a
    NULL conversation form one conversation, further columns are ignored, and
    an empty table gives an empty result.
    """
    t = template or ChatTemplate()
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text")).alias("t"),
    )
    ordered = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    allowed = F.array(*[F.lit(f"{before}\n{after}") for before, nexts in t.follows.items() for after in nexts])
    trained = lambda r: r.isin(*t.trained) if t.trained else F.lit(False)

    def segments(x: Column) -> Column:
        piece = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(t.turn_mark), t.escape(x["role"]), F.lit(t.text_mark)), F.lit(False)),
            piece(t.escape(x["text"]), trained(x["role"])),
            piece(F.lit(t.end_mark), F.lit(False)),
        )

    roles = F.transform("turns", lambda x: x["role"])
    steps = F.zip_with(
        F.concat(F.array(F.lit(START)), roles), roles, lambda before, after: F.concat(before, F.lit("\n"), after)
    )
    return ordered.select(
        F.col("conversation").alias(conversation),
        F.flatten(F.transform("turns", segments)).alias("segments"),
        F.size(F.filter(steps, lambda s: s.isNotNull() & ~F.array_contains(allowed, s))).cast("long").alias("bad_turns"),
        trained(F.element_at(roles, -1)).alias("_answered"),
    ).select(
        conversation,
        "segments",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        "bad_turns",
        (F.col("_answered") & (F.col("bad_turns") == 0)).alias("complete"),
    )


def read_turns(formatted: Column, template: ChatTemplate | None = None) -> Column:
    """The turns of a formatted text as an array of (role, text), read back by the template's marks."""
    t = template or ChatTemplate()
    parts = F.filter(F.split(formatted, _quote(t.end_mark)), lambda p: p != "")

    def read(part: Column) -> Column:
        cut = F.instr(part, t.text_mark)
        head = F.substring(part, F.lit(len(t.turn_mark) + 1), cut - F.lit(len(t.turn_mark) + 1))
        body = F.substring(part, cut + F.lit(len(t.text_mark)), F.length(part))
        return F.struct(t.unescape(head).alias("role"), t.unescape(body).alias("text"))

    return F.transform(parts, read)


def loss_text(segments: Column, template: ChatTemplate | None = None) -> Column:
    """All text under the loss mask, as it was before escaping."""
    t = template or ChatTemplate()
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: t.unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and digest what can be read back from the formatted text and its loss mask."""
    done = format_conversations(turns).withColumns({"read": read_turns(F.col("formatted")), "loss": loss_text(F.col("segments"))})
    lines = F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "bad_turns",
        "complete",
    )
