"""Conversations as training text with a loss mask.

A declarative template says how the turns of each role are framed and whether their
text counts towards the loss. A finite-state machine over the roles checks the order
of turns. Control strings inside a text are escaped, so the formatted text can be
read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlens.llm.shipping import ship_package

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are written: ``opening`` + role + ``middle`` + text + ``closing``."""

    opening: str = "<|turn|>"
    middle: str = "<|text|>"
    closing: str = "<|end|>"
    #: Strings of other formats that must not appear in a text either.
    foreign: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    #: Roles whose text the model learns to write.
    learned: tuple[str, ...] = ("assistant",)
    #: Roles that may follow each role; "" is the start of a conversation.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def controls(self) -> re.Pattern:
        """Matches before any control string, also where they overlap."""
        strings = (self.opening, self.middle, self.closing, *self.foreign)
        return re.compile(f"(?=(?:{'|'.join(map(re.escape, strings))}))(.)", re.DOTALL)

    def escaped(self, text: str) -> str:
        """``text`` with each backslash doubled and one put inside each control string."""
        return self.controls().sub(r"\1\\", text.replace(ESCAPE, ESCAPE * 2))


def unescaped(text: str) -> str:
    """The text that :meth:`ChatTemplate.escaped` was given."""
    return re.sub(r"\\(\\?)", r"\1", text) if ESCAPE in text else text


SEGMENTS = "conv_id long, turn long, role string, segment string, loss boolean, order_valid boolean"


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The segments of each conversation, in order: (conv_id, turn, role, segment, loss, order_valid).

    ``turns`` has conv_id, turn, role and text; other columns are not read. Joined,
    the segments of a conversation are its formatted text; ``loss`` marks those that
    count. ``order_valid`` is false from the first turn on whose role may not follow
    the one before; such turns are formatted all the same. Null texts and roles are
    empty; a null conv_id is a conversation of its own; null turns come first, and
    turns with equal numbers are ordered by role and text. Each partition streams
    through its conversations, holding one batch of turns however long they are.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state, valid = object(), "", True
        for batch in batches:
            rows = []
            for conv, turn, role, text in batch.itertuples(index=False, name=None):
                conv = None if pd.isna(conv) else int(conv)
                if conv != conversation:
                    conversation, state, valid = conv, "", True
                valid = valid and role in template.follows.get(state, ())
                state, turn = role, None if pd.isna(turn) else int(turn)
                rows += [(conv, turn, role, template.opening + template.escaped(role) + template.middle, False, valid),
                         (conv, turn, role, template.escaped(text), role in template.learned, valid),
                         (conv, turn, role, template.closing, False, valid)]
            yield _typed(rows, ["conv_id", "turn", "role", "segment", "loss", "order_valid"])

    ship_package(turns.sparkSession)
    ordered = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    return (ordered.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInPandas(segments, SEGMENTS))


def _typed(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({c: "Int64" for c in ("conv_id", "turn") if c in names})


class _Reader:
    """Reads turns back from formatted text that arrives in pieces, and digests them."""

    def __init__(self, template: ChatTemplate):
        self.opening = re.compile(re.escape(template.opening) + "(.*?)" + re.escape(template.middle) + "(.*?)" + re.escape(template.closing),
                                  re.DOTALL)
        self.closing = template.closing
        self.turns, self.learned, self.n_turns, self.n_learned, self.chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        self.valid, self.pending = True, []

    def add(self, segment: str, loss: bool, valid: bool) -> None:
        self.chars += len(segment)
        self.valid = valid
        self.pending.append(segment)
        if loss:
            text = unescaped(segment)
            self.learned.update(text.encode())
            self.n_learned += len(text)
        if segment == self.closing:
            for role, text in self.opening.findall("".join(self.pending)):
                self.turns.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                self.n_turns += 1
            self.pending = []

    def row(self, conv: int | None) -> tuple:
        return (conv, self.n_turns, self.turns.hexdigest(), self.n_learned, self.learned.hexdigest(), self.chars, self.valid)


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Formats conversations and reads the result back, one row each.

    ``turns_sha256`` digests role, newline, text, newline of all turns;
    ``loss_chars`` and ``loss_sha256`` measure the text under the loss mask, and
    ``formatted_chars`` the whole formatted text. ``order_valid`` tells whether the
    roles follow each other as the template allows.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "order_valid"]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, reader = None, None
        for batch in batches:
            rows = []
            for conv, segment, loss, valid in batch[["conv_id", "segment", "loss", "order_valid"]].itertuples(index=False, name=None):
                conv = None if pd.isna(conv) else int(conv)
                if reader is None or conv != conversation:
                    if reader:
                        rows.append(reader.row(conversation))
                    conversation, reader = conv, _Reader(template)
                reader.add(segment, loss, valid)
            yield _typed(rows, names)
        if reader:
            yield _typed([reader.row(conversation)], names)

    # The segments arrive as they were made: no shuffle lies between.
    return format_conversations(turns, template).mapInPandas(
        digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long, order_valid boolean")
