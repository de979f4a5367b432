"""Chat formatting: conversations as training text with a loss flag for each segment.

A template says how turns are marked, which role may follow which and whose texts are learned. Control strings
inside texts are escaped, so that the turns can be read back from the formatted text without loss.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as opening, label, divider, text and closing. `follows` lists the states of the turn
    order: from the role before ("" at the start) to the roles that may come next; `ends` the roles that may be last."""

    opening: str = "### "
    divider: str = ": "
    closing: str = "</turn>\n"
    labels: dict[str, str] = field(default_factory=lambda: {"system": "System", "user": "User", "assistant": "Assistant"})
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    ends: frozenset[str] = frozenset({"assistant"})

    def controls(self) -> str:
        return "|".join(re.escape(x) for x in (ESCAPE, self.opening, self.divider, self.closing.rstrip("\n")))

    def escape(self, text: str) -> str:
        return re.sub(self.controls(), lambda found: ESCAPE + found[0], text)

    def unescape(self, text: str) -> str:
        return re.sub(f"{re.escape(ESCAPE)}({self.controls()})", lambda found: found[1], text)

    def label(self, role: str) -> str:
        """The role's label; a role without one is written as it is, after an equals sign."""
        return self.labels.get(role) or "=" + self.escape(role)

    def in_order(self, roles: list[str]) -> bool:
        """Run the turn order over the roles."""
        state = ""
        for role in roles:
            if role not in self.follows.get(state, ()):
                return False
            state = role
        return state in self.ends

    def segments(self, turns: list[tuple[str, str]]) -> list[tuple[str, bool]]:
        """Marks and texts in order, each with whether it is learned."""
        found = []
        for role, text in turns:
            found += [(self.opening + self.label(role) + self.divider, False), (self.escape(text), role in self.learned), (self.closing, False)]
        return found

    def turns(self, formatted: str) -> list[tuple[str, str]]:
        """The roles and texts that a formatted text was made of."""
        part = f"((?:{re.escape(ESCAPE)}(?:{self.controls()})|(?!{self.controls()}).)*+)"
        pattern = re.escape(self.opening) + part + re.escape(self.divider) + part + re.escape(self.closing)
        roles = {label: role for role, label in self.labels.items()}
        return [(roles[label] if label in roles else self.unescape(label[1:]), self.unescape(text))
                for label, text in re.findall(pattern, formatted, re.DOTALL)]


def format_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """conv_id, valid (whether the turn order is kept) and segments (text, learned) of every conversation.

    Rows are ordered by turn, then role and text, nulls first. Null roles and texts count as empty; repeated
    rows are turns like any other; rows without conv_id form one conversation. A conversation that breaks the
    turn order is formatted all the same. An empty table gives an empty result.
    """
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            valid, segments = [], []
            for rows in batch["turns"].to_pylist():
                valid.append(template.in_order([row["role"] for row in rows]))
                segments.append([{"text": text, "learned": learned} for text, learned in template.segments([(row["role"], row["text"]) for row in rows])])
            kind = pa.list_(pa.struct([("text", pa.string()), ("learned", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(valid, pa.bool_()), pa.array(segments, kind)], ["conv_id", "valid", "segments"])

    return ordered.mapInArrow(write, "conv_id long, valid boolean, segments array<struct<text string, learned boolean>>")


def read_back(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """conv_id, turns (role, text) and learned text of formatted conversations, from their segments alone."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned, lengths = [], [], []
            for segments in batch["segments"].to_pylist():
                text = "".join(x["text"] for x in segments)
                turns.append([{"role": role, "text": own} for role, own in template.turns(text)])
                learned.append("".join(template.unescape(x["text"]) for x in segments if x["learned"]))
                lengths.append(len(text))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(turns, kind), pa.array(learned, pa.string()), pa.array(lengths, pa.int64())],
                ["conv_id", "turns", "learned", "formatted_chars"])

    return formatted.select("conv_id", "segments").mapInArrow(
        read, "conv_id long, turns array<struct<role string, text string>>, learned string, formatted_chars long")
