"""Conversations as training text: checked turn order, marked turns, and a loss mask.

A declarative template gives the strings around each role's text and says which text
counts for the loss. Control strings inside a text are escaped, so the formatted text can be
read back exactly.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.runtime import ship_package

START, END = "start", "end"


@dataclass(frozen=True)
class Template:
    """Strings before and after the text of each role, roles that count for the loss, and the
    roles that may follow each role. Other roles are written with ``other`` around their name."""

    marks: dict[str, tuple[str, str]]
    learned: frozenset[str]
    follows: dict[str, frozenset[str]]
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    start: str = "<s>"
    controls: tuple[str, ...] = field(default=(), init=False)

    def __post_init__(self) -> None:
        strings = {m.strip() for pair in self.marks.values() for m in pair} | set(self.other) | {self.start}
        object.__setattr__(self, "controls", tuple(sorted(strings - {""}, key=lambda s: (-len(s), s))))


INSTRUCTIONS = Template(
    marks={"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("[OUT]", "</s>")},
    learned=frozenset({"assistant"}),
    follows={START: frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}),
             "assistant": frozenset({"user", END})},
)


@functools.lru_cache(maxsize=16)
def _patterns(controls: tuple[str, ...]) -> tuple[re.Pattern, re.Pattern]:
    """Control strings with any number of backslashes after their first character, and with at
    least one."""
    return tuple(re.compile("|".join(f"(?<={re.escape(c[0])}){count}(?={re.escape(c[1:])})" for c in controls)) for count in (r"\\*+", r"\\++"))


def escape(text: str, template: Template) -> str:
    """Put a backslash after the first character of every control string, and one more where
    some are there already."""
    return _patterns(template.controls)[0].sub(lambda m: m[0] + "\\", text)


def unescape(text: str, template: Template) -> str:
    return _patterns(template.controls)[1].sub(lambda m: m[0][1:], text)


def order_fault(roles: list[str], template: Template) -> str | None:
    """First step that the template's turn order does not allow, or None."""
    state = START
    for role in [*roles, END]:
        if role not in template.follows.get(state, frozenset()):
            return f"{role} after {state}"
        state = role
    return None


def segments(turns: list[tuple[str, str]], template: Template) -> list[tuple[str, bool]]:
    """Formatted text of (role, text) turns in segments, each with its loss flag."""
    out = [(template.start, False)]
    for role, text in turns:
        opening, name, closing = template.other
        before, after = template.marks.get(role) or (f"{opening}{escape(role, template)}{name}", closing)
        out += [(before, False), (escape(text, template), role in template.learned), (after, False)]
    return out


def read_back(text: str, template: Template) -> list[tuple[str, str]]:
    """Turns of a formatted text."""
    if not text.startswith(template.start):
        raise ValueError("text does not start like a formatted conversation")
    opening, name, closing = template.other
    marks = {before: (role, after) for role, (before, after) in template.marks.items()}
    turns, at = [], len(template.start)
    while at < len(text):
        before = next((m for m in (*marks, opening) if text.startswith(m, at)), None)
        if before is None:
            raise ValueError(f"no turn starts at {at}")
        at += len(before)
        if before == opening:
            end = text.index(name, at)
            role, after, at = unescape(text[at:end], template), closing, end + len(name)
        else:
            role, after = marks[before]
        end = text.index(after, at)
        turns.append((role, unescape(text[at:end], template)))
        at = end + len(after)
    return turns


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Format conversations, given one row per turn.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns one row per
    conversation: ``conv_id``, ``segments`` (array of text and loss flag; joined, they are the
    formatted text) and ``fault``, the first step out of order (null if none). Turns are in order of
    ``turn``, then role, then text; repeated rows are repeated turns. A null role or text counts as
    empty, null ``conv_id`` is one conversation, and an empty table gives an empty result."""
    ship_package(turns.sparkSession)
    blank = lambda column: F.coalesce(column, F.lit("")).alias(column)
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", blank("role"), blank("text")))).alias("turns"))

    @F.pandas_udf("struct<segments:array<struct<text:string,loss:boolean>>,fault:string>")
    def formatted(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "segments": [[{"text": text, "loss": loss} for text, loss in segments(list(zip(r, t)), template)] for r, t in zip(roles, texts)],
            "fault": [order_fault(list(r), template) for r in roles]})

    return grouped.select("conv_id", formatted("turns.role", "turns.text").alias("out")).select("conv_id", "out.*")
