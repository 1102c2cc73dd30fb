"""Chat formatting: turn conversations into training text with turn and loss spans.

The chat template is a black box: a function from messages to one string. Spans
are found only by rendering successive prefixes of a conversation and comparing
consecutive outputs, so any template of that shape can be used. A template that
rewrites what it rendered before (for example, one that drops earlier reasoning)
is detected and reported instead of producing wrong spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from urllib.parse import quote, unquote

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]
Template = Callable[[list[Message], bool], str]

# Control strings of the template, and the same with backslashes after the bracket.
_CONTROL = re.compile(r"([<\[])(\\*/?(?:s>|INST\]|SYS\]|ROLE))")
_ESCAPED = re.compile(r"([<\[])\\(\\*/?(?:s>|INST\]|SYS\]|ROLE))")
_TURN = re.compile(
    r"\[SYS\] (?P<system>.*?) \[/SYS\]|\[INST\] (?P<user>.*?) \[/INST\]"
    r"|\[ROLE (?P<name>[^\]]*)\] (?P<other>.*?) \[/ROLE\]| (?P<assistant>.*?)</s>",
    re.DOTALL,
)

FORMATTED_SCHEMA = (
    "conv_id long, formatted string, turn_spans array<struct<start:long,end:long>>, "
    "loss_spans array<struct<start:long,end:long>>, rewritten_at long"
)
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
    "loss_sha256 string, formatted_chars long"
)


def escape(text: str) -> str:
    """Add a backslash inside every control string, so that none is left in ``text``."""
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    """Undo :func:`escape` exactly, whatever backslashes the text had before."""
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2048)
def _turn_text(role: str, text: str) -> str:
    if role == "assistant":
        return f" {escape(text)}</s>"
    if role == "user":
        return f"[INST] {escape(text)} [/INST]"
    if role == "system":
        return f"[SYS] {escape(text)} [/SYS]"
    return f"[ROLE {quote(role, safe='')}] {escape(text)} [/ROLE]"


def instruct_template(messages: list[Message], add_generation_prompt: bool = False) -> str:
    """Instruction-style chat text: marked turns, each answer closed by ``</s>``."""
    return "".join(_turn_text(*m) for m in messages) + " " * add_generation_prompt


def read_turns(formatted: str) -> list[Message]:
    """The (role, text) turns that :func:`instruct_template` rendered."""
    turns = []
    for m in _TURN.finditer(formatted):
        kind = m.lastgroup
        turns.append((unquote(m["name"]) if kind == "other" else kind, unescape(m[kind])))
    return turns


def locate_turns(
    messages: list[Message], template: Template
) -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], int | None]:
    """Render ``messages`` and locate turns and answer texts by comparing prefixes.

    Returns the rendered text, one (start, end) per turn, one per assistant text,
    and the index of the first turn whose arrival changed earlier output (None if
    no turn did; if one did, there are no spans). An answer's span holds its text
    alone: it starts where the generation prompt ends, and its length is what an
    empty answer lacks.
    """
    turns, losses, before = [], [], template([], False)
    for k, (role, _) in enumerate(messages):
        after = template(messages[: k + 1], False)
        if not after.startswith(before):
            return template(messages, False), [], [], k
        turns.append((len(before), len(after)))
        if role == "assistant":
            prompt = template(messages[:k], True)
            blank = template([*messages[:k], (role, "")], False)
            tail = blank[len(prompt) :]
            if not (after.startswith(prompt) and blank.startswith(prompt) and after.endswith(tail)):
                return template(messages, False), [], [], k
            losses.append((len(prompt), len(after) - len(tail)))
        before = after
    return before, turns, losses, None


def format_conversations(
    conversations: DataFrame, template: Template = instruct_template
) -> DataFrame:
    """One row per ``conv_id``: its training text with turn and loss spans.

    ``conversations`` holds one row per turn (conv_id, turn, role, text); other
    columns are ignored. Turns are ordered by turn number, a missing one first;
    rows that share a number are all kept, ordered by role and text. A missing
    role or text counts as empty. An empty table gives an empty result. A
    conversation is one output row, so its turns meet in one task.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.struct(
            F.col("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("message"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).alias("m"))
    whole = whole.select("conv_id", F.col("m.role").alias("roles"), F.col("m.text").alias("texts"))

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [
                (key, *locate_turns(list(zip(roles, texts)), template))
                for key, roles, texts in zip(frame.conv_id, frame.roles, frame.texts)
            ]
            out = pd.DataFrame(
                rows, columns=["conv_id", "formatted", "turn_spans", "loss_spans", "rewritten_at"]
            )
            for column in ("turn_spans", "loss_spans"):
                out[column] = [[{"start": a, "end": b} for a, b in x] for x in out[column]]
            yield out.astype({"conv_id": "Int64", "rewritten_at": "Int64"})

    return whole.mapInPandas(render, FORMATTED_SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read every formatted conversation back and fingerprint its turns and loss text.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss
    spans. Expects text rendered by :func:`instruct_template`.
    """

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key, text, spans in zip(frame.conv_id, frame.formatted, frame.loss_spans):
                turns = read_turns(text)
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                loss = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
                rows.append(
                    (
                        key,
                        len(turns),
                        hashlib.sha256(said.encode()).hexdigest(),
                        len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(),
                        len(text),
                    )
                )
            names = [part.split()[0] for part in DIGEST_SCHEMA.split(", ")]
            yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})

    return formatted.select("conv_id", "formatted", "loss_spans").mapInPandas(digest, DIGEST_SCHEMA)
