"""Personal data: find anchors with Aho-Corasick, then expand each by a small parser.

One automaton scans a text for at-signs, plus signs, digits, address schemes and
words that announce an account number. Only around these anchors a deterministic
parser looks for the limits of an e-mail address, a network address, a card,
phone or account number, and checks it. All parsers take linear time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone", "account", "login")
COUNTED = KINDS[:4]
_CUES = ("iban", "account", "passport", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBERS = re.compile(r"[0-9+ ().-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(
    r"[ \t]*(?:no\.?|number|nr\.?)?[ \t]*[:#=]?[ \t]*"
    r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?|[0-9][0-9-]{5,20}[0-9])(?![A-Za-z0-9])"
)
_LOGIN = re.compile(r"[^\s:/@]++:[^\s:/@]++@[A-Za-z0-9.-]{1,253}")

SPANS_SCHEMA = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
DIGEST_SCHEMA = (
    "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
)


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for character in "0123456789+":
        automaton.add_word(character, "number")
    automaton.add_word("@", "email")
    automaton.add_word("://", "login")
    for cue in _CUES:
        for form in (cue, cue.upper(), cue.title()):
            automaton.add_word(form, "account")
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_account(found: str) -> bool:
    if found[0].isdigit():
        return sum(map(str.isdigit, found)) >= 6
    moved = found.replace(" ", "")
    moved = moved[4:] + moved[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Valid network addresses, cards and phones among digits and their separators."""
    for m in _IP.finditer(text, start, end):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in m.group().split(".")):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text, start, end):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text, start, end):
        if 9 <= sum(map(str.isdigit, m.group())) <= 15:
            yield "phone", m.start(), m.end()


def find_personal_data(text: str) -> list[Span]:
    """All (kind, start, end) of a text, by kind, then start; ends are exclusive.

    Matches of one kind are taken from the left and do not overlap. A match that
    fails its check is dropped; nothing inside it is tried again.
    """
    spans: list[Span] = []
    number_end = email_end = 0
    for at, kind in _anchors().iter(text):
        if kind == "number":
            if at >= number_end:
                number_end = _NUMBERS.match(text, at).end()
                spans.extend(_numbers(text, at, number_end))
        elif kind == "email":
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                spans.append(("email", start, email_end))
        elif kind == "login":
            if m := _LOGIN.match(text, at + 1):
                spans.append(("login", m.start(), m.end()))
        elif (m := _ACCOUNT.match(text, at + 1)) and _is_account(m[1]):
            spans.append(("account", m.start(1), m.end(1)))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """Replace every span by its kind in square brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): its spans, an empty list where there are none.

    A missing text counts as empty; equal rows give equal rows; other columns are ignored.
    """

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(text or "")]
                for text in frame.text
            ]
            yield pd.DataFrame({"doc_id": frame.doc_id, "spans": found})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, SPANS_SCHEMA)


def redacted_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced; all other columns unchanged.

    Missing, empty and clean texts stay as they are, and so do repeated rows.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else redact(t, find_personal_data(t)))

    return documents.withColumn("text", clean("text"))


def personal_data_digests(spans: DataFrame) -> DataFrame:
    """Counts per kind, all spans as text, and a fingerprint of the four common kinds."""

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, found in zip(frame.doc_id, frame.spans):
                kinds = [s["kind"] for s in found]
                listed = [f"{s['kind']}:{s['start']}:{s['end']}" for s in found]
                common = ",".join(x for x, kind in zip(listed, kinds) if kind in COUNTED)
                counts = [kinds.count(kind) for kind in COUNTED]
                rows.append(
                    (doc_id, *counts, hashlib.sha256(common.encode()).hexdigest(), ",".join(listed))
                )
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in DIGEST_SCHEMA.split(", ")])

    return spans.mapInPandas(digest, DIGEST_SCHEMA)
