"""Token counts: attribute the tokens of whole documents to their sections.

A document is encoded once. Byte-level tokens join up to the text itself, so their
lengths give every token's place, and an interval join against the section limits
assigns it. A token that crosses a limit belongs to the section that holds its
first byte.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the rank files' vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest stretch encoded at once, about; cuts fall before a space that follows a letter.
STRETCH = 20_000

COUNTS_SCHEMA = "doc_id long, section int, start long, length long, n_tokens long"


def load_encoding(rank_file: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file, and the byte length of every token."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    encoding = tiktoken.Encoding(
        "byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding, lengths


def _stretches(text: str) -> Iterator[str]:
    """Parts of a text that encode as they do within it."""
    start = 0
    while len(text) - start > STRETCH:
        cut = text.find(" ", start + STRETCH)
        while cut != -1 and not (text[cut - 1].isalpha() and text[cut + 1 : cut + 2].isalpha()):
            cut = text.find(" ", cut + 1)
        if cut == -1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def token_ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """All token ids of a text, also where it holds runs of any length without a cut."""
    parts = [np.zeros(0, np.int64)]
    for part in _stretches(text):
        if len(part) <= 2 * STRETCH:
            parts.append(np.asarray(encoding.encode_ordinary(part), np.int64))
        else:
            # The tokenizer's own matching fails on very long runs, its merging does not.
            for piece in regex.finditer(PATTERN, part):
                parts.append(np.asarray(encoding._encode_single_piece(piece.group()), np.int64))
    return np.concatenate(parts)


def section_tokens(
    text: str, limits: list[int], encoding: tiktoken.Encoding, lengths: np.ndarray
) -> np.ndarray:
    """Tokens whose first byte lies in each section; ``limits`` are character starts."""
    ids = token_ids(text, encoding)
    starts = np.cumsum(lengths[ids]) - lengths[ids]
    sizes = [len(text[a:b].encode()) for a, b in zip(limits, [*limits[1:], len(text)])]
    edges = np.concatenate([[0], np.cumsum(sizes)])
    return np.diff(np.searchsorted(starts, edges))


def count_section_tokens(documents: DataFrame, rank_file: str) -> DataFrame:
    """One row per section of every document (doc_id, text): its place and token count.

    Sections are the paragraphs of a text, each with the line ends that follow it;
    their lengths and counts add up to the whole document. A missing or empty text is one
    empty section without tokens. Equal rows are counted each; other columns are ignored.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, lengths = load_encoding(rank_file)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                text = text or ""
                limits, at = [0], text.find("\n")
                while at != -1:
                    while text[at : at + 1] == "\n":
                        at += 1
                    if at < len(text):
                        limits.append(at)
                    at = text.find("\n", at)
                counts = section_tokens(text, limits, encoding, lengths)
                ends = [*limits[1:], len(text)]
                rows += [(doc_id, i, a, b - a, n) for i, (a, b, n) in enumerate(zip(limits, ends, counts))]
            yield pd.DataFrame(rows, columns=["doc_id", "section", "start", "length", "n_tokens"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, COUNTS_SCHEMA)
