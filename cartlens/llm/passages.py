"""Repeated passages: remove text that occurred before, wherever in the corpus.

Lines are normalised and hashed; equal digests meet in one global grouping that keeps
only the earliest occurrence. Short lines recur by chance and in ordinary notices, so a
repeated line goes only as part of a run of repeated lines that is long enough.

A passage may also start and end inside lines, and its line breaks may differ. So
stretches of a fixed number of words are hashed as further units. Where they start
depends on nearby words alone: of any 25 neighbouring places, that with the smallest hash
of its words is taken. Equal passages hence hold equal stretches, and every passage of 49
words or more holds one. Removed ranges keep their original offsets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.storage import new_output_folder, write_table

#: Words of a stretch, and words that a run of repeated lines must hold to be removed.
LEAST_WORDS = 25
#: Neighbouring places of which one starts a stretch.
PLACES = 25
#: Tasks that the occurrences of one digest are dealt to.
SALTS = 8

CLEANED_SCHEMA = "doc_id long, text string, removed array<struct<start:long,end:long>>"

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def split_lines(text: str) -> Iterator[tuple[int, int, int, bytes]]:
    """(start, end, words, digest) of every line that holds a word.

    Case and white space do not count for the digest.
    """
    start = 0
    for line in text.split("\n"):
        if words := line.lower().split():
            yield start, start + len(line), len(words), xxhash.xxh3_128_digest(" ".join(words).encode())
        start += len(line) + 1


def stretch_starts(words: list[bytes], length: int) -> np.ndarray:
    """Numbers of the words that stretches of ``length`` words start with."""
    places = len(words) - length + 1
    if places < 1:
        return np.empty(0, int)
    single = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    weights = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
    # Three words at once, so that frequent words do not decide alone.
    ends = [single[np.minimum(np.arange(places) + k, len(words) - 1)] for k in range(3)]
    mixed = sum(e * w for e, w in zip(ends, weights))
    mixed ^= mixed >> np.uint64(29)
    if places <= PLACES:
        return np.array([mixed.argmin()])
    least = np.lib.stride_tricks.sliding_window_view(mixed, PLACES).argmin(1)
    chosen = least + np.arange(len(least))
    return chosen[np.diff(chosen, prepend=-1) != 0]


def split_stretches(text: str, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """(start, end, words, digest) of the stretches of a text; case and white space do not count."""
    words = text.lower().encode().split()
    starts = stretch_starts(words, length)
    if len(starts):
        spans = [word.span() for word in _WORD.finditer(text)]
        for first in starts.tolist():
            digest = xxhash.xxh3_128_digest(b" ".join(words[first : first + length]) + b"\n")
            yield spans[first][0], spans[first + length - 1][1], length, digest


def repeated_ranges(units: list[tuple[int, int, int, int]], least_words: int) -> list[tuple[int, int]]:
    """Ranges to remove, given repeated units (line number or -1 for a stretch, start, end, words).

    All stretches go, and runs of repeated lines with ``least_words`` or more in all.
    """
    runs: list[list[int]] = []
    for number, start, end, words in sorted(u for u in units if u[0] >= 0):
        if runs and runs[-1][0] == number - 1:
            runs[-1] = [number, runs[-1][1], end, runs[-1][3] + words]
        else:
            runs.append([number, start, end, words])
    ranges = [(start, end) for _, start, end, words in runs if words >= least_words]
    ranges += [(start, end) for number, start, end, _ in units if number < 0]
    joined: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if joined and start <= joined[-1][1] + 1:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def without(text: str, ranges: list[tuple[int, int]]) -> str:
    """The text outside the ranges; a space or line break right after a range goes with it."""
    kept, done = [], 0
    for start, end in ranges:
        kept.append(text[done:start])
        done = end + text[end : end + 1].isspace()
    return "".join(kept) + text[done:]


def remove_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every document (doc_id, text) without passages that occur earlier in the corpus.

    The earliest occurrence is the one in the smallest doc_id, then the first there.
    Returns doc_id, the remaining text and the removed ranges of the original text.
    A missing text stays missing, an empty one empty. Rows that share a doc_id are told
    apart by their text; rows equal in both are treated alike. Other columns are ignored,
    and an empty table gives an empty result.
    """
    keyed = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("rank"),
        F.xxhash64("text").alias("text_key"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "text",
    )
    key = ["rank", "text_key"]

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for first in range(0, len(frame), 500):
                part = frame.iloc[first : first + 500]
                units, sizes = [], []
                for text in part.text.fillna(""):
                    before = len(units)
                    units += [(line, *found) for line, found in enumerate(split_lines(text))]
                    units += [(-1, *found) for found in split_stretches(text, least_words)]
                    sizes.append(len(units) - before)
                if units:
                    *columns, digests = zip(*units)
                    found = pd.DataFrame(dict(zip(("line", "start", "end", "words"), map(np.array, columns))))
                    found["a"], found["b"] = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
                    for column in key:
                        found[column] = np.repeat(part[column].to_numpy(), sizes)
                    yield found

    spark = documents.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        return write_table(table, new_output_folder(spark, name))

    def join_digests(units: DataFrame, digests: DataFrame) -> DataFrame:
        """Join on the digest; the occurrences of a very common one are dealt to several tasks."""
        salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
        salted = units.withColumn("salt", F.pmod(F.col("text_key"), F.lit(SALTS)).cast("int"))
        return salted.join(digests.withColumn("salt", salts), ["a", "b", "salt"]).drop("salt")

    schema = "rank long, text_key long, line int, start int, end int, words int, a long, b long"
    found = written(keyed.select(*key, "text").mapInPandas(split, schema), "passages")
    # Most units occur once; only the others need their places compared.
    common = found.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").select("a", "b")
    common_units = written(join_digests(found, common), "common-passages")
    place = F.struct(*key, "start")
    firsts = common_units.groupBy("a", "b").agg(F.min(place).alias("first"))
    per_document = (
        join_digests(common_units, firsts)
        .where(place != F.col("first"))
        .groupBy(*key)
        .agg(F.collect_set(F.struct("line", "start", "end", "words")).alias("units"))
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, ranges = [], []
            for text, *units in zip(frame.text, frame.line, frame.start, frame.end, frame.words):
                gone = [] if units[0] is None else repeated_ranges(list(zip(*[u.tolist() for u in units])), least_words)
                texts.append(without(text, gone) if gone else text)
                ranges.append([{"start": a, "end": b} for a, b in gone])
            yield pd.DataFrame({"doc_id": frame.doc_id.astype("Int64"), "text": texts, "removed": ranges})

    # One array of numbers for each side of a unit: structs would become a dictionary each.
    listed = keyed.join(per_document, key, "left").select(
        "doc_id", "text", *[F.col(f"units.{c}").alias(c) for c in ("line", "start", "end", "words")]
    )
    return listed.mapInPandas(cut, CLEANED_SCHEMA)
