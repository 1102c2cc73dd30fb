"""Benchmark decontamination: find test phrases in training documents with FM-indexes.

Each task indexes its documents shard by shard and searches all phrases in a shard
at once. Words that no benchmark item has only separate what can match, and
stretches too short for any phrase are left out of the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.fm_index import FMIndex

WINDOW_WORDS = 10
#: Words of documents that share an index; a longer document has one of its own.
SHARD_WORDS = 2_000_000
#: Characters of benchmark text that are sent to all tasks at once; more goes in blocks.
BLOCK_CHARACTERS = 3_000_000

# Words hold digits, letters and everything beyond ASCII; A-Z count as a-z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)
)

HITS_SCHEMA = (
    "doc_id long, text_key long, n_words long, "
    "spans array<struct<start:long,end:long>>, items array<string>"
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_BYTES).split()


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of benchmark items as word numbers, and the items of each."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]


def benchmark_phrases(items: list[tuple[str, str | None]], size: int = WINDOW_WORDS) -> Phrases:
    """All windows of ``size`` words; an item of fewer words, but not none, is one window."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
        for start in range(max(len(ids) - size + 1, min(len(ids), 1))):
            owners.setdefault(tuple(ids[start : start + size]), set()).add(item)
    windows = np.zeros((len(owners), size), np.int64)
    for row, window in enumerate(owners):
        windows[row, : len(window)] = window
    return Phrases(numbers, windows, (windows > 0).sum(axis=1), [sorted(x) for x in owners.values()])


def search_texts(
    texts: list[str | None], phrases: Phrases
) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
    """Per text: its number of words, merged hit ranges of words, and items that occur."""
    encoded = [
        np.fromiter(map(phrases.numbers.get, words, repeat(0)), np.int64, len(words))
        for words in map(words_of, texts)
    ]
    sizes = np.array([len(x) + 1 for x in encoded])  # a zero follows each text
    starts = np.cumsum(sizes) - sizes
    results: list = [(len(x), [], []) for x in encoded]
    if not len(phrases.lengths):
        return results
    symbols = np.zeros(int(sizes.sum()), np.int64)
    for start, ids in zip(starts, encoded):
        symbols[start : start + len(ids)] = ids

    breaks = np.flatnonzero(symbols == 0)
    runs = np.diff(breaks, prepend=-1)  # length of the stretch before each zero, and the zero
    kept = np.repeat(runs > phrases.lengths.min(), runs)
    places = np.flatnonzero(kept)
    if not len(places):
        return results
    index = FMIndex(symbols[places], len(phrases.numbers))
    low, high = index.search(phrases.windows, phrases.lengths)
    counts = np.maximum(high - low, 0)
    window = np.repeat(np.arange(len(counts)), counts)
    rows = np.arange(counts.sum()) + np.repeat(low - (np.cumsum(counts) - counts), counts)
    found = places[index.locate(rows)]

    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + phrases.lengths[window], -1)
    hit = np.diff((np.cumsum(edges) > 0).astype(np.int8), prepend=0)
    for begin, end in zip(np.flatnonzero(hit == 1), np.flatnonzero(hit == -1)):
        text = np.searchsorted(starts, begin, side="right") - 1
        results[text][1].append((int(begin - starts[text]), int(end - starts[text])))
    owner = np.searchsorted(starts, found, side="right") - 1
    for text, row in np.unique(np.stack([owner, window]), axis=1).T.tolist():
        results[text][2].extend(phrases.items[row])
    return [(n, spans, sorted(set(items))) for n, spans, items in results]


def _shards(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Consecutive texts with about SHARD_WORDS words, taking five characters for a word."""
    shard, size = [], 0
    for text in texts:
        if shard and size + len(text or "") > 5 * SHARD_WORDS:
            yield shard
            shard, size = [], 0
        shard.append(text)
        size += len(text or "")
    if shard:
        yield shard


def _phrase_blocks(benchmark: DataFrame) -> Iterator:
    """The benchmark's phrases as broadcast variables of bounded size."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK_CHARACTERS + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        phrases = benchmark_phrases([tuple(row) for row in part.collect()])
        yield benchmark.sparkSession.sparkContext.broadcast(phrases)


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges that cover the same places and neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document (doc_id, text): ranges of its words that occur in ``benchmark``.

    Returns doc_id, text_key (a hash of the text), n_words, spans (ranges of word
    positions, ends exclusive) and items (ids, as sorted strings, of the benchmark items
    with a window in the document). ``benchmark`` holds item_id and text. Missing and
    empty texts have no words; an empty benchmark hits nothing; equal rows give equal
    results; other columns are ignored.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")

    def search(phrases) -> DataFrame:
        def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                found = [x for shard in _shards(list(frame.text)) for x in search_texts(shard, phrases.value)]
                yield pd.DataFrame(
                    {
                        "doc_id": frame.doc_id,
                        "text_key": frame.text_key,
                        "n_words": [n for n, _, _ in found],
                        "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found],
                        "items": [items for _, _, items in found],
                    }
                )

        return keyed.mapInPandas(scan, HITS_SCHEMA)

    parts = [search(phrases) for phrases in _phrase_blocks(benchmark)]
    if len(parts) == 1:
        return parts[0]
    together = parts[0]
    for part in parts[1:]:
        together = together.unionByName(part)
    merged = together.groupBy("doc_id", "text_key", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / len(parts)).cast("int").alias("copies"),
    )

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["spans"] = [
                [{"start": a, "end": b} for a, b in merge_ranges([(s["start"], s["end"]) for s in spans])]
                for spans in frame.spans
            ]
            yield frame.loc[frame.index.repeat(frame.copies)].drop(columns="copies")

    return merged.mapInPandas(join, HITS_SCHEMA)


def contamination_digests(hits: DataFrame) -> DataFrame:
    """Counts per document, whether anything was hit, and a fingerprint of the items."""
    covered = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"]
    )
    return hits.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def cut_words(text: str, ranges: list[tuple[int, int]]) -> str:
    """``text`` without the given ranges of words; a line end takes the place of each."""
    places = [m.span() for m in _WORD.finditer(text)]
    parts, done = [], 0
    for start, end in ranges:
        parts.append(text[done : places[start][0]])
        done = places[end - 1][1]
    return "\n".join([*parts, text[done:]])


def decontaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with every benchmark phrase cut out of ``text``; other columns unchanged.

    Missing, empty and clean texts stay as they are, and so do all rows, repeated ones
    included. An empty benchmark or table changes nothing.
    """
    blocks = list(_phrase_blocks(benchmark))
    if len(blocks) == 1:
        (phrases,) = blocks

        def clean(texts: pd.Series) -> pd.Series:
            found = [x for shard in _shards(list(texts)) for x in search_texts(shard, phrases.value)]
            cut = [cut_words(t, spans) if spans else t for t, (_, spans, _) in zip(texts, found)]
            return pd.Series(cut, dtype=object)

        return documents.withColumn("text", F.pandas_udf(clean, "string")("text"))

    # Every block searches the original texts; their ranges are merged before the only cut.
    hits = find_contamination(documents.select(F.lit(0).alias("doc_id"), "text").distinct(), benchmark)
    hits = hits.where(F.size("spans") > 0).select("text_key", "spans")
    whole = documents.select(F.struct(*documents.columns).alias("document"), F.xxhash64("text").alias("text_key"))

    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        ranges = [None if s is None else [(x["start"], x["end"]) for x in s] for s in spans]
        return pd.Series([cut_words(t, r) if r else t for t, r in zip(texts, ranges)], dtype=object)

    cleaned = F.pandas_udf(cut, "string")("document.text", "spans")
    return whole.join(hits, "text_key", "left").withColumn("cleaned", cleaned).select(
        *[F.col("cleaned").alias(c) if c == "text" else F.col("document")[c].alias(c) for c in documents.columns]
    )
