"""Near-duplicate documents: banded MinHash, sequential Bayesian tests, exact checks.

Documents with equal shingle sets are one class from the start. Classes whose
signatures agree in a band are candidates. Their signatures are compared batch by
batch; a pair is dropped as soon as its similarity is below the threshold with
near certainty, given the matches so far. What is left is checked on full sets.

Candidates of a band are first compared with one of them only. Most groups of near
copies become one component by that, so pairs within a component need no further
test; pairs between components that share a band are then all compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.components import connected_components
from cartlens.llm.shingles import multipliers, set_digest, shared_count, shingle_set, signature
from cartlens.sources.storage import new_output_folder, write_table

SHINGLE_WORDS = 5
#: Two documents are near duplicates from this percentage of shared shingles.
LEAST_PERCENT = 80
#: A pair at the threshold shares no band with a probability of (1 - 0.8**5)**32 = 3e-6.
BANDS, BAND_ROWS = 32, 5
BATCH = 32
#: Chance that a batch test drops a pair that is similar enough.
MISS = 1e-6
#: Members of a band that one task compares with as many others.
TILE = 512


def least_matches(length: int = BANDS * BAND_ROWS, batch: int = BATCH) -> list[tuple[int, int]]:
    """(compared, matches needed) after each batch.

    With a uniform prior, the posterior chance of a similarity of at least t after m
    matches of n is the chance of at most m successes in n + 1 trials of chance t.
    """
    t, needed = LEAST_PERCENT / 100, []
    for n in range(batch, length + 1, batch):
        chance, m = 0.0, -1
        while chance < MISS:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def similar_signatures(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two signature tables pass the test after every batch."""
    alive, start, matches = np.arange(len(a)), 0, np.zeros(len(a), np.int64)
    for stop, needed in least_matches():
        matches[alive] += (a[alive, start:stop] == b[alive, start:stop]).sum(axis=1)
        alive, start = alive[matches[alive] >= needed], stop
    passed = np.zeros(len(a), bool)
    passed[alive] = True
    return passed


def similar_sets(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two full shingle sets are similar enough."""
    shared = shared_count(one, other)
    return 100 * shared >= LEAST_PERCENT * (len(one) + len(other) - shared)


def _table(signatures: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint32).reshape(len(signatures), -1)


def shingled_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, digest and signature of each document; both last are null for empty sets."""

    def shingle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = multipliers(BANDS * BAND_ROWS)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                found = shingle_set(text, shingle_words)
                if len(found):
                    rows.append((doc_id, len(found), set_digest(found), signature(found, factors).tobytes()))
                else:
                    rows.append((doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "signature"])

    return documents.mapInPandas(
        shingle, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _band_members(classes: DataFrame) -> DataFrame:
    """(band, number, node): one row per class and band; equal values of a band share a hash."""

    def bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mix = multipliers(BAND_ROWS + 1, seed=23).astype(np.uint64) << np.uint64(20) | np.uint64(1)
        for frame in frames:
            rows = _table(frame.signature).reshape(len(frame), BANDS, BAND_ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * mix[-1], rows.shape[:2])
            for i in range(BAND_ROWS):
                keys = (keys ^ rows[:, :, i]) * mix[i]
                keys = keys ^ (keys >> np.uint64(31))
            yield pd.DataFrame(
                {
                    "band": keys.ravel().view(np.int64),
                    "number": np.tile(np.arange(BANDS), len(frame)),
                    "node": np.repeat(frame.node.to_numpy(), BANDS),
                }
            )

    return classes.select("node", "signature").mapInPandas(bands, "band long, number int, node long")


def _with_signatures(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        signed = classes.select(F.col("node").alias(side), F.col("signature").alias(f"{side}_signature"))
        pairs = pairs.join(signed, side)
    return pairs


def _likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) that the sequential test does not rule out."""

    def test(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                passed = similar_signatures(_table(frame.a_signature), _table(frame.b_signature))
                yield frame.loc[passed, ["a", "b"]]

    return _with_signatures(pairs, classes).mapInPandas(test, "a long, b long")


def _confirmed_pairs(pairs: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    for side in ("b", "a"):
        texts = documents.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text"))
        pairs = pairs.join(texts, side)

    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Rows of one document come together after the join; its set is made once.
        sets = lru_cache(maxsize=64)(lambda text: shingle_set(text, shingle_words))
        for frame in frames:
            links = [similar_sets(sets(a), sets(b)) for a, b in zip(frame.a_text, frame.b_text)]
            yield frame.loc[np.array(links, bool), ["a", "b"]]

    return pairs.mapInPandas(check, "a long, b long")


def _joining_links(
    table: np.ndarray, groups: np.ndarray, wanted: np.ndarray, number: int, similar: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Confirmed links between different groups of a band's members, enough to join them.

    ``wanted[i]`` tells which rows to compare with row i. Pairs that share an earlier
    band are compared there. The others that pass the sequential test are checked from
    the most alike down, unless links found before already join their groups.
    """
    bands = table.reshape(len(table), BANDS, BAND_ROWS)
    ones, others, scores = [], [], []
    for i in range(len(table)):
        other = np.flatnonzero(wanted[i] & (groups != groups[i]))
        if number and len(other):
            earlier = (bands[other, :number] == bands[i, :number]).all(axis=2).any(axis=1)
            other = other[~earlier]
        if len(other):
            one = np.broadcast_to(table[i], (len(other), table.shape[1]))
            other = other[similar_signatures(one, table[other])]
            ones.append(np.full(len(other), i))
            others.append(other)
            scores.append((table[other] == table[i]).sum(axis=1))
    if not ones:
        return []
    order = np.argsort(-np.concatenate(scores), kind="stable")
    parent = np.unique(groups, return_inverse=True)[1]
    links = []
    for i, j in zip(np.concatenate(ones)[order].tolist(), np.concatenate(others)[order].tolist()):
        if parent[i] != parent[j] and similar(i, j):
            parent[parent == parent[j]] = parent[i]
            links.append((i, j))
    return links


def _remaining_links(
    members: DataFrame, components: DataFrame, classes: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Confirmed links (a, b) between components that share a band of three or more members.

    The members of a band meet with their texts, so that each pair costs no row.
    Large bands are cut into tiles: a task holds two parts of a band at most.
    """
    placed = members.join(components, "node", "left").select(
        "band", "number", "node", F.coalesce("component", "node").alias("component")
    )
    mixed = (
        placed.groupBy("band")
        .agg(F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("n > 2 AND low != high")
        .select("band", F.ceil(F.col("n") / TILE).cast("int").alias("parts"))
    )
    columns = ("node", "component", "signature", "part", "text")
    tiles = (
        placed.join(mixed, "band")
        .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .join(classes.select("node", "signature"), "node")
        .join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
        .groupBy("band", "number", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .agg(F.collect_list(F.struct(*columns)).alias("m"))
        .select("number", "i", "j", *[F.col(f"m.{c}").alias(c) for c in columns])
    )

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, i, j, nodes, groups, signatures, parts, held in frame.itertuples(index=False):
                nodes, groups, parts = map(np.asarray, (nodes, groups, parts))
                sets = lru_cache(maxsize=None)(lambda at, held=held: shingle_set(held[at], shingle_words))
                later = np.arange(len(nodes))[None, :] > np.arange(len(nodes))[:, None]
                wanted = later if i == j else later & (parts[None, :] != parts[:, None])
                links = _joining_links(
                    _table(signatures), groups, wanted, number, lambda x, y, sets=sets: similar_sets(sets(x), sets(y))
                )
                if links:
                    one, other = np.array(links).T
                    yield pd.DataFrame({"a": nodes[one], "b": nodes[other]})

    return tiles.mapInPandas(compare, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document (doc_id, text) with the group of near duplicates it belongs to.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links lead to)
    and kept (whether that is the document itself). Texts without words are groups of
    their own. Rows that share a doc_id count as one document; a missing doc_id is
    never linked and kept. Other columns are ignored.
    """
    spark = documents.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_table(df, new_output_folder(spark, name))

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    sets = stored(shingled_documents(texts, shingle_words), "shingled")
    classes = stored(
        sets.where("digest IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
        .select("digest", F.col("first.doc_id").alias("node"), F.col("first.signature").alias("signature")),
        "classes",
    )
    members = _band_members(classes)
    shared = members.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(shared.select("band", "a"), "band"), "bands")
    pairs = members.where("a != node").select("a", F.col("node").alias("b")).distinct()
    links = stored(_confirmed_pairs(_likely_pairs(pairs, classes), texts, shingle_words), "links")
    found = connected_components(links)

    more = _remaining_links(members.drop("a"), found, classes, texts, shingle_words)
    # Equal sets and rows that share a doc_id link documents as well.
    same = sets.where("doc_id IS NOT NULL").join(classes.select("digest", "node"), "digest")
    ties = same.select(F.col("node").alias("a"), F.col("doc_id").alias("b")).where("a != b")
    joined = found.select(F.col("component").alias("a"), F.col("node").alias("b"))
    final = connected_components(joined.unionByName(more).unionByName(ties))
    component = F.coalesce("component", "doc_id")
    return sets.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def distinct_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, all columns unchanged.

    Every row counts for itself, so repeated rows go as well, and rows that share a doc_id
    or have none are compared like others. The first row of a group in storage order stays.
    Rows whose text is missing or holds no words all stay; an empty table stays empty.
    """
    numbered = write_table(
        documents.select(F.monotonically_increasing_id().alias("row"), F.struct(*documents.columns).alias("document")),
        new_output_folder(documents.sparkSession, "numbered"),
    )
    texts = numbered.select(F.col("row").alias("doc_id"), F.col("document.text").alias("text"))
    copies = near_duplicate_groups(texts, shingle_words).where("NOT kept").select(F.col("doc_id").alias("row"))
    return numbered.join(copies, "row", "left_anti").select("document.*")
