"""Language-model scoring: a hashed maximum-entropy model with class-factored softmax.

Frequent words, and classes of rarer words with the same ending, are the leaves of a tree
of classes with up to sixteen children each. The probability of a leaf is the product of
those of the classes on the way to it, each a softmax over weights of hashed n-gram and
skip features of the words before. Frequent leaves lie near the root, so most words take
two steps. Within a class of rare words, a word's smoothed share decides. Every softmax
starts from the corpus' own frequencies, so that features only have to learn what the
context adds.

Word counts cover every training document. The most frequent words go to all tasks;
the others, however many, are looked up by a join.

Tokens are dealt out by the words before them into slices of about equal size, so their
number grows with the corpus. Every slice has weight rows of its own, as many as it has
tokens to learn from; one task trains them and scores the slice's tokens with them, and
no place ever holds the weights of two slices at once.
"""

from __future__ import annotations

import heapq
import math
import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.sources.storage import new_output_folder, write_table

#: One document in so many is held out: those whose checksum leaves HELD_OUT.
PARTS, HELD_OUT = 7, 2
#: Words whose counts every task holds.
HEAD_WORDS = 250_000
FREQUENT_WORDS = 4096
ENDINGS = 16
#: Children of a class: their weights fill one cache line.
WIDTH = 16
#: Tokens in a slice, about.
SLICE_TOKENS = 500_000
#: A slice has at most two to this power weight rows: 64 MB. Only slices of more than half as
#: many tokens share rows more often.
MOST_ROWS_BITS = 20
BATCH = 8192
RATE = 0.8

END = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))  # no word holds a line end
_FACTORS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64
)
#: A token on its way to its slice: three words before, document within the chunk, and its leaf.
_TOKEN = np.dtype(
    [("before", np.uint32, 3), ("document", np.uint32), ("leaf", np.uint16), ("held", bool)]
)
_ONES = np.ones(WIDTH, np.float32)  # summing rows by a product is faster
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def is_held_out(doc_id) -> bool:
    """Whether a document is kept from training; a missing id counts as an empty one."""
    name = "" if pd.isna(doc_id) else str(int(doc_id))
    return zlib.crc32(name.encode()) % PARTS == HELD_OUT


def read_tokens(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a lower-cased text and a final end, and the ending class of each.

    Both depend on the word alone, not on the kind of white space before it.
    """
    words = data.split()
    hashes = np.empty(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    hashes[-1] = END
    endings = np.zeros(len(words) + 1, np.uint8)
    if words:
        letters = np.frombuffer(b"  " + data + b" ", np.uint8)
        space = _SPACE[letters]
        last = np.flatnonzero(~space[:-1] & space[1:])
        before = np.where(space[last - 1], np.uint8(32), letters[last - 1])
        code = letters[last].astype(np.uint32) * 31 + before * np.uint32(7)
        endings[:-1] = (code * np.uint32(2654435761)) >> np.uint32(28)
    return hashes, endings


def lower_case(text: str | None) -> bytes:
    """The text's bytes with A to Z in lower case; none for a missing text."""
    return (text or "").encode().lower()


def count_words(documents: DataFrame) -> DataFrame:
    """(word, ending, count) over all training documents, one row per word; words are hashes."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [lower_case(t) for i, t in zip(frame.doc_id, frame.text) if not is_held_out(i)]
            if texts:
                # Only different words are hashed; the end comes last.
                counts = Counter(chain.from_iterable(map(bytes.split, texts)))
                hashes, endings = read_tokens(b" ".join(counts))
                yield pd.DataFrame(
                    {"word": hashes.view(np.int64), "ending": endings.astype(int), "count": [*counts.values(), len(texts)]}
                )

    partial = documents.mapInPandas(count, "word long, ending int, count long")
    return partial.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("count").alias("count"))


def frequent_words(counts: DataFrame, most: int = HEAD_WORDS) -> pd.DataFrame:
    """The words from some count on, as many as fit into ``most``, by falling count.

    The limit comes from a histogram with sixteen bins for each doubling of the count.
    """
    bin_of = F.floor(16 * F.log2("count"))
    bins = counts.groupBy(bin_of.alias("bin")).agg(F.count("*").alias("words")).collect()
    lowest, held = math.inf, 0
    for row in sorted(bins, key=lambda r: -r.bin):
        held += row.words
        if held > most:
            break
        lowest = row.bin
    chosen = counts.where(bin_of >= lowest) if lowest < math.inf else counts.limit(0)
    rows = chosen.select("word", F.col("ending").cast("int"), "count").toArrow().to_pandas()
    return rows.sort_values(["count", "word"], ascending=[False, True], ignore_index=True)


@dataclass
class Model:
    """Head words with their counts and ranks, and the tree of classes."""

    words: np.ndarray  # sorted hashes of the head words
    counts: np.ndarray
    ranks: np.ndarray  # 0 for the most frequent
    rare_totals: np.ndarray  # smoothed size of each rare class
    start: np.ndarray  # log share of each child within its class, one row per class
    steps: np.ndarray  # classes on the way to each leaf, leaf after leaf
    children: np.ndarray  # the child taken at each step
    ends: np.ndarray  # end of each leaf's steps

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word among the head words, or -1."""
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, at, -1) if len(self.words) else at - 1

    def names(self, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Short names of words: small numbers for head words, which compress well, hashes for others."""
        names = hashes.astype(np.uint32) | np.uint32(1 << 31)
        names[at >= 0] = self.ranks[at[at >= 0]] + 1
        return names

    def leaves(self, at: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """Leaf of each word: its rank if it is frequent, else the class of its ending."""
        rank = np.where(at >= 0, self.ranks[at], HEAD_WORDS) if len(self.ranks) else at + HEAD_WORDS + 1
        return np.where(rank < FREQUENT_WORDS, rank, FREQUENT_WORDS + endings + ENDINGS * (at < 0))


def class_tree(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The tree with the fewest steps on average to leaves of these shares.

    Returns the log shares of each class's children, and for all leaves in turn the
    classes on the way, the children taken, and where each leaf's steps end.
    """
    heap = [(share, leaf) for leaf, share in enumerate(shares)]
    heap += [(0.0, -1)] * (-(len(heap) - 1) % (WIDTH - 1))  # so that every class is full
    heapq.heapify(heap)
    starts, above = [], {}
    while len(heap) > 1:
        parts = [heapq.heappop(heap) for _ in range(WIDTH)]
        total = sum(share for share, _ in parts)
        above.update({node: (len(starts), child) for child, (_, node) in enumerate(parts)})
        heapq.heappush(heap, (total, len(shares) + len(starts)))
        starts.append([math.log(max(share / total, 1e-12)) for share, _ in parts])
    steps, ends = [], []
    for node in range(len(shares)):
        while node in above:
            steps.append(above[node])
            node = len(shares) + steps[-1][0]
        ends.append(len(steps))
    classes, children = np.array(steps).T
    return np.array(starts, np.float32), classes, children, np.array(ends)


def start_model(head: pd.DataFrame, rare: dict[tuple[int, bool], tuple[int, int]]) -> Model:
    """A model that gives each word its smoothed share of the corpus.

    ``head`` lists word, ending and count by falling count; ``rare`` gives count and
    number of words for each (ending, in head) among all but the frequent words.
    """
    size = len(head)
    order = np.argsort(head.word.to_numpy().view(np.uint64))
    counts = head["count"].to_numpy(np.float64)
    totals = np.ones((2, ENDINGS))  # one place for unknown words outside the head
    totals[0] = 1e-9
    for (ending, in_head), (count, words) in rare.items():
        totals[0 if in_head else 1, ending] += count + words
    frequent = np.full(FREQUENT_WORDS, 1e-9)
    frequent[: min(size, FREQUENT_WORDS)] = counts[:FREQUENT_WORDS] + 1
    start, steps, children, ends = class_tree(np.concatenate([frequent, totals.ravel()]))
    return Model(
        words=head.word.to_numpy().view(np.uint64)[order],
        counts=counts[order],
        ranks=np.arange(size)[order],
        rare_totals=totals.ravel(),
        start=start,
        steps=steps,
        children=children,
        ends=ends,
    )


def words_before(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The names of the words one, two and three before each token; 0 before a document's start."""
    n = len(names)
    since = np.arange(n) - np.repeat(starts, np.diff(starts, append=n))
    before = np.zeros((n, 3), np.uint32)
    for k in range(3):
        before[k + 1 :, k] = names[: max(n - k - 1, 0)]
        before[since <= k, k] = 0
    return before


def context_features(before: np.ndarray) -> np.ndarray:
    """Four hashed features per token: the words one, two and three before, and the pair before."""
    words = before.T.astype(np.uint64)
    pair = words[0] * _FACTORS[1] ^ words[1]
    return (np.stack([*words, pair]) + np.uint64(1)) * _FACTORS[:, None]


def slices_of(before: np.ndarray, often: np.ndarray, documents: np.ndarray, slices: int) -> np.ndarray:
    """Slice of each token, by the word before it.

    ``often`` says how often that word occurs. What follows a frequent word is spread by
    the word before that, and what follows a very frequent one or starts a document also by
    ``documents``, a hash of the document's text, so that equal texts share all slices. The
    token itself has no say but through that hash.
    """
    words = before.T.astype(np.uint64)
    often = often.astype(np.uint64)
    part = np.uint64(SLICE_TOKENS // 8)
    apart = np.where(words[0] == 0, part, np.uint64(64 * SLICE_TOKENS))
    key = words[0] * _FACTORS[0] ^ words[1] % (often // part + np.uint64(1))
    key = key * _FACTORS[1] ^ documents % (often // apart + np.uint64(1))
    return (key * _FACTORS[2] >> np.uint64(32)) % np.uint64(slices)


def _steps(model: Model, tokens: np.ndarray, bits: int) -> Iterator[tuple]:
    """Batches of tokens: each one's first step, and class, child and weight rows of all steps."""
    for start in range(0, len(tokens), BATCH):
        part = tokens[start : start + BATCH]
        ends = model.ends[part["leaf"]]
        sizes = np.diff(model.ends, prepend=0)[part["leaf"]]
        first = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(ends - sizes - first, sizes)
        classes = model.steps[at]
        features = context_features(part["before"])[:, np.repeat(np.arange(len(part)), sizes)]
        mixed = (features ^ classes.astype(np.uint64) * _FACTORS[1]) * _FACTORS[3]
        yield first, classes, model.children[at], (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _softmax(start: np.ndarray, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Shares of a class's children, given what they start from and the weight rows of all features."""
    shares = start
    for row in rows:
        shares += weights.take(row, axis=0)
    np.exp(shares, out=shares)  # weights and shares are small: no overflow
    shares *= (1 / (shares @ _ONES))[:, None]
    return shares


def _update(weights: np.ndarray, seen: np.ndarray, rows: np.ndarray, errors: np.ndarray):
    """One gradient step on a batch; rows seen often take smaller steps."""
    # Pairs of weights are added as complex numbers: half as many additions.
    pairs, columns = weights.view(np.complex64).ravel(), np.arange(WIDTH // 2)
    for row in rows:
        before = seen[row]
        np.add.at(seen, row, np.float32(1))
        after = seen[row]
        change = errors * (-RATE / np.sqrt(after * (after - before)))[:, None]
        np.add.at(pairs, (row[:, None] * (WIDTH // 2) + columns).ravel(), change.view(np.complex64).ravel())


def weight_rows_bits(tokens: int) -> int:
    """Two to this power is the number of weight rows for so many tokens to learn from."""
    return min(max(tokens, 2).bit_length() + 1, MOST_ROWS_BITS)


def learn_slice(model: Model, tokens: np.ndarray) -> np.ndarray:
    """Train a slice's weights on its tokens that are not held out; log probability of every token's leaf."""
    trained = tokens[~tokens["held"]]
    bits = weight_rows_bits(len(trained))
    weights, seen = np.zeros((1 << bits, WIDTH), np.float32), np.ones(1 << bits, np.float32)
    for _, classes, children, rows in _steps(model, trained, bits):
        errors = _softmax(model.start[classes], weights, rows)
        errors[np.arange(len(children)), children] -= 1
        _update(weights, seen, rows, errors)

    logs = [np.zeros(0)]
    for first, classes, children, rows in _steps(model, tokens, bits):
        shares = _softmax(model.start[classes], weights, rows)[np.arange(len(children)), children]
        logs.append(np.add.reduceat(np.log(shares.astype(np.float64)), first))
    return np.concatenate(logs)


def pack_tokens(tokens: np.ndarray) -> bytes:
    """Tokens byte by byte, all first bytes first, compressed: the higher bytes are mostly equal."""
    planes = np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, _TOKEN.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes)


def unpack_tokens(block: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), np.uint8)
    return np.ascontiguousarray(planes.reshape(_TOKEN.itemsize, -1).T).view(_TOKEN).ravel()


def _chunks(frame: pd.DataFrame, size: int = 200_000) -> Iterator[tuple[list, list]]:
    """Ids and token arrays of consecutive documents with about ``size`` tokens in all.

    An id comes with a hash of the document's text.
    """
    ids, group, held = [], [], 0
    for doc_id, text in zip(frame.doc_id, frame.text):
        data = lower_case(text)
        ids.append((doc_id, xxhash.xxh3_64_intdigest(data)))
        group.append(read_tokens(data))
        held += len(group[-1][0])
        if held >= size:
            yield ids, group
            ids, group, held = [], [], 0
    if group:
        yield ids, group


def score_texts(documents: DataFrame, model: Model, slices: int) -> DataFrame:
    """Per document what the head words give, and the other words for the join."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    ln10 = np.log(10)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Blocks of tokens of one chunk and slice; the first of a chunk also tells about its documents."""
        model, chunk = shared.value, TaskContext.get().partitionId() << 20
        for frame in frames:
            for named, read in _chunks(frame):
                ids, texts = zip(*named)
                hashes, endings = map(np.concatenate, zip(*read))
                sizes = np.array([len(h) for h, _ in read])
                starts = np.cumsum(sizes) - sizes
                at = model.find(hashes)
                counts = np.where(at >= 0, model.counts[at], 0) if len(model.words) else np.zeros(len(at))
                held = np.array([is_held_out(i) for i in ids])
                tokens = np.empty(len(hashes), _TOKEN)
                tokens["before"] = words_before(model.names(at, hashes), starts)
                tokens["document"] = np.repeat(np.arange(len(ids)), sizes)
                leaves = model.leaves(at, endings.astype(np.int64))
                tokens["leaf"], tokens["held"] = leaves, np.repeat(held, sizes)

                smoothed = np.log(counts + 1)
                rare = model.rare_totals[np.maximum(leaves - FREQUENT_WORDS, 0)]
                within = np.where(leaves >= FREQUENT_WORDS, smoothed - np.log(rare), 0)
                others = np.split(hashes.view(np.int64), starts[1:])
                about = pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in ids], "Int64"),
                        "held_out": held,
                        "n_tokens": sizes,
                        "n_head": np.add.reduceat((at >= 0).astype(int), starts),
                        "base": np.add.reduceat(smoothed, starts) / ln10,
                        "score": np.add.reduceat(within, starts) / ln10,
                        "others": [h[a < 0] for h, a in zip(others, np.split(at, starts[1:]))],
                    }
                )

                keys = np.repeat(np.array(texts, np.uint64) >> np.uint64(32), sizes)
                # The token before a document's start is the end of another.
                slice_of = slices_of(tokens["before"], np.roll(counts, 1), keys, slices)
                slice_of = slice_of.astype(np.min_scalar_type(slices))
                order = np.argsort(slice_of, kind="stable")
                used, first = np.unique(slice_of[order], return_index=True)
                blocks = [pack_tokens(b) for b in np.split(tokens[order], first[1:])]
                told = [pickle.dumps(about)] + [None] * (len(used) - 1)
                yield pd.DataFrame({"slice": used.astype(int), "chunk": chunk, "block": blocks, "about": told})
                chunk += 1

    def learn(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("chunk")
        parts = [unpack_tokens(b) for b in blocks.block]
        ends = np.cumsum([len(part) for part in parts])
        tokens = np.concatenate(parts)
        logs = learn_slice(shared.value, tokens)
        sums = []
        for document, value in zip(np.split(tokens["document"], ends[:-1]), np.split(logs, ends[:-1])):
            first = np.flatnonzero(np.diff(document.astype(np.int64), prepend=-1))
            values = np.add.reduceat(value, first).astype(np.float32)
            sums.append(document[first].tobytes() + values.tobytes())
        return blocks[["slice", "chunk", "about"]].assign(block=sums)[["slice", "chunk", "block", "about"]]

    def gather(blocks: pd.DataFrame) -> pd.DataFrame:
        about = pickle.loads(blocks.about.dropna().iloc[0])
        score = about.pop("score").to_numpy(copy=True)
        for block in blocks.sort_values("slice").block:
            half = len(block) // 2
            score[np.frombuffer(block[:half], np.uint32)] += np.frombuffer(block[half:], np.float32) / ln10
        about.insert(0, "row", (int(blocks.chunk.iloc[0]) << 22) + np.arange(len(about)))
        about.insert(len(about.columns) - 1, "score", score)
        return about

    form = "slice long, chunk long, block binary, about binary"
    dealt = documents.mapInPandas(deal, form).repartition(min(slices, 10_000), "slice")
    return dealt.groupBy("slice").applyInPandas(learn, form).groupBy("chunk").applyInPandas(
        gather,
        "row long, doc_id long, held_out boolean, n_tokens long, n_head long, base double, "
        "score double, others array<long>",
    )


def score_documents(documents: DataFrame) -> DataFrame:
    """Train on all documents that are not held out, and score every document (doc_id, text).

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (log10 probability under smoothed word shares) and
    score (log10 probability under the model). A missing text counts as empty: one end.
    Equal rows score alike; other columns are ignored. Without training documents
    every token is unknown.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    counts = write_table(count_words(texts), new_output_folder(spark, "word-counts"))
    totals = counts.agg(F.sum("count").alias("n"), F.count("*").alias("words")).first()
    train_tokens, distinct = totals.n or 0, totals.words
    head = frequent_words(counts)
    head_words = {}
    for ending, part in head.iloc[FREQUENT_WORDS:].groupby("ending"):
        head_words[(ending, True)] = (int(part["count"].sum()), len(part))
    # What lies outside the head is all words less those in it.
    for row in counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count("*").alias("w")).collect():
        inside = head[head.ending == row.ending]
        head_words[(row.ending, False)] = (row.n - int(inside["count"].sum()), row.w - len(inside))
    model = start_model(head, head_words)
    slices = train_tokens * PARTS // (PARTS - 1) // SLICE_TOKENS + 1
    scored = write_table(score_texts(texts, model, slices), new_output_folder(spark, "scored"))
    others = scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(
        F.count("*").alias("times")
    )
    found = others.join(counts.select("word", "count"), "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("more")
    )
    more = F.coalesce("more", F.lit(0.0))
    whole = np.log10(train_tokens + distinct + 1)
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_head") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * float(whole)).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
