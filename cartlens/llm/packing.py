"""Best-fit packing: place tokenized documents in as few training sequences as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has at
most as many entries as a sequence has tokens. A configuration linear program over
that histogram is solved by multiplicative weights: every round prices the lengths,
finds by a knapsack dynamic program the best configuration through each length, and
lowers the price of lengths that are covered often. The solution is rounded up as far
as there are pieces, and the program is solved again for what is left, as long as that
costs next to no sequences; best fit places the rest. The plan is made once; every piece
then finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.tokens import WordEncoder
from cartlens.sources.storage import new_output_folder, write_table

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Times the program is solved, at most; best fit needs some small pieces for gaps.
PASSES = 4
#: How many more sequences than best fit alone a rounded solution may take, as a share.
TOLERANCE = 0.0005
Configuration = tuple[int, ...]

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
_PLACES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_configurations(prices: np.ndarray, capacity: int) -> dict[int, Configuration]:
    """For every priced length, the most valuable set of lengths that holds it and fits.

    One knapsack table serves all lengths: ``last[c]`` is the length to take at free
    space ``c``, 0 if none fits, or -1 if a smaller space is worth as much.
    """
    lengths = np.flatnonzero(prices)
    values = prices[lengths]
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    worth = np.zeros(capacity + 1)
    last = np.zeros(capacity + 1, np.int64)
    for space in range(1, capacity + 1):
        worth[space], last[space] = worth[space - 1], -1 if worth[space - 1] else 0
        if n := fitting[space]:
            options = worth[space - lengths[:n]] + values[:n]
            best = options.argmax()
            if options[best] > worth[space]:
                worth[space], last[space] = options[best], lengths[best]
    steps = last.tolist()
    found = {}
    for length in lengths.tolist():
        taken, space = [length], capacity - length
        while steps[space]:
            if steps[space] > 0:
                taken.append(steps[space])
                space -= steps[space]
            else:
                space -= 1
        found[length] = tuple(sorted(taken, reverse=True))
    return found


def fractional_configurations(
    counts: np.ndarray, capacity: int, rounds: int, rate: float
) -> dict[Configuration, float]:
    """How often to use each configuration, by multiplicative weights on the lengths."""
    present = np.flatnonzero(counts)
    prices = np.zeros(capacity + 1)
    prices[present] = present / capacity
    uses: dict[Configuration, float] = defaultdict(float)
    for _ in range(rounds):
        covered = np.zeros(capacity + 1)
        for length, chosen in best_configurations(prices, capacity).items():
            share = counts[length] / (rounds * len(chosen))
            uses[chosen] += share
            for each in chosen:
                covered[each] += share
        excess = covered[present] * rounds / counts[present]
        prices[present] *= np.exp(-rate * np.minimum(excess, 4.0))
        prices /= prices.max()
    return uses


def round_configurations(
    left: np.ndarray, capacity: int, rounds: int, rate: float
) -> tuple[Counter[Configuration], np.ndarray]:
    """Full sequences by the program's solution, the most used first, and the counts of what is left."""
    left, plan = left.copy(), Counter()
    uses = fractional_configurations(left, capacity, rounds, rate)
    for chosen, share in sorted(uses.items(), key=lambda x: (-x[1], x[0])):
        needs = Counter(chosen)
        copies = min(math.ceil(share), *(int(left[n]) // k for n, k in needs.items()))
        if copies and sum(chosen) == capacity:
            plan[chosen] += copies
            for n, k in needs.items():
                left[n] -= k * copies
    return plan, left


def plan_sequences(
    counts: np.ndarray, capacity: int = SEQUENCE_TOKENS, rounds: int = 16, rate: float = 0.05
) -> list[tuple[Configuration, int]]:
    """Configurations and how many sequences use each, holding ``counts[n]`` pieces of length n."""
    left, placed = counts.astype(np.int64), Counter()
    plan = best_fit(left, capacity)
    most = math.ceil(plan.total() * (1 + TOLERANCE))
    for _ in range(PASSES):
        if not left.any():
            break
        more, rest = round_configurations(left, capacity, rounds, rate)
        whole = placed + more + best_fit(rest, capacity)
        if whole.total() > most:
            break
        left, placed, plan = rest, placed + more, whole
    return sorted(plan.items())


def best_fit(counts: np.ndarray, capacity: int) -> Counter[Configuration]:
    """Longest first, each piece where it leaves least space; works on groups of equal sequences."""
    left, plan = counts, Counter()
    open_by_space: dict[int, Counter[Configuration]] = defaultdict(Counter)
    for length in np.flatnonzero(left)[::-1].tolist():
        rest = int(left[length])
        while rest:
            space = min((s for s, g in open_by_space.items() if s >= length and g), default=None)
            if space is None:
                fit = capacity // length
                copies, fit = (rest // fit, fit) if rest >= fit else (1, rest)
                open_by_space[capacity - fit * length][(length,) * fit] += copies
                rest -= copies * fit
                continue
            chosen, copies = open_by_space[space].popitem()
            used = min(copies, rest)
            if copies > used:
                open_by_space[space][chosen] = copies - used
            open_by_space[space - length][(*chosen, length)] += used
            rest -= used
    for groups in open_by_space.values():
        plan.update(groups)
    return plan


def _intervals(plan: list[tuple[Configuration, int]]) -> dict[str, np.ndarray]:
    """Where the pieces of a length go, by runs of their numbers: one row per run."""
    taken: Counter[int] = Counter()
    rows, sequence = [], 0
    for chosen, copies in plan:
        offset = 0
        for length, each in Counter(chosen).items():
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += each * copies
            offset += each * length
        sequence += copies
    rows.sort()
    names = ("length", "first", "each", "sequence", "offset")
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, 5).T))


def tokenized_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int, keep_ids: bool = False
) -> DataFrame:
    """Token ids of every document and a final end id, cut only where longer than ``capacity``.

    ``task`` and ``nth`` number the pieces of each length within their task.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen = WordEncoder(tokenizer_file), Counter()
        task = TaskContext.get().partitionId()
        end = END_ID.to_bytes(4, "little")
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                ids = encoder.encode_text(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    row = (doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length])
                    rows.append((*row, part) if keep_ids else row)
                    seen[length] += 1
            names = [c.split()[0] for c in _PIECES.split(", ")] + ["ids"] * keep_ids
            yield pd.DataFrame(rows, columns=names)

    schema = _PIECES + ", ids binary" * keep_ids
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (the document's ids
    before it), length, ids_crc32 (of its little-endian unsigned 32-bit ids),
    sequence_id and offset (its place there, without gaps), and with ``keep_ids``
    the ids themselves in that binary form. A missing or empty text is one end id.
    Equal rows are packed each on their own; other columns are ignored; an empty
    table gives an empty result. The pieces are written once to the shared folder,
    because their numbers must not change between counting and placing them.
    """
    spark = documents.sparkSession
    pieces = write_table(
        tokenized_pieces(documents, tokenizer_file, capacity, keep_ids),
        new_output_folder(spark, "pieces"),
    )
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("here"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("here").alias("n")).collect():
        counts[row.length] = row.n  # at most one row per length
    places = spark.sparkContext.broadcast(_intervals(plan_sequences(counts, capacity)))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select(
        "length", "task", F.coalesce(F.sum("here").over(earlier), F.lit(0)).alias("before")
    )
    numbered = pieces.join(before, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("before"))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = places.value
        starts = runs["length"] * 2**48 + runs["first"]
        for frame in frames:
            length, nth = frame["length"].to_numpy(), frame["nth"].to_numpy()
            run = np.searchsorted(starts, length * 2**48 + nth, side="right") - 1
            copy, slot = np.divmod(nth - runs["first"][run], runs["each"][run])
            yield frame.drop(columns="nth").assign(
                sequence_id=runs["sequence"][run] + copy, offset=runs["offset"][run] + slot * length
            )

    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    return numbered.select(*columns, "nth").mapInPandas(place, _PLACES + ", ids binary" * keep_ids)
