"""Approximate nearest neighbours from a few stable projections, kept in kd-trees.

Vectors are projected onto a few random Gaussian directions. The squared projected distance
of two vectors, over their squared true distance, is then chi-square distributed, whatever
the vectors. So a query meets candidates by growing projected distance and verifies them on
the whole vectors, until a candidate as near as the worst neighbour found would very likely
have come up already.

The top of the tree is fitted on a bounded sample and deals all vectors into cells, each of
which a task turns into a kd-tree of its own. A query first searches the cell it lies in.
With the neighbours found there as a bound, it then visits only cells that the test does not
rule out.

The largest inner product becomes the smallest distance by one more component, which gives
all candidates the same length; queries have 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.sources.storage import new_output_folder, write_table

#: Random directions.
DIRECTIONS = 8
#: Chi-square value with 8 degrees of freedom that nine in ten neighbours stay under.
STOP = 13.362
#: Vectors that the top of the tree is fitted on, at most.
SAMPLE = 20_000
#: Vectors that a cell holds about.
CELL = 16_384
#: Vectors in a leaf of a cell's tree, about.
LEAF = 256
#: Queries that a task searches a cell for, about.
QUERIES = 32_768
SEED = 13

FOUND = "query_id long, vec_id long, score double"


class KdTree:
    """A complete binary tree of median cuts, each along the widest direction of its points."""

    def __init__(self, points: np.ndarray, leaf: int) -> None:
        self.depth = max(0, int(np.ceil(np.log2(max(len(points), 1) / leaf))))
        self.axes = np.zeros(2**self.depth - 1, int)
        self.cuts = np.zeros(2**self.depth - 1)
        groups = [points]
        for level in range(self.depth):
            halves = []
            for k, group in enumerate(groups, start=2**level - 1):
                if len(group):
                    self.axes[k] = np.argmax(np.ptp(group, axis=0))
                    self.cuts[k] = np.median(group[:, self.axes[k]])
                right = group[:, self.axes[k]] > self.cuts[k]
                halves += [group[~right], group[right]]
            groups = halves

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """The number of the leaf that each point falls into."""
        node = np.zeros(len(points), int)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[rows, self.axes[node]] > self.cuts[node])
        return node - (2**self.depth - 1)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for axis in range(points.shape[1]):
        x = points[:, axis : axis + 1]
        total += np.maximum(np.maximum(low[:, axis] - x, x - high[:, axis]), 0) ** 2
    return total


class Projection:
    """Gaussian directions for vectors of which the longest has length ``reach``."""

    def __init__(self, size: int, reach: float) -> None:
        self.reach = reach
        self._directions = np.random.default_rng(SEED).standard_normal((size + 1, DIRECTIONS))

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Projected candidates, scaled by the longest one and filled up to length 1."""
        scaled = vectors / self.reach
        rest = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
        return scaled @ self._directions[:-1] + rest[:, None] * self._directions[-1]

    def queries(self, vectors: np.ndarray) -> np.ndarray:
        """Projected queries, which are scaled to length 1."""
        return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self._directions[:-1]


def search_cell(
    projection: Projection, ids: np.ndarray, vectors: np.ndarray,
    query_ids: np.ndarray, queries: np.ndarray, bounds: np.ndarray, k: int, copies: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` best candidates of a cell for every query, as (query ids, ids, scores) of each block.

    ``bounds`` are inner products that a neighbour must reach. Up to ``copies`` candidates
    may hold the same vector; ties go to the smaller id.
    """
    points = projection.candidates(vectors)
    tree = KdTree(points, LEAF)
    leaf = tree.leaves_of(points)
    order = np.lexsort((ids, leaf))
    ids, vectors, points = ids[order], vectors[order], points[order]
    _, starts, sizes = np.unique(leaf[order], return_index=True, return_counts=True)
    low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
    norms = np.linalg.norm(queries, axis=1)
    # Products of equal vectors may differ in their last digits until they are recomputed,
    # so copies of the worst neighbour are all kept until then.
    keep = k + copies
    for first in range(0, len(queries), 1024):
        block = slice(first, first + 1024)
        q, own = queries[block], query_ids[block]
        distances = box_distances(projection.queries(q), low, high)
        visits = np.argsort(distances, axis=1)
        best = np.full((len(q), keep), -np.inf)
        chosen = np.zeros((len(q), keep), int)
        worst = bounds[block].copy()
        active = np.arange(len(q))
        for step in range(len(starts)):
            reached = visits[active, step]
            # Squared distance of unit vectors from the inner product.
            radius = np.maximum(2 - 2 * worst[active] / (norms[block][active] * projection.reach), 0)
            going = distances[active, reached] <= STOP * radius + 1e-9
            active, reached = active[going], reached[going]
            if not len(active):
                break
            by_leaf = np.argsort(reached, kind="stable")
            for group in np.split(by_leaf, np.flatnonzero(np.diff(reached[by_leaf])) + 1):
                rows, box = active[group], reached[group[0]]
                members = np.arange(starts[box], starts[box] + sizes[box])
                scores = q[rows] @ vectors[members].T
                scores[ids[members] == own[rows, None]] = -np.inf
                scores = np.hstack([best[rows], scores])
                which = np.hstack([chosen[rows], np.broadcast_to(members, (len(rows), len(members)))])
                top = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
                best[rows] = np.take_along_axis(scores, top, 1)
                chosen[rows] = np.take_along_axis(which, top, 1)
                worst[rows] = np.maximum(worst[rows], -np.partition(-best[rows], k - 1, axis=1)[:, k - 1])
        row, place = np.nonzero(np.isfinite(best))
        found = chosen[row, place]
        exact = (q[row] * vectors[found]).sum(1)
        ranked = np.lexsort((ids[found], -exact, row))
        row, found, exact = row[ranked], found[ranked], exact[ranked]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        yield own[row[rank < k]], ids[found[rank < k]], exact[rank < k]


def _matrix(column: pd.Series, size: int) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(float) if len(column) else np.empty((0, size))


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, nearly always all of them.

    ``vectors`` holds vec_id and embedding; other columns are ignored. Rows that fulfil the
    condition ``is_query`` are searched for among all rows but themselves. Vectors that are
    NULL, zero, or hold NULL, NaN or infinite components take no part, nor do those whose
    length is not the most common one. Returns query_id, rank (from 1), vec_id and score, the
    inner product in double precision; ties go to the smaller vec_id. If fewer than ``k``
    candidates exist, a query gets all of them; an empty table gives an empty result.

    All tasks know the boxes of all cells, 128 bytes each: 8 MB for a billion vectors.
    """
    spark = vectors.sparkSession
    doubles = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        F.expr(is_query).alias("is_query"),
    )
    usable = doubles.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))"
        " AND exists(vector, x -> x != 0)"
    )
    length = usable.select(F.size("vector").alias("size"), F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + x * x))").alias("norm"), "*")
    rows = write_table(length, new_output_folder(spark, "vectors"))
    sizes = rows.groupBy("size").agg(F.count("*").alias("n"), F.max("norm").alias("reach"), F.count_if("is_query").alias("queries"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = common["size"]
    rows = rows.where(F.col("size") == size)
    projection = Projection(size, common.reach)

    # Of equal vectors only the smallest ids can be among anyone's neighbours.
    equal = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"point": list(projection.candidates(_matrix(frame.vector, size)))})

    sample = rows.select("vector").sample(min(1.0, SAMPLE / common.n), SEED).limit(SAMPLE)
    points = _matrix(sample.mapInPandas(project, "point array<double>").toPandas().point, DIRECTIONS)
    top = KdTree(points, max(1.0, CELL * len(points) / common.n))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            cells = top.leaves_of(projection.candidates(_matrix(frame.vector, size)))
            yield frame.assign(cell=cells)

    dealt = write_table(
        candidates.select("vec_id", "vector").mapInPandas(deal, "vec_id long, vector array<double>, cell int"),
        new_output_folder(spark, "cells"),
    )

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            points = pd.DataFrame(projection.candidates(_matrix(frame.vector, size))).groupby(frame.cell.to_numpy())
            low, high = points.min(), points.max()
            yield pd.DataFrame({"cell": low.index, "low": list(low.to_numpy()), "high": list(high.to_numpy())})

    measured = dealt.select("vector", "cell").mapInPandas(measure, "cell int, low array<double>, high array<double>")
    sides = [f(F.col(side)[i]).alias(f"{side}{i}") for side, f in (("low", F.min), ("high", F.max)) for i in range(DIRECTIONS)]
    boxes = measured.groupBy("cell").agg(*sides).orderBy("cell").toPandas()
    cells = boxes.pop("cell").to_numpy()
    low, high = boxes.to_numpy()[:, :DIRECTIONS], boxes.to_numpy()[:, DIRECTIONS:]
    blocks = -(-common.queries // QUERIES)

    def route(home: bool):
        """Send queries to the cell nearest to them, or to all others that the test leaves."""

        def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for first in range(0, len(frame), 256):
                    part = frame.iloc[first : first + 256]
                    vectors = _matrix(part.vector, size)
                    distances = box_distances(projection.queries(vectors), low, high)
                    nearest = distances.argmin(1)
                    if home:
                        yield part.assign(cell=cells[nearest])
                        continue
                    lengths = np.linalg.norm(vectors, axis=1) * projection.reach
                    radius = np.maximum(2 - 2 * part.bound.to_numpy() / lengths, 0)
                    left = distances <= STOP * radius[:, None] + 1e-9
                    left[np.arange(len(part)), nearest] = False
                    row, place = np.nonzero(left)
                    yield part.iloc[row].assign(cell=cells[place])

        return send

    def search(key, members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if members.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = search_cell(
            projection, members.vec_id.to_numpy(), _matrix(members.vector, size), queries.vec_id.to_numpy(),
            _matrix(queries.vector, size), queries.bound.to_numpy(), k, k + 1,
        )
        columns = [np.concatenate(c) for c in zip(*found)]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    in_blocks = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))))
    tasks = max(spark.sparkContext.defaultParallelism, len(cells) * blocks)

    def search_cells(queries: DataFrame, home: bool) -> DataFrame:
        sent = queries.mapInPandas(route(home), "vec_id long, vector array<double>, bound double, cell int")
        sent = sent.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).cast("int"))
        keys = ["cell", "block"]
        return (
            in_blocks.repartition(tasks, *keys).groupBy(*keys)
            .cogroup(sent.repartition(tasks, *keys).groupBy(*keys))
            .applyInPandas(search, FOUND)
        )

    asked = rows.where("is_query").select("vec_id", "vector")
    at_home = write_table(
        search_cells(asked.withColumn("bound", F.lit(float("-inf"))), True), new_output_folder(spark, "neighbours")
    )
    bounds = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).alias("bound")
    )
    bounded = asked.join(bounds, "vec_id", "left").select("vec_id", "vector", F.coalesce("bound", F.lit(float("-inf"))).alias("bound"))
    found = at_home.unionByName(search_cells(bounded, False))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
