"""Neighbour search against brute force. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from cartlens.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string, cell string"


def frame_of(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in vectors]
    return spark.createDataFrame(rows, SCHEMA)


def nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[int, float]]:
    scores = [(i, float((vectors[query] * v).sum())) for i, v in vectors.items() if i != query]
    return sorted(scores, key=lambda s: (-s[1], s[0]))[:k]


@pytest.mark.parametrize("cell", [neighbours.CELL, 300])
def test_recall_on_clustered_vectors_of_different_lengths(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL", cell)
    monkeypatch.setattr(neighbours, "LEAF", 32)
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 24))
    points = (centres[rng.integers(0, 30, 3000)] + 0.4 * rng.standard_normal((3000, 24))).astype("f4").astype(float)
    points[:1000] = points[0]  # A third of all vectors are equal.
    vectors = dict(enumerate(points))
    found = neighbours.nearest_neighbours(frame_of(spark, vectors.items()), "vec_id % 20 = 0").toPandas()
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        got = list(zip(rows.vec_id, rows.score))
        assert list(rows["rank"]) == list(range(1, 21))
        assert got == sorted(got, key=lambda s: (-s[1], s[0]))
        assert all(score == pytest.approx((vectors[query] * vectors[i]).sum(), rel=1e-12) for i, score in got)
        hits += len({i for i, _ in got} & {i for i, _ in nearest(vectors, query, 20)})
    assert found.query_id.nunique() == 150 and hits >= 0.95 * 150 * 20


def test_few_and_unusable_vectors(spark):
    usable = {0: np.array([1.0, 0.0]), 1: np.array([2.0, 0.0]), 3: np.array([-1.0, 1.0]), 7: np.array([2.0, 0.0])}
    odd = [(2, None), (4, [0, 0]), (5, [1, None]), (6, [1, float("nan")]), (8, [float("inf"), 1]), (9, [1, 2, 3]), (10, []), (None, [1, 1])]
    frame = frame_of(spark, [*usable.items(), *odd])
    found = neighbours.nearest_neighbours(frame, "vec_id < 5", k=20).orderBy("query_id", "rank").collect()
    expected = [(q, i) for q in (0, 1, 3) for i, _ in nearest(usable, q, 20)]
    assert [(r.query_id, r.vec_id) for r in found] == expected
    assert neighbours.nearest_neighbours(frame.limit(0), "true").collect() == []
    assert neighbours.nearest_neighbours(frame.where("vec_id IN (2, 4)"), "true").collect() == []
    assert neighbours.nearest_neighbours(frame, "vec_id < 0").collect() == []
    assert neighbours.nearest_neighbours(frame.where("vec_id = 0"), "true").collect() == []
