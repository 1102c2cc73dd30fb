"""Statistics operators against NumPy computations of the same definitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.operators.stats import box_outliers, box_stats, correlation_matrix, loess_smooth


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(7)
    data = rng.normal(size=(200, 3))
    data[:, 1] += data[:, 0]
    df = spark.createDataFrame([tuple(map(float, row)) for row in data], "a double, b double, c double")
    got = {(r.feature_1, r.feature_2): r.correlation for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    expected = np.corrcoef(data, rowvar=False)
    for i, x in enumerate("abc"):
        for j, y in enumerate("abc"):
            assert got[(x, y)] == pytest.approx(expected[i, j], abs=1e-9)
            assert got[(x, y)] == got[(y, x)]


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    got = {(r.feature_1, r.feature_2): r.correlation for r in correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("b", "a")] is None
    assert got[("a", "a")] == 1.0 and got[("b", "b")] == 1.0


def test_correlation_of_one_row_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "a double, b double")
    got = [r.correlation for r in correlation_matrix(df, ["a", "b"]).collect()]
    assert got == [None, None, None, None]


@pytest.mark.parametrize(
    "values,quartiles,whiskers,outliers",
    [
        ([1, 2, 3, 4, 5, 30], (2.25, 3.5, 4.75), (1.0, 5.0), [30.0]),
        ([0, 0, 0, 100], (0.0, 0.0, 25.0), (0.0, 0.0), [100.0]),
    ],
)
def test_box_stats_examples(spark, values, quartiles, whiskers, outliers):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, v double")
    r = box_stats(df, ["g"], "v").first()
    assert (r.q1, r.median, r.q3) == quartiles
    assert (r.whisker_low, r.whisker_high) == whiskers
    assert r.outlier_count == len(outliers)
    out = [row.v for row in box_outliers(df, ["g"], "v").collect()]
    assert sorted(out) == outliers


def test_box_stats_match_numpy_per_group(spark):
    rng = np.random.default_rng(3)
    rows = [(f"g{k % 3}", float(x)) for k, x in enumerate(rng.exponential(10, 500).round())]
    rows.append((None, 1.0))
    rows.append((None, 2.0))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in box_stats(df, ["g"], "v").collect()}
    for g in ["g0", "g1", "g2", None]:
        x = np.array([v for k, v in rows if k == g])
        q1, med, q3 = np.percentile(x, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        inside = x[(x >= lo) & (x <= hi)]
        r = got[g]
        assert (r.q1, r.median, r.q3) == pytest.approx((q1, med, q3))
        assert (r.whisker_low, r.whisker_high) == (inside.min(), inside.max())
        assert r.outlier_count == int(((x < lo) | (x > hi)).sum())
        assert r.n == len(x)


def numpy_loess(x, y, x0, span=0.75):
    n = len(x)
    q = int(np.floor(span * n))
    d = np.abs(x - x0)
    h = np.sort(d)[q - 1]
    if h <= 0:
        return None
    w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
    if len(np.unique(x[w > 0])) < 3:
        return None
    X = np.column_stack([np.ones(n), x - x0, (x - x0) ** 2])
    sw = np.sqrt(w)
    beta, *_ = np.linalg.lstsq(X * sw[:, None], y * sw, rcond=None)
    return beta[0]


def test_loess_matches_numpy(spark):
    rng = np.random.default_rng(11)
    x = np.repeat(np.arange(24), 7).astype(float)
    y = 100 + 40 * np.sin(x / 4) + rng.normal(0, 5, len(x))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, y double")
    fit = loess_smooth(df, "x", "y").orderBy("point").collect()
    assert len(fit) == 80
    grid = np.linspace(x.min(), x.max(), 80)
    for r, x0 in zip(fit, grid):
        assert r.x0 == pytest.approx(x0)
        assert r.fitted == pytest.approx(numpy_loess(x, y, x0), abs=1e-7)


def test_loess_reproduces_a_quadratic(spark):
    df = spark.createDataFrame([(float(v), float(v * v)) for v in range(24)], "x double, y double")
    for r in loess_smooth(df, "x", "y").collect():
        assert r.fitted == pytest.approx(r.x0**2, abs=1e-6)


def test_loess_needs_three_distinct_x(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (2.0, 3.0), (2.0, 5.0)], "x double, y double")
    assert {r.fitted for r in loess_smooth(df, "x", "y").collect()} == {None}


def test_loess_groups_are_separate(spark):
    rows = [("a", float(v), float(v)) for v in range(10)] + [("b", float(v), float(-v)) for v in range(5, 15)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    fit = loess_smooth(df, "x", "y", group_cols=["g"]).collect()
    assert len(fit) == 160
    for r in fit:
        expected = r.x0 if r.g == "a" else -r.x0
        assert r.fitted == pytest.approx(expected, abs=1e-9)
    b = [r.x0 for r in fit if r.g == "b"]
    assert min(b) == 5.0 and max(b) == 14.0


def test_loess_ignores_null_points(spark):
    rows = [(float(v), float(2 * v)) for v in range(10)] + [(None, 3.0), (4.0, None)]
    df = spark.createDataFrame(rows, "x double, y double")
    fit = loess_smooth(df, "x", "y", grid_points=5).select(F.max(F.abs(F.col("fitted") - 2 * F.col("x0")))).first()[0]
    assert fit < 1e-9
