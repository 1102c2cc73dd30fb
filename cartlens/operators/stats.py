"""Statistics re-expressed as distributed aggregations.

* ``correlation_matrix``: one pass of covariance aggregates, expanded to the
  long (feature_1, feature_2, correlation) form.
* ``box_stats`` / ``box_outliers``: exact quartiles with linear interpolation,
  Tukey fences, whiskers and outliers. Rows are first reduced to a histogram
  of (group, value, frequency), so memory follows the number of distinct
  values, not the number of rows, and a hot group is combined map-side.
* ``loess_smooth``: local quadratic regression (tricube weights, no robustness
  iterations) evaluated at evenly spaced grid points, computed from weighted
  moment sums and a closed-form 3x3 solve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample Pearson correlation of every ordered pair of ``cols``.

    Off the diagonal the result is NULL when a column is constant, has a
    missing value, or there are fewer than two rows; on the diagonal it is 1
    when there are at least two complete rows. Never raises.
    """
    n = F.count(F.lit(1))
    aggs = [n.alias("_n")]
    for c in cols:
        aggs.append(F.count(c).alias(f"_cnt_{c}"))
        aggs.append(F.stddev_samp(c).alias(f"_sd_{c}"))
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            aggs.append(F.covar_samp(a, b).alias(f"_cov_{a}__{b}"))
    wide = df.agg(*aggs)

    def complete(c: str) -> Column:
        return F.col(f"_cnt_{c}") == F.col("_n")

    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                value = F.when((F.col("_n") >= 2) & complete(a), F.lit(1.0))
            else:
                x, y = (a, b) if i < j else (b, a)
                value = F.when(
                    complete(a) & complete(b),
                    F.try_divide(
                        F.col(f"_cov_{x}__{y}"), F.col(f"_sd_{x}") * F.col(f"_sd_{y}")
                    ),
                )
            cells.append(
                F.struct(
                    F.lit(a).alias("feature_1"),
                    F.lit(b).alias("feature_2"),
                    value.cast("double").alias("correlation"),
                )
            )
    return wide.select(F.inline(F.array(*cells)))


def value_histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(groups, value, freq) for the non-NULL values of ``value_col``."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_freq"))
    )


def _join_on_groups(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    how: str = "inner",
    broadcast_right: bool = False,
) -> DataFrame:
    """Join on the (non-empty) group columns, NULL matching NULL; keeps the left's columns."""
    r = right.select(
        *[F.col(c).alias(f"_r_{c}") for c in group_cols],
        *[c for c in right.columns if c not in group_cols],
    )
    if broadcast_right:
        r = F.broadcast(r)
    cond = None
    for c in group_cols:
        eq = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in group_cols])


def quartile_fences(
    hist: DataFrame, group_cols: Sequence[str], value_col: str, coef: float = 1.5
) -> DataFrame:
    """Per group: n, q1, median, q3 and the Tukey fences, from a value histogram."""
    quart = hist.groupBy(*group_cols).agg(
        F.sum("_freq").alias("n"),
        F.percentile(F.col(value_col), [0.25, 0.5, 0.75], F.col("_freq")).alias("_q"),
    )
    return (
        quart.withColumn("q1", F.col("_q")[0])
        .withColumn("median", F.col("_q")[1])
        .withColumn("q3", F.col("_q")[2])
        .withColumn("_iqr", F.col("q3") - F.col("q1"))
        .withColumn("fence_low", F.col("q1") - coef * F.col("_iqr"))
        .withColumn("fence_high", F.col("q3") + coef * F.col("_iqr"))
        .drop("_q", "_iqr")
    )


def box_stats(
    df: DataFrame, group_cols: Sequence[str], value_col: str, coef: float = 1.5
) -> DataFrame:
    """Box-plot statistics per group.

    Columns: groups, n, whisker_low, q1, median, q3, whisker_high, outlier_count.
    Quartiles interpolate linearly at position 1 + (n - 1) p of the sorted
    values. Whiskers are the extreme values inside the fences (inclusive);
    outliers lie strictly outside them.
    """
    if not group_cols:
        return box_stats(df.withColumn("_all", F.lit(0)), ["_all"], value_col, coef).drop("_all")
    hist = value_histogram(df, group_cols, value_col)
    fences = quartile_fences(hist, group_cols, value_col, coef)
    v = F.col(value_col)
    inside = (v >= F.col("fence_low")) & (v <= F.col("fence_high"))
    bounds = fences.select(*group_cols, "fence_low", "fence_high")
    extremes = _join_on_groups(hist, bounds, group_cols).groupBy(*group_cols).agg(
        F.min(F.when(inside, v)).alias("whisker_low"),
        F.max(F.when(inside, v)).alias("whisker_high"),
        F.sum(F.when(~inside, F.col("_freq")).otherwise(0)).alias("outlier_count"),
    )
    return _join_on_groups(fences, extremes, group_cols).select(
        *group_cols,
        F.col("n").cast("long").alias("n"),
        F.col("whisker_low").cast("double").alias("whisker_low"),
        F.col("q1").cast("double").alias("q1"),
        F.col("median").cast("double").alias("median"),
        F.col("q3").cast("double").alias("q3"),
        F.col("whisker_high").cast("double").alias("whisker_high"),
        F.col("outlier_count").cast("long").alias("outlier_count"),
    )


def box_outliers(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    coef: float = 1.5,
    groups_bounded: bool = False,
) -> DataFrame:
    """Rows of ``df`` whose value lies strictly outside their group's fences.

    ``groups_bounded`` states that the number of groups is small by
    construction (for example a fixed list of buckets); the one-row-per-group
    fences table is then broadcast to the tasks that scan ``df``.
    """
    if not group_cols:
        marked = df.withColumn("_all", F.lit(0))
        return box_outliers(marked, ["_all"], value_col, coef, groups_bounded=True).drop("_all")
    hist = value_histogram(df, group_cols, value_col)
    fences = quartile_fences(hist, group_cols, value_col, coef).select(
        *group_cols, "fence_low", "fence_high"
    )
    v = F.col(value_col)
    joined = _join_on_groups(df, fences, group_cols, broadcast_right=groups_bounded)
    return joined.where((v < F.col("fence_low")) | (v > F.col("fence_high"))).drop(
        "fence_low", "fence_high"
    )


def loess_smooth(
    points: DataFrame,
    x_col: str,
    y_col: str,
    group_cols: Sequence[str] = (),
    span: float = 0.75,
    grid_points: int = 80,
) -> DataFrame:
    """Local quadratic (degree 2) regression of ``y`` on ``x`` at evenly spaced points.

    For each group, ``grid_points`` values x0 run from min(x) to max(x). At
    each x0, h is the distance to the q-th nearest input point, with
    q = floor(span * n) and repeated x counted; points with |x - x0| < h get
    tricube weight (1 - (|x - x0| / h)^3)^3. The fit is the weighted
    least-squares quadratic's value at x0; NULL when h is 0 or fewer than
    three distinct x carry weight.

    Output columns: groups, point (1-based), x0, fitted.
    """
    groups = list(group_cols) or ["_all"]
    pts = points.where(F.col(x_col).isNotNull() & F.col(y_col).isNotNull())
    if not group_cols:
        pts = pts.withColumn("_all", F.lit(0))
    # Reduce to distinct x per group: the expensive steps below scale with
    # the number of distinct x values, not with the number of input rows.
    dx = pts.groupBy(*groups, F.col(x_col).cast("double").alias("_x")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(F.col(y_col).cast("double")).alias("_sy")
    )
    per_group = Window.partitionBy(*groups)
    dx = (
        dx.withColumn("_n", F.sum("_cnt").over(per_group))
        .withColumn("_xmin", F.min("_x").over(per_group))
        .withColumn("_xmax", F.max("_x").over(per_group))
    )
    step = (
        (F.col("_xmax") - F.col("_xmin")) / F.lit(grid_points - 1)
        if grid_points > 1
        else F.lit(0.0)
    )
    grid = dx.withColumn("point", F.explode(F.sequence(F.lit(1), F.lit(grid_points))))
    grid = grid.withColumn("x0", F.col("_xmin") + (F.col("point") - 1) * step)
    grid = grid.withColumn("_d", F.abs(F.col("_x") - F.col("x0")))
    at_point = groups + ["point"]
    by_distance = Window.partitionBy(*at_point).orderBy("_d").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    q = F.floor(F.col("_n") * F.lit(span))
    reached = (q >= 1) & (F.col("_reach") >= q)
    grid = grid.withColumn("_reach", F.sum("_cnt").over(by_distance)).withColumn(
        "_h", F.min(F.when(reached, F.col("_d"))).over(Window.partitionBy(*at_point))
    )
    u = F.col("_d") / F.col("_h")
    near = (F.col("_h") > 0) & (F.col("_d") < F.col("_h"))
    tricube = F.when(near, F.pow(1 - F.pow(u, 3), 3)).otherwise(0.0)
    # Signed, scaled offset of x from x0; the intercept at 0 is the fit at x0.
    t = F.when(F.col("_h") > 0, (F.col("_x") - F.col("x0")) / F.col("_h"))
    grid = grid.withColumn("_w", tricube).withColumn("_t", t)
    w, cnt, sy, tt = F.col("_w"), F.col("_cnt"), F.col("_sy"), F.col("_t")
    moments = grid.groupBy(*at_point, "x0").agg(
        F.max("_h").alias("_h"),
        F.count_if(F.col("_w") > 0).alias("_support"),
        *[F.sum(w * cnt * F.pow(tt, k)).alias(f"_s{k}") for k in range(5)],
        *[F.sum(w * sy * F.pow(tt, k)).alias(f"_t{k}") for k in range(3)],
    )
    s = [F.col(f"_s{k}") for k in range(5)]
    r = [F.col(f"_t{k}") for k in range(3)]

    def det3(a, b, c, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    det = det3(s[0], s[1], s[2], s[1], s[2], s[3], s[2], s[3], s[4])
    det_a = det3(r[0], s[1], s[2], r[1], s[2], s[3], r[2], s[3], s[4])
    fitted = F.when((F.col("_h") > 0) & (F.col("_support") >= 3), F.try_divide(det_a, det))
    out = moments.select(
        *groups,
        F.col("point").cast("int"),
        F.col("x0").cast("double"),
        fitted.cast("double").alias("fitted"),
    )
    if not group_cols:
        out = out.drop("_all")
    return out

