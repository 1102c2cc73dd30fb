"""Bounded-memory estimates for data too large for exact answers.

* Distinct counts use HyperLogLog sketches. Sketches are mergeable, so a fine
  grouping (weekday x hour) is sketched once and coarser groupings (hour) are
  unions of those sketches; no second pass over the rows is needed.
* Quantiles use Spark's approximate percentile summary, whose rank error is at
  most 1 / accuracy of the group size and whose answers are actual values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog bucket count: 2^16 buckets give a relative standard
# error near 0.4%.
DEFAULT_LG_K = 16

# Accuracy of the approximate percentile summary: rank error <= n / 10000.
DEFAULT_ACCURACY = 10000


def distinct_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """(groups, sketch): a HyperLogLog sketch of the distinct values per group."""
    return df.groupBy(*group_cols).agg(F.hll_sketch_agg(value_col, lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Union sketches up to the coarser ``group_cols``."""
    return sketches.groupBy(*group_cols).agg(F.hll_union_agg("sketch").alias("sketch"))


def sketch_estimate(sketches: DataFrame, out_col: str) -> DataFrame:
    """Replace the sketch column by its distinct-count estimate (double)."""
    return sketches.withColumn(out_col, F.hll_sketch_estimate("sketch").cast("double")).drop(
        "sketch"
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """(groups, n, quantiles array) with bounded rank error per group."""
    return df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value_col, list(probabilities), accuracy).alias("quantiles"),
    )
