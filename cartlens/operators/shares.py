"""Shares and stacked offsets over aggregated rows.

These operators run after an aggregation has reduced the data to one row per
category, so their windows and scalar subqueries touch few rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numeric import ratio


def share_within_group(
    df: DataFrame, group_cols: Sequence[str], value_col: str, out_col: str = "proportion"
) -> DataFrame:
    """Add ``value / sum(value)`` over the rows of each group."""
    group_total = F.sum(value_col).over(Window.partitionBy(*group_cols))
    return df.withColumn(out_col, ratio(F.col(value_col), group_total))


def share_of_total(df: DataFrame, value_col: str, out_col: str = "proportion") -> DataFrame:
    """Add ``value / sum(value)`` over all rows.

    The total is a scalar subquery: Spark runs it once and passes the single
    number to every task, with no join and no single-partition window.
    """
    total = df.agg(F.sum(value_col)).scalar()
    return df.withColumn(out_col, ratio(F.col(value_col), total))


def stack_offsets(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    value_col: str,
    start_col: str = "stack_start",
    end_col: str = "stack_end",
) -> DataFrame:
    """Cumulative start and end of each segment stacked in ``order_cols`` order per group."""
    running = Window.partitionBy(*group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.sum(value_col).over(running)
    return df.withColumn(end_col, end).withColumn(start_col, F.col(end_col) - F.col(value_col))
