"""Top-k and ranking operators.

* ``top_k`` lets Spark keep the k best rows per partition before merging them
  (``TakeOrderedAndProject``), so nothing but k rows per task crosses the network.
* ``top_k_per_group`` numbers rows within each group; with a rank filter
  Spark inserts ``WindowGroupLimit`` on both sides of the shuffle, so a large
  group sends at most k rows per task.
* ``rank_all`` numbers every row of a large table without gathering it in one
  task: rows are range-partitioned by the sort key, numbered within each
  partition, and shifted by the row counts of the partitions before them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.sources.storage import new_output_folder, write_table


def top_k(df: DataFrame, order_cols: Sequence[Column], k: int) -> DataFrame:
    """The ``k`` first rows in ``order_cols`` order."""
    return df.orderBy(*order_cols).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str | Column],
    order_cols: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group, ``rank_col`` holding the rank."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(
    df: DataFrame, order_cols: Sequence[Column], rank_col: str = "rank", partitions: int | None = None
) -> DataFrame:
    """Number all rows 1, 2, ... in ``order_cols`` order, without gaps or repeats.

    ``order_cols`` must order rows totally (end with a unique key). Range limits are
    sampled, so two range partitionings of the same rows can differ. The partitioned
    rows are therefore written once, to the shared folder, and both the numbers within
    a partition and the partition sizes come from that table.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    ranged = write_table(
        df.repartitionByRange(n, *order_cols).withColumn("_part", F.spark_partition_id()),
        new_output_folder(spark, "ranked"),
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order_cols))
    # One row per partition: a table whose size is the partition count.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ranged.withColumn("_local", local)
        .join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def number_small_table(df: DataFrame, order_cols: Sequence[Column], rank_col: str) -> DataFrame:
    """Number the rows of a table that is small by construction (a top-k result,
    one row per department) in ``order_cols`` order, in a single window partition.
    """
    w = Window.partitionBy(F.lit(0)).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w))
