"""Exact numbers of customers reached in any window of hours, from stored customer sets.

A set holds one bit per customer. Sets of different hours, days and extracts are united
bit by bit, so counts of any window need neither the orders nor a recount.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.plans.prepare import clean_orders

CELL = ["order_dow", "order_hour_of_day", "bucket"]


def customer_sets(shop_orders: DataFrame) -> DataFrame:
    """(order_dow, order_hour_of_day, bucket, customers): who ordered in each weekday and hour.

    Each bucket covers a range of 32,768 customer ids in 4 KB. Cleaned orders count; those
    with a weekday or hour that doesn't exist are left out.
    """
    orders = clean_orders(shop_orders).where("order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23")
    return (
        orders.select(*CELL[:2], F.bitmap_bucket_number("user_id").alias("bucket"), "user_id")
        .groupBy(*CELL)
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("customers"))
    )


def unite_sets(*sets: DataFrame) -> DataFrame:
    """The customers of several extracts as one table of sets, whatever their order or overlap."""
    together = reduce(DataFrame.unionByName, sets)
    return together.groupBy(*CELL).agg(F.bitmap_or_agg("customers").alias("customers"))


def customer_reach(sets: DataFrame) -> DataFrame:
    """Different customers per weekday, first and last hour: 2,400 rows, 0 where nobody ordered.

    ``order_dow`` is NULL for the whole week. For each first hour, the window grows hour by
    hour and its set with it, so a set is read 24 times at most.
    """
    whole_week = (
        sets.groupBy("order_hour_of_day", "bucket")
        .agg(F.bitmap_or_agg("customers").alias("customers"))
        .withColumn("order_dow", F.lit(None).cast("int"))
    )
    growing = Window.partitionBy("order_dow", "bucket", "start_hour").orderBy("end_hour")
    reached = (
        sets.unionByName(whole_week)
        .withColumnRenamed("order_hour_of_day", "end_hour")
        .withColumn("start_hour", F.explode(F.sequence(F.lit(0), F.col("end_hour"))))
        .withColumn("reached", F.bitmap_count(F.bitmap_or_agg("customers").over(growing)))
        # The set stays the same until the next hour with orders of this bucket.
        .withColumn("until", F.coalesce(F.lead("end_hour").over(growing) - 1, F.lit(23)))
        .select("order_dow", "start_hour", F.explode(F.sequence("end_hour", "until")).alias("end_hour"), "reached")
    )
    hours = sets.sparkSession.range(24).select(F.col("id").cast("int").alias("start_hour"))
    grid = hours.select(
        F.explode(F.array(F.lit(None).cast("int"), *[F.lit(d) for d in range(7)])).alias("order_dow"),
        "start_hour",
        F.explode(F.sequence("start_hour", F.lit(23))).alias("end_hour"),
        F.lit(0).cast("long").alias("reached"),
    )
    return (
        reached.unionByName(grid)
        .groupBy("order_dow", "start_hour", "end_hour")
        .agg(F.sum("reached").alias("customers"))
    )
