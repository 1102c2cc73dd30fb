"""Repeat purchases: how often customers buy again, and how long they wait.

A line is a repeat purchase when ``reordered`` is 1. Every report counts
lines (or orders) per small key first, so the aggregations combine map-side
and a very popular product, department or customer costs one partial row per
task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions.numeric import ratio
from cartlens.operators.shares import share_of_total
from cartlens.plans.prepare import (
    CLEAN_ORDERS_CTE,
    basket_line_counts,
    clean_orders,
    product_departments,
    product_line_counts,
)


def reorder_rate_by_gap(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Share of repeat lines among lines of cleaned orders, per days since the prior order.

    Lines are reduced to one row per order before meeting the cleaned orders,
    so the join moves orders, not lines.
    """
    joined = clean_orders(shop_orders).join(basket_line_counts(order_lines), "order_id")
    counts = joined.groupBy("days_since_prior_order").agg(
        F.sum("line_count").cast("long").alias("line_count"),
        F.sum("reordered_lines").cast("long").alias("reordered_lines"),
    )
    return counts.withColumn("reorder_rate", ratio(F.col("reordered_lines"), F.col("line_count")))


def product_reorder_rate(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id that was ordered: lines, repeat lines and repeat share.

    The catalogue name is attached after counting (NULL for an unknown id);
    NULL product ids are not a product and are left out.
    """
    counts = (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
        )
    )
    named = counts.join(products.select("product_id", "product_name"), "product_id", "left")
    return named.select(
        "product_id",
        "product_name",
        "line_count",
        "reordered_lines",
        ratio(F.col("reordered_lines"), F.col("line_count")).alias("reorder_rate"),
    )


def first_in_cart_share(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Per department: its lines, those placed first in the cart, and their share.

    Lines of unknown products (or products without a known department) fall
    under a NULL department, as in the cart-position mix.
    """
    marked = order_lines.withColumn("_first", F.col("add_to_cart_order") == 1)
    counts = product_line_counts(marked, "_first")
    named = counts.join(product_departments(products, departments), "product_id", "left")
    per_dept = named.groupBy("department").agg(
        F.sum("lines").cast("long").alias("line_count"),
        F.sum(F.when(F.col("_first"), F.col("lines")).otherwise(0)).cast("long").alias("first_lines"),
    )
    return per_dept.withColumn(
        "first_in_cart_share", ratio(F.col("first_lines"), F.col("line_count"))
    )


def customer_reorder_interval(shop_orders: DataFrame) -> DataFrame:
    """Per customer: cleaned orders, mean and median days between orders.

    The median interpolates between the two middle values of an even count.
    Spark's percentile keeps one counter per distinct value, and gaps are
    whole days, so even a customer with a huge history has a small buffer
    that merges map-side.
    """
    return clean_orders(shop_orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("days_since_prior_order").alias("mean_days_between_orders"),
        F.median("days_since_prior_order").alias("median_days_between_orders"),
    )


def reorder_rate_by_order_number(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Share of repeat lines among lines of cleaned orders, per the customer's order number.

    Shows how repeat buying grows with a customer's history. Lines are reduced
    to one row per order before the join, as in ``reorder_rate_by_gap``.
    """
    joined = clean_orders(shop_orders).join(basket_line_counts(order_lines), "order_id")
    counts = joined.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("line_count").cast("long").alias("line_count"),
        F.sum("reordered_lines").cast("long").alias("reordered_lines"),
    )
    return counts.withColumn("reorder_rate", ratio(F.col("reordered_lines"), F.col("line_count")))


def basket_department_span(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """How many orders span each number of distinct known department names, and their share.

    Counted over every order in the lines; an order whose products have no
    known department spans 0. Lines are hashed by order before they are reduced
    to (order, product) rows: few repeat, so reducing them earlier would fill the
    memory of the reading tasks.
    """
    counts = product_line_counts(order_lines.select("order_id", "product_id").repartition("order_id"), "order_id")
    # Joined one by one, so that each table is known to be small before it is read.
    named = counts.join(products.select("product_id", "department_id"), "product_id", "left").join(
        departments, "department_id", "left"
    )
    # One row per (order, product) now, so an order has at most as many rows
    # as the catalogue has products; hashed by order once, the distinct count's
    # two aggregation levels need no further shuffle.
    per_order = named.repartition("order_id").groupBy("order_id").agg(
        F.count_distinct("department").alias("departments_in_basket")
    )
    spans = per_order.groupBy("departments_in_basket").agg(F.count(F.lit(1)).alias("order_count"))
    return share_of_total(spans, "order_count", "share")


def product_repurchase_cycle(
    shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Per product: how many days pass before a customer buys it again.

    All orders count, cleaned or not, repeated rows once. An order's day is the sum of
    the customer's gaps up to it; a missing gap adds nothing and the longest recorded
    gap, 30, counts as 30. Each two neighbouring orders of a customer that hold the
    product give one interval. Products that nobody bought twice have no row.
    """
    so_far = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gap = F.coalesce(F.nanvl("days_since_prior_order", F.lit(0.0)), F.lit(0.0))
    days = shop_orders.dropDuplicates(["order_id"]).select(
        "order_id", "user_id", "order_number", F.sum(gap).over(so_far).alias("_day")
    )
    items = order_lines.select("order_id", "product_id").repartition("order_id").distinct()
    purchases = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    intervals = (
        days.join(items, "order_id")
        .withColumn("_days", F.col("_day") - F.lag("_day").over(purchases))
        .where("_days IS NOT NULL")
    )
    cycles = intervals.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("repurchase_count"),
        F.avg("_days").alias("avg_days"),
        F.median("_days").alias("median_days"),
    )
    return cycles.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "product_id", "product_name", "repurchase_count", "avg_days", "median_days"
    )


REORDER_RATE_BY_GAP_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT days_since_prior_order, count(*) AS line_count,
    CAST(count(*) FILTER (WHERE l.reordered = 1) AS BIGINT) AS reordered_lines,
    count(*) FILTER (WHERE l.reordered = 1) / count(*) AS reorder_rate
FROM cleaned JOIN order_lines l USING (order_id)
GROUP BY days_since_prior_order"""

PRODUCT_REORDER_RATE_SQL = """WITH c AS (
    SELECT product_id, count(*) AS line_count,
        CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines
    FROM order_lines WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT c.product_id, p.product_name, c.line_count, c.reordered_lines,
    c.reordered_lines / c.line_count AS reorder_rate
FROM c LEFT JOIN products p ON c.product_id = p.product_id"""


CUSTOMER_REORDER_INTERVAL_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT user_id, count(*) AS order_count,
    avg(days_since_prior_order) AS mean_days_between_orders,
    median(days_since_prior_order) AS median_days_between_orders
FROM cleaned GROUP BY user_id"""

REORDER_RATE_BY_ORDER_NUMBER_SQL = f"""WITH {CLEAN_ORDERS_CTE},
sizes AS (
    SELECT order_id, count(*) AS n, count(*) FILTER (WHERE reordered = 1) AS r
    FROM order_lines GROUP BY order_id
)
SELECT order_number, count(*) AS order_count, CAST(sum(n) AS BIGINT) AS line_count,
    CAST(sum(r) AS BIGINT) AS reordered_lines, sum(r) / sum(n) AS reorder_rate
FROM cleaned JOIN sizes USING (order_id)
GROUP BY order_number"""
