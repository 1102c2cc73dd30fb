"""Basket reports: sizes, order features, their correlation and size buckets.

Lines are reduced to one row per order before they meet the orders table, so
the order_id join moves one row per order and a huge basket is combined
map-side instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import size_bucket, size_bucket_position
from cartlens.functions.numeric import ratio
from cartlens.operators.shares import share_of_total
from cartlens.operators.sketches import approx_quantiles
from cartlens.operators.stats import box_outliers, box_stats, correlation_matrix
from cartlens.plans.prepare import (
    basket_line_counts,
    basket_sizes,
    clean_orders,
)

# The six numeric order features, in report order.
ORDER_FEATURES = [
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "total_product_per_order",
    "unique_product_per_order",
]


def avg_order_size(order_lines: DataFrame) -> DataFrame:
    """One row: lines divided by distinct order ids over the whole lines table."""
    return basket_line_counts(order_lines).agg(
        ratio(F.sum("line_count"), F.count("order_id")).alias("avg_order_size")
    )


def order_features(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """The six numeric features of each cleaned order row that has lines."""
    joined = clean_orders(shop_orders).join(basket_sizes(order_lines), "order_id")
    return joined.select(*ORDER_FEATURES)


def order_feature_correlation(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of order features (36 rows)."""
    return correlation_matrix(order_features(shop_orders, order_lines), ORDER_FEATURES)


def order_size_buckets(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Cleaned orders with lines, labelled by the bucket of their product-line count."""
    joined = clean_orders(shop_orders).join(basket_line_counts(order_lines), "order_id")
    return joined.select(
        "user_id",
        "order_number",
        "days_since_prior_order",
        size_bucket("product_lines").alias("order_size_in_buckets"),
        size_bucket_position("product_lines").cast("int").alias("bucket_position"),
    )


def gap_by_order_size(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Box-plot statistics of days since the prior order per basket-size bucket."""
    stats = box_stats(
        order_size_buckets(shop_orders, order_lines),
        ["order_size_in_buckets", "bucket_position"],
        "days_since_prior_order",
    )
    return stats.select(
        "order_size_in_buckets", "bucket_position", "n", "whisker_low", "q1", "median", "q3",
        "whisker_high", "outlier_count",
    )


def gap_outliers_by_size(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders whose gap lies strictly outside their bucket's box-plot fences."""
    rows = order_size_buckets(shop_orders, order_lines)
    # At most eleven buckets, so the fences table is small by construction.
    outliers = box_outliers(rows, ["order_size_in_buckets"], "days_since_prior_order", groups_bounded=True)
    return outliers.select("user_id", "order_number", "days_since_prior_order", "order_size_in_buckets")


def basket_size_histogram(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Cleaned orders with lines per basket-size bucket, with their share."""
    rows = order_size_buckets(shop_orders, order_lines)
    counts = rows.groupBy("order_size_in_buckets", "bucket_position").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return share_of_total(counts, "order_count", "share")


def approx_gap_by_order_size(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Quartiles of the gap per basket-size bucket with bounded rank error."""
    rows = order_size_buckets(shop_orders, order_lines)
    q = approx_quantiles(
        rows, ["order_size_in_buckets", "bucket_position"], "days_since_prior_order",
        [0.25, 0.5, 0.75],
    )
    return q.select(
        "order_size_in_buckets",
        "bucket_position",
        "n",
        F.col("quantiles")[0].alias("q1"),
        F.col("quantiles")[1].alias("median"),
        F.col("quantiles")[2].alias("q3"),
    )


AVG_ORDER_SIZE_SQL = """SELECT count(*) / count(DISTINCT order_id) AS avg_order_size
FROM order_lines"""
