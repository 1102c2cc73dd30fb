"""Reports on when customers order: weekday, hour, gaps between orders.

All of them start from cleaned orders. Distinct-customer counts are exact;
Spark plans each as a two-level aggregation whose first shuffle is keyed by
(cell, user), so a busy hour is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import daypart_label, weekday_name, weekend_label
from cartlens.functions.numeric import ratio
from cartlens.operators.ranking import top_k_per_group
from cartlens.operators.shares import share_of_total
from cartlens.operators.sketches import (
    distinct_sketches,
    merge_sketches,
    sketch_estimate,
)
from cartlens.operators.stats import box_stats, loess_smooth
from cartlens.plans.prepare import (
    CLEAN_ORDERS_CTE,
    WEEKDAY_CASE,
    basket_line_counts,
    clean_orders,
)


def order_summary(shop_orders: DataFrame) -> DataFrame:
    """One row: cleaned orders, their mean gap in days, distinct customers."""
    return clean_orders(shop_orders).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between_orders"),
        F.count_distinct("user_id").alias("total_customers"),
    )


def users_by_hour(shop_orders: DataFrame) -> DataFrame:
    """Distinct customers of cleaned orders per hour of the day."""
    return clean_orders(shop_orders).groupBy("order_hour_of_day").agg(
        F.count_distinct("user_id").alias("unique_users")
    )


def users_by_hour_and_day(shop_orders: DataFrame) -> DataFrame:
    """Distinct customers per (hour, weekday) cell that occurs, with a weekend flag."""
    cells = clean_orders(shop_orders).groupBy("order_hour_of_day", "order_dow").agg(
        F.count_distinct("user_id").alias("unique_users")
    )
    return cells.withColumn("weekend", weekend_label("order_dow"))


def hourly_trend(shop_orders: DataFrame, span: float = 0.75, grid_points: int = 80) -> DataFrame:
    """Local quadratic trend of distinct customers against hour over all cells."""
    return trend_from_cells(users_by_hour_and_day(shop_orders), span, grid_points)


def trend_from_cells(cells: DataFrame, span: float = 0.75, grid_points: int = 80) -> DataFrame:
    """The trend line through (hour, unique_users) cells, as (point, hour, fitted_users)."""
    fit = loess_smooth(
        cells, "order_hour_of_day", "unique_users", span=span, grid_points=grid_points
    )
    return fit.select(
        "point", F.col("x0").alias("order_hour_of_day"), F.col("fitted").alias("fitted_users")
    )


def hourly_trend_by_weekend(
    shop_orders: DataFrame, span: float = 0.75, grid_points: int = 80
) -> DataFrame:
    """Separate local quadratic trends for weekend and weekday cells."""
    fit = loess_smooth(
        users_by_hour_and_day(shop_orders),
        "order_hour_of_day",
        "unique_users",
        group_cols=["weekend"],
        span=span,
        grid_points=grid_points,
    )
    return fit.select(
        "weekend",
        "point",
        F.col("x0").alias("order_hour_of_day"),
        F.col("fitted").alias("fitted_users"),
    )


def peak_hours_by_day(shop_orders: DataFrame, k: int = 2) -> DataFrame:
    """The k hours with most distinct customers on each weekday, ties by earlier hour."""
    cells = clean_orders(shop_orders).groupBy("order_dow", "order_hour_of_day").agg(
        F.count_distinct("user_id").alias("unique_customers")
    )
    ranked = top_k_per_group(
        cells,
        ["order_dow"],
        [F.col("unique_customers").desc(), F.col("order_hour_of_day").asc_nulls_last()],
        k,
        rank_col="_rank",
    )
    return ranked.select(
        "order_dow",
        weekday_name("order_dow").alias("day_of_week"),
        "order_hour_of_day",
        "unique_customers",
    )


def daily_activity(shop_orders: DataFrame) -> DataFrame:
    """Distinct customers per (weekday, hour), labelled with day name and day part."""
    cells = clean_orders(shop_orders).groupBy("order_dow", "order_hour_of_day").agg(
        F.count_distinct("user_id").alias("unique_users")
    )
    return cells.withColumns(
        {
            "order_day": weekday_name("order_dow"),
            "daypart": daypart_label("order_hour_of_day"),
        }
    )


def orders_by_day_and_hour(shop_orders: DataFrame) -> DataFrame:
    """Cleaned order rows and distinct order ids per (weekday, hour) cell."""
    return clean_orders(shop_orders).groupBy("order_dow", "order_hour_of_day").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
    )


def gap_by_weekday(shop_orders: DataFrame) -> DataFrame:
    """Box-plot statistics of days since the prior order, per weekday."""
    return box_stats(clean_orders(shop_orders), ["order_dow"], "days_since_prior_order")


def gap_distribution(shop_orders: DataFrame) -> DataFrame:
    """Cleaned orders per gap value in days, and their share of all cleaned orders."""
    counts = clean_orders(shop_orders).groupBy("days_since_prior_order").agg(
        F.count(F.lit(1)).alias("order_count")
    )
    return share_of_total(counts, "order_count", "share")


def customer_order_profile(shop_orders: DataFrame) -> DataFrame:
    """Per customer: cleaned rows, distinct orders, mean gap and highest order number."""
    return clean_orders(shop_orders).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.avg("days_since_prior_order").alias("avg_days_between_orders"),
        F.max("order_number").alias("max_order_number"),
    )


def _cleaned_with_lines(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Cleaned order rows joined to their per-order line counts (orders without lines drop).

    Lines are aggregated per order before the join, so the join moves one row
    per order instead of one per line.
    """
    return clean_orders(shop_orders).join(basket_line_counts(order_lines), "order_id")


def products_per_weekday(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Lines with a product id ordered on each weekday, over cleaned orders."""
    joined = _cleaned_with_lines(shop_orders, order_lines)
    return joined.groupBy("order_day").agg(F.sum("product_lines").cast("long").alias("num_products"))


def basket_size_by_weekday(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Cleaned orders with lines and their mean basket size, per weekday."""
    joined = _cleaned_with_lines(shop_orders, order_lines)
    return joined.groupBy("order_dow", "order_day").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("line_count").alias("avg_basket_size"),
    )


def basket_size_by_hour(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Cleaned orders with lines and their mean basket size, per hour."""
    joined = _cleaned_with_lines(shop_orders, order_lines)
    return joined.groupBy("order_hour_of_day").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("line_count").alias("avg_basket_size"),
    )


def reorder_rate_by_hour(shop_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Share of reordered lines among lines of cleaned orders, per hour."""
    joined = _cleaned_with_lines(shop_orders, order_lines)
    counts = joined.groupBy("order_hour_of_day").agg(
        F.sum("line_count").cast("long").alias("line_count"),
        F.sum("reordered_lines").cast("long").alias("reordered_lines"),
    )
    return counts.withColumn("reorder_rate", ratio(F.col("reordered_lines"), F.col("line_count")))


def approx_users_by_hour_and_day(shop_orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per (hour, weekday) cell, from HyperLogLog sketches."""
    cells = distinct_sketches(
        clean_orders(shop_orders), ["order_hour_of_day", "order_dow"], "user_id"
    )
    return sketch_estimate(cells, "unique_users").withColumn(
        "weekend", weekend_label("order_dow")
    )


def approx_users_by_hour(shop_orders: DataFrame) -> DataFrame:
    """Estimated distinct customers per hour: cell sketches merged up to the hour."""
    cells = distinct_sketches(
        clean_orders(shop_orders), ["order_hour_of_day", "order_dow"], "user_id"
    )
    return sketch_estimate(merge_sketches(cells, ["order_hour_of_day"]), "unique_users")


ORDER_SUMMARY_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT count(*) AS total_orders,
    avg(days_since_prior_order) AS avg_days_between_orders,
    count(DISTINCT user_id) AS total_customers
FROM cleaned"""

USERS_BY_HOUR_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_hour_of_day, count(DISTINCT user_id) AS unique_users
FROM cleaned GROUP BY order_hour_of_day"""

USERS_BY_HOUR_AND_DAY_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_hour_of_day, order_dow, count(DISTINCT user_id) AS unique_users,
    CASE WHEN order_dow IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS weekend
FROM cleaned GROUP BY order_hour_of_day, order_dow"""

PEAK_HOURS_BY_DAY_SQL = f"""WITH {CLEAN_ORDERS_CTE},
cells AS (
    SELECT order_dow, order_hour_of_day, count(DISTINCT user_id) AS unique_customers
    FROM cleaned GROUP BY order_dow, order_hour_of_day
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_dow
        ORDER BY unique_customers DESC, order_hour_of_day ASC NULLS LAST) AS rnk
    FROM cells
)
SELECT order_dow, {WEEKDAY_CASE} AS day_of_week, order_hour_of_day, unique_customers
FROM ranked WHERE rnk <= 2"""

DAILY_ACTIVITY_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_dow, order_hour_of_day, count(DISTINCT user_id) AS unique_users,
    {WEEKDAY_CASE} AS order_day,
    CASE WHEN order_hour_of_day BETWEEN 6 AND 11 THEN 'Morning'
         WHEN order_hour_of_day BETWEEN 12 AND 17 THEN 'Afternoon' END AS daypart
FROM cleaned GROUP BY order_dow, order_hour_of_day"""

ORDERS_BY_DAY_AND_HOUR_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_dow, order_hour_of_day, count(*) AS order_count,
    count(DISTINCT order_id) AS distinct_orders
FROM cleaned GROUP BY order_dow, order_hour_of_day"""

GAP_BY_WEEKDAY_SQL = f"""WITH {CLEAN_ORDERS_CTE},
q AS (
    SELECT order_dow, count(*) AS n,
        quantile_cont(days_since_prior_order, 0.25) AS q1,
        quantile_cont(days_since_prior_order, 0.5) AS median,
        quantile_cont(days_since_prior_order, 0.75) AS q3
    FROM cleaned GROUP BY order_dow
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.order_dow, f.n,
    min(c.days_since_prior_order) FILTER (WHERE c.days_since_prior_order BETWEEN f.lo AND f.hi)
        AS whisker_low,
    f.q1, f.median, f.q3,
    max(c.days_since_prior_order) FILTER (WHERE c.days_since_prior_order BETWEEN f.lo AND f.hi)
        AS whisker_high,
    count(*) FILTER (WHERE c.days_since_prior_order < f.lo OR c.days_since_prior_order > f.hi)
        AS outlier_count
FROM f JOIN cleaned c ON c.order_dow = f.order_dow
GROUP BY f.order_dow, f.n, f.q1, f.median, f.q3"""

GAP_DISTRIBUTION_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT days_since_prior_order, count(*) AS order_count,
    count(*) / sum(count(*)) OVER () AS share
FROM cleaned GROUP BY days_since_prior_order"""

CUSTOMER_ORDER_PROFILE_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT user_id, count(*) AS order_count, count(DISTINCT order_id) AS distinct_orders,
    avg(days_since_prior_order) AS avg_days_between_orders,
    max(order_number) AS max_order_number
FROM cleaned GROUP BY user_id"""

PRODUCTS_PER_WEEKDAY_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT {WEEKDAY_CASE} AS order_day, count(l.product_id) AS num_products
FROM cleaned JOIN order_lines l ON cleaned.order_id = l.order_id
GROUP BY 1"""

BASKET_SIZE_BY_WEEKDAY_SQL = f"""WITH {CLEAN_ORDERS_CTE},
sizes AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT order_dow, {WEEKDAY_CASE} AS order_day, count(*) AS order_count,
    avg(n) AS avg_basket_size
FROM cleaned JOIN sizes USING (order_id) GROUP BY order_dow"""

BASKET_SIZE_BY_HOUR_SQL = f"""WITH {CLEAN_ORDERS_CTE},
sizes AS (SELECT order_id, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT order_hour_of_day, count(*) AS order_count, avg(n) AS avg_basket_size
FROM cleaned JOIN sizes USING (order_id) GROUP BY order_hour_of_day"""

REORDER_RATE_BY_HOUR_SQL = f"""WITH {CLEAN_ORDERS_CTE}
SELECT order_hour_of_day, count(*) AS line_count,
    CAST(count(*) FILTER (WHERE l.reordered = 1) AS BIGINT) AS reordered_lines,
    count(*) FILTER (WHERE l.reordered = 1) / count(*) AS reorder_rate
FROM cleaned JOIN order_lines l USING (order_id)
GROUP BY order_hour_of_day"""
