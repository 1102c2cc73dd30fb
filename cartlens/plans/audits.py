"""Audits of the raw extracts: missing cells, structure, repeated rows, orphan lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.operators.cleaning import (
    duplicate_summary,
    missing_cell_summary,
    missing_fraction,
    table_profile,
)

# Key column of each table, used to count distinct keys.
TABLE_KEYS = {
    "shop_orders": "order_id",
    "order_lines": "order_id",
    "products": "product_id",
    "aisles": "aisle_id",
    "departments": "department_id",
}

# Reasons an order line is set aside.
UNKNOWN_ORDER, UNKNOWN_PRODUCT, BOTH = "unknown_order", "unknown_product", "both"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def missing_cell_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows and missing cells (NULL, or NaN in floating columns)."""
    return _union([missing_cell_summary(df, name) for name, df in tables.items()])


def column_contents(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table: rows, NULLs, empty strings and distinct values.

    Each column is grouped by value on its own, so a scan reads that column only, common
    values combine before the shuffle, and all four figures come from the groups.
    """
    reports = []
    for name, df in tables.items():
        for column, kind in df.dtypes:
            values = df.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("n"))
            blank = F.col("v") == "" if kind == "string" else F.lit(False)

            def rows(condition):
                return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

            reports.append(
                values.agg(
                    F.lit(name.lower()).alias("table_name"),
                    F.lit(column.lower()).alias("column_name"),
                    rows(F.lit(True)).alias("row_count"),
                    rows(F.col("v").isNull()).alias("missing_cells"),
                    rows(blank).alias("blank_cells"),
                    F.count("v").alias("distinct_values"),
                )
            )
    return _union(reports)


def gap_missing_fraction(shop_orders: DataFrame) -> DataFrame:
    """One row: orders without a gap in days, all orders, and the ratio."""
    return missing_fraction(shop_orders, "days_since_prior_order")


def table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table: position, name, type and the table's row count."""
    return _union([table_profile(df, name) for name, df in tables.items()])


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeated rows and distinct keys."""
    return _union(
        [duplicate_summary(df, name, TABLE_KEYS[name]) for name, df in tables.items()]
    )


def flag_orphan_lines(
    order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Every order line with ``reason``: NULL when valid, else why it is an orphan.

    A line is an orphan when its order id is in no shop_orders row (cleaning
    does not matter) or its product id in no products row; a NULL id matches
    nothing. Known ids are reduced to distinct keys before the joins.
    """
    known_orders = (
        shop_orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
        .withColumn("_known_order", F.lit(True))
    )
    known_products = (
        products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
        .withColumn("_known_product", F.lit(True))
    )
    flagged = order_lines.join(known_orders, "order_id", "left").join(
        known_products, "product_id", "left"
    )
    no_order = F.col("_known_order").isNull()
    no_product = F.col("_known_product").isNull()
    reason = (
        F.when(no_order & no_product, BOTH)
        .when(no_order, UNKNOWN_ORDER)
        .when(no_product, UNKNOWN_PRODUCT)
    )
    return flagged.select(
        "order_id", "product_id", "add_to_cart_order", "reordered", reason.alias("reason")
    )


def orphan_line_audit(
    order_lines: DataFrame, shop_orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Order lines whose order or product is unknown, with the reason."""
    return flag_orphan_lines(order_lines, shop_orders, products).where(
        F.col("reason").isNotNull()
    )


MISSING_CELL_AUDIT_SQL = """SELECT 'shop_orders' AS table_name, count(*) AS row_count,
    CAST(sum((order_id IS NULL)::INT + (user_id IS NULL)::INT + (eval_set IS NULL)::INT
        + (order_number IS NULL)::INT + (order_dow IS NULL)::INT
        + (order_hour_of_day IS NULL)::INT
        + (days_since_prior_order IS NULL OR isnan(days_since_prior_order))::INT) AS BIGINT)
        AS missing_cells
FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), CAST(sum((order_id IS NULL)::INT
    + (product_id IS NULL)::INT + (add_to_cart_order IS NULL)::INT
    + (reordered IS NULL)::INT) AS BIGINT) FROM order_lines
UNION ALL SELECT 'products', count(*), CAST(sum((product_id IS NULL)::INT
    + (product_name IS NULL)::INT + (aisle_id IS NULL)::INT
    + (department_id IS NULL)::INT) AS BIGINT) FROM products
UNION ALL SELECT 'aisles', count(*), CAST(sum((aisle_id IS NULL)::INT
    + (aisle IS NULL)::INT) AS BIGINT) FROM aisles
UNION ALL SELECT 'departments', count(*), CAST(sum((department_id IS NULL)::INT
    + (department IS NULL)::INT) AS BIGINT) FROM departments"""

GAP_MISSING_FRACTION_SQL = """SELECT
    count(*) FILTER (WHERE days_since_prior_order IS NULL OR isnan(days_since_prior_order))
        AS missing_rows,
    count(*) AS total_rows,
    count(*) FILTER (WHERE days_since_prior_order IS NULL OR isnan(days_since_prior_order))
        / nullif(count(*), 0) AS missing_fraction
FROM shop_orders"""

DUPLICATE_ROW_AUDIT_SQL = """SELECT 'shop_orders' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS distinct_rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS repeated_rows,
    count(DISTINCT order_id) AS distinct_keys
FROM shop_orders
UNION ALL SELECT 'order_lines', count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)),
    count(DISTINCT order_id) FROM order_lines
UNION ALL SELECT 'products', count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)),
    count(DISTINCT product_id) FROM products
UNION ALL SELECT 'aisles', count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM aisles)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM aisles)),
    count(DISTINCT aisle_id) FROM aisles
UNION ALL SELECT 'departments', count(*),
    (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)),
    count(DISTINCT department_id) FROM departments"""

ORPHAN_LINE_AUDIT_SQL = """WITH f AS (
    SELECT l.*,
        NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id) AS no_order,
        NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS no_product
    FROM order_lines l
)
SELECT order_id, product_id, add_to_cart_order, reordered,
    CASE WHEN no_order AND no_product THEN 'both' WHEN no_order THEN 'unknown_order'
         ELSE 'unknown_product' END AS reason
FROM f WHERE no_order OR no_product"""

TABLE_PROFILE_SQL = """SELECT table_name, position, column_name, data_type, row_count FROM (
    SELECT 'shop_orders' AS table_name, * FROM (VALUES (1, 'order_id', 'bigint'),
        (2, 'user_id', 'bigint'), (3, 'eval_set', 'string'), (4, 'order_number', 'int'),
        (5, 'order_dow', 'int'), (6, 'order_hour_of_day', 'int'),
        (7, 'days_since_prior_order', 'double')) v(position, column_name, data_type),
        (SELECT count(*) AS row_count FROM shop_orders)
    UNION ALL SELECT 'order_lines', * FROM (VALUES (1, 'order_id', 'bigint'),
        (2, 'product_id', 'bigint'), (3, 'add_to_cart_order', 'int'), (4, 'reordered', 'int'))
        v(position, column_name, data_type), (SELECT count(*) FROM order_lines)
    UNION ALL SELECT 'products', * FROM (VALUES (1, 'product_id', 'bigint'),
        (2, 'product_name', 'string'), (3, 'aisle_id', 'int'), (4, 'department_id', 'int'))
        v(position, column_name, data_type), (SELECT count(*) FROM products)
    UNION ALL SELECT 'aisles', * FROM (VALUES (1, 'aisle_id', 'int'), (2, 'aisle', 'string'))
        v(position, column_name, data_type), (SELECT count(*) FROM aisles)
    UNION ALL SELECT 'departments', * FROM (VALUES (1, 'department_id', 'int'),
        (2, 'department', 'string')) v(position, column_name, data_type),
        (SELECT count(*) FROM departments)
)"""
