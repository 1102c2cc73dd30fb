"""Reports that put order lines into catalogue terms: departments, aisles, products.

Pattern: count lines per product (plus any line attribute the report needs)
first, then attach catalogue attributes, then aggregate to the report's grain.
The first step is combined map-side, so the most popular product - about a
tenth of all lines - never skews a join, and the catalogue join sees one row
per product instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.labels import reorder_label
from cartlens.functions.numeric import ratio
from cartlens.operators.ranking import number_small_table, rank_all, top_k, top_k_per_group
from cartlens.operators.shares import share_of_total, share_within_group, stack_offsets
from cartlens.plans.prepare import (
    clean_orders,
    product_catalog,
    product_departments,
    product_line_counts,
)


def _known_product_counts(order_lines: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
    """Line counts per product (and keys) for products present in ``products``."""
    counts = product_line_counts(order_lines, *keys)
    return counts.join(products, "product_id")


def cart_position_mix(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Department share of the lines at each cart position; unknown products under NULL."""
    counts = product_line_counts(order_lines, "add_to_cart_order")
    named = counts.join(product_departments(products, departments), "product_id", "left")
    mix = named.groupBy("add_to_cart_order", "department").agg(
        F.sum("lines").cast("long").alias("count")
    )
    return share_within_group(mix, ["add_to_cart_order"], "count")


def cart_position_stack(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Stacked-bar bounds per cart position, departments stacked by descending name, NULL first."""
    mix = cart_position_mix(order_lines, products, departments)
    stacked = stack_offsets(
        mix, ["add_to_cart_order"], [F.col("department").desc_nulls_first()], "proportion"
    )
    return stacked.select("add_to_cart_order", "department", "proportion", "stack_start", "stack_end")


def department_share(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Lines of known products per department id, with the share of all such lines."""
    counts = _known_product_counts(order_lines, products.select("product_id", "department_id"))
    per_dept = counts.groupBy("department_id").agg(F.sum("lines").cast("long").alias("products_sold"))
    named = per_dept.join(departments, "department_id", "left")
    return share_of_total(named, "products_sold").select(
        "department_id", "department", "products_sold", "proportion"
    )


def department_share_slices(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Pie slice bounds: departments by descending name (NULL first), then ascending id."""
    shares = department_share(order_lines, products, departments).withColumn("_all", F.lit(0))
    stacked = stack_offsets(
        shares,
        ["_all"],
        [F.col("department").desc_nulls_first(), F.col("department_id").asc_nulls_last()],
        "proportion",
        "slice_start",
        "slice_end",
    )
    return stacked.select("department_id", "department", "proportion", "slice_start", "slice_end")


def department_reorder_mix(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Repeat versus first-time share of lines per department, ranked by repeat rate."""
    counts = _known_product_counts(
        order_lines, product_departments(products, departments), "reordered"
    )
    mix = counts.groupBy("department", "reordered").agg(
        F.sum("lines").cast("long").alias("product_count")
    )
    mix = share_within_group(mix, ["department"], "product_count")
    rates = mix.groupBy("department").agg(
        F.coalesce(F.max(F.when(F.col("reordered") == 1, F.col("proportion"))), F.lit(0.0)).alias(
            "_rate"
        )
    )
    # One row per department name: a table the size of the department list.
    positions = number_small_table(
        rates,
        [F.col("department").isNull().asc(), F.col("_rate").desc(), F.col("department").asc()],
        "department_position",
    ).select(F.col("department").alias("_ranked"), "department_position")
    return mix.join(positions, F.col("department").eqNullSafe(F.col("_ranked"))).select(
        "department",
        "reordered",
        "product_count",
        "proportion",
        reorder_label("reordered").alias("reorder_status"),
        F.col("department_position").cast("int"),
    )


def department_reorder_stack(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Stacked-bar bounds per department: reordered 1 before 0, NULL first."""
    mix = department_reorder_mix(order_lines, products, departments)
    stacked = stack_offsets(
        mix, ["department"], [F.col("reordered").desc_nulls_first()], "proportion"
    )
    return stacked.select("department", "reordered", "proportion", "stack_start", "stack_end")


def department_sales(
    products: DataFrame, departments: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Rows per department after matching every product to its lines.

    Counted from the catalogue side, so a product with no lines still adds one
    row: n is lines sold plus unsold products. ``department_share`` gives the
    true units sold.
    """
    counts = product_line_counts(order_lines)
    matched = product_departments(products, departments).join(counts, "product_id", "left")
    per_dept = matched.groupBy("department").agg(
        F.sum(F.coalesce(F.col("lines"), F.lit(1))).cast("long").alias("n")
    )
    return share_of_total(per_dept, "n", "area_share")


def best_seller_by_department(
    order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Per department name, the product name with most lines (names merged exactly)."""
    catalog = product_departments(products, departments).join(
        products.select("product_id", "product_name"), "product_id"
    )
    counts = _known_product_counts(order_lines, catalog)
    by_name = counts.groupBy("department", "product_name").agg(F.sum("lines").alias("_lines"))
    best = top_k_per_group(
        by_name,
        ["department"],
        [F.col("_lines").desc(), F.col("product_name").asc_nulls_last()],
        1,
        rank_col="_rank",
    )
    return best.select("department", "product_name")


def _top_products_within(
    order_lines: DataFrame, catalog: DataFrame, group_col: str, k: int
) -> DataFrame:
    counts = product_line_counts(order_lines).withColumnRenamed("lines", "total_orders")
    enriched = counts.join(catalog, "product_id", "left")
    return top_k_per_group(
        enriched,
        [group_col],
        [F.col("total_orders").desc(), F.col("product_id").asc_nulls_last()],
        k,
    ).withColumn("rank", F.col("rank").cast("int"))


def top_products_by_department(
    order_lines: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
    k: int = 10,
) -> DataFrame:
    """The k products with most lines in each department name (unknown products under NULL)."""
    catalog = product_catalog(products, aisles, departments)
    top = _top_products_within(order_lines, catalog, "department", k)
    return top.select(
        "product_id", "total_orders", "product_name", "aisle_id", "department_id",
        "aisle", "department", "rank",
    )


def top_products_by_aisle(
    order_lines: DataFrame, products: DataFrame, aisles: DataFrame, k: int = 10
) -> DataFrame:
    """The k products with most lines in each aisle id (unknown products under NULL)."""
    catalog = products.select("product_id", "product_name", "aisle_id").join(
        aisles, "aisle_id", "left"
    )
    top = _top_products_within(order_lines, catalog, "aisle_id", k)
    return top.select("aisle_id", "aisle", "product_id", "product_name", "total_orders", "rank")


def aisle_share(order_lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Lines of known products per aisle id, with the share of all such lines."""
    counts = _known_product_counts(order_lines, products.select("product_id", "aisle_id"))
    per_aisle = counts.groupBy("aisle_id").agg(F.sum("lines").cast("long").alias("products_sold"))
    named = per_aisle.join(aisles, "aisle_id", "left")
    return share_of_total(named, "products_sold").select(
        "aisle_id", "aisle", "products_sold", "proportion"
    )


def aisle_reorder_rate(order_lines: DataFrame, products: DataFrame, aisles: DataFrame) -> DataFrame:
    """Share of reordered lines among the lines of known products, per aisle id."""
    counts = _known_product_counts(
        order_lines, products.select("product_id", "aisle_id"), "reordered"
    )
    per_aisle = counts.groupBy("aisle_id").agg(
        F.sum("lines").cast("long").alias("line_count"),
        F.sum(F.when(F.col("reordered") == 1, F.col("lines")).otherwise(0))
        .cast("long")
        .alias("reordered_lines"),
    )
    named = per_aisle.join(aisles, "aisle_id", "left")
    return named.select(
        "aisle_id",
        "aisle",
        "line_count",
        "reordered_lines",
        ratio(F.col("reordered_lines"), F.col("line_count")).alias("reorder_rate"),
    )


def reorder_rate_by_cart_position(order_lines: DataFrame) -> DataFrame:
    """Share of reordered lines at each cart position, over all lines."""
    counts = order_lines.groupBy("add_to_cart_order").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("reordered") == 1).alias("reordered_lines"),
    )
    return counts.withColumn("reorder_rate", ratio(F.col("reordered_lines"), F.col("line_count")))


def _mix_over_cleaned_orders(
    shop_orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    departments: DataFrame,
    order_key: str,
) -> DataFrame:
    """Department share of lines of cleaned orders per value of an order attribute.

    Lines meet cleaned orders on order_id (one shuffle of each side); the
    joined rows are combined map-side per (attribute, product) before the
    small join to department names.
    """
    orders = clean_orders(shop_orders).select("order_id", order_key)
    joined = order_lines.select("order_id", "product_id").join(orders, "order_id")
    per_product = joined.groupBy(order_key, "product_id").agg(F.count(F.lit(1)).alias("lines"))
    named = per_product.join(product_departments(products, departments), "product_id", "left")
    mix = named.groupBy(order_key, "department").agg(F.sum("lines").cast("long").alias("line_count"))
    return share_within_group(mix, [order_key], "line_count")


def weekday_department_mix(
    shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Each department's share of lines of cleaned orders on each weekday."""
    return _mix_over_cleaned_orders(shop_orders, order_lines, products, departments, "order_dow")


def department_by_hour_mix(
    shop_orders: DataFrame, order_lines: DataFrame, products: DataFrame, departments: DataFrame
) -> DataFrame:
    """Each department's share of lines of cleaned orders in each hour."""
    return _mix_over_cleaned_orders(
        shop_orders, order_lines, products, departments, "order_hour_of_day"
    )


def product_sales_ranking(order_lines: DataFrame) -> DataFrame:
    """Lines per product id, share of all lines with a product, and overall rank.

    The rank is computed without a single-partition window: see ``rank_all``.
    """
    counts = (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_lines"))
    )
    shares = share_of_total(counts, "total_lines", "share")
    return rank_all(shares, [F.col("total_lines").desc(), F.col("product_id").asc()]).select(
        "product_id", "total_lines", "share", F.col("rank").cast("long")
    )


def top_products_overall(
    order_lines: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
    k: int = 20,
) -> DataFrame:
    """The k products with most lines, named from the catalogue afterwards."""
    counts = (
        order_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("total_lines"))
    )
    best = top_k(counts, [F.col("total_lines").desc(), F.col("product_id").asc()], k)
    named = best.join(product_catalog(products, aisles, departments), "product_id", "left")
    ranked = number_small_table(
        named, [F.col("total_lines").desc(), F.col("product_id").asc()], "rank"
    )
    return ranked.select(
        F.col("rank").cast("int"), "product_id", "total_lines", "product_name", "aisle", "department"
    )


def unsold_products(
    products: DataFrame, departments: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Catalogue products that no order line names."""
    sold = order_lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    unsold = products.join(sold, "product_id", "left_anti")
    return unsold.join(departments, "department_id", "left").select(
        "product_id", "product_name", "department_id", "department"
    )


TOP_PRODUCTS_BY_AISLE_SQL = """WITH
c AS (SELECT product_id, count(*) AS total_orders FROM order_lines GROUP BY product_id),
j AS (
    SELECT p.aisle_id, a.aisle, c.product_id, p.product_name, c.total_orders
    FROM c LEFT JOIN products p ON c.product_id = p.product_id
    LEFT JOIN aisles a ON p.aisle_id = a.aisle_id
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY aisle_id
        ORDER BY total_orders DESC, product_id ASC NULLS LAST) AS rnk
    FROM j
)
SELECT aisle_id, aisle, product_id, product_name, total_orders, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 10"""

AISLE_SHARE_SQL = """WITH c AS (
    SELECT p.aisle_id, count(*) AS products_sold
    FROM order_lines l JOIN products p ON l.product_id = p.product_id
    GROUP BY p.aisle_id
)
SELECT c.aisle_id, a.aisle, c.products_sold,
    c.products_sold / sum(c.products_sold) OVER () AS proportion
FROM c LEFT JOIN aisles a ON c.aisle_id = a.aisle_id"""

AISLE_REORDER_RATE_SQL = """WITH c AS (
    SELECT p.aisle_id, count(*) AS line_count,
        CAST(count(*) FILTER (WHERE l.reordered = 1) AS BIGINT) AS reordered_lines
    FROM order_lines l JOIN products p ON l.product_id = p.product_id
    GROUP BY p.aisle_id
)
SELECT c.aisle_id, a.aisle, c.line_count, c.reordered_lines,
    c.reordered_lines / c.line_count AS reorder_rate
FROM c LEFT JOIN aisles a ON c.aisle_id = a.aisle_id"""

REORDER_RATE_BY_CART_POSITION_SQL = """SELECT add_to_cart_order, count(*) AS line_count,
    CAST(count(*) FILTER (WHERE reordered = 1) AS BIGINT) AS reordered_lines,
    count(*) FILTER (WHERE reordered = 1) / count(*) AS reorder_rate
FROM order_lines GROUP BY add_to_cart_order"""


PRODUCT_SALES_RANKING_SQL = """WITH c AS (
    SELECT product_id, count(*) AS total_lines FROM order_lines
    WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, total_lines, total_lines / sum(total_lines) OVER () AS share,
    row_number() OVER (ORDER BY total_lines DESC, product_id ASC) AS rank
FROM c"""


UNSOLD_PRODUCTS_SQL = """SELECT p.product_id, p.product_name, p.department_id, d.department
FROM products p LEFT JOIN departments d ON p.department_id = d.department_id
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)"""
