"""Headline figures: order, basket and catalogue totals and the KPI table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.numeric import round_half_even
from cartlens.operators.ranking import number_small_table, top_k
from cartlens.operators.reshape import metrics_to_long
from cartlens.plans.baskets import avg_order_size
from cartlens.plans.orders import order_summary
from cartlens.plans.prepare import product_catalog

# KPI labels in table order.
KPI_METRICS = [
    "Orders",
    "Days Between Orders (Avg)",
    "Customers",
    "Order Size (Avg)",
    "Products",
    "Departments",
    "Aisles",
]


def catalog_summary(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """One row: catalog rows, and distinct non-NULL department and aisle names used."""
    return product_catalog(products, aisles, departments).agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_distinct("department").alias("total_departments"),
        F.count_distinct("aisle").alias("total_aisles"),
    )


def kpi_table(
    shop_orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    aisles: DataFrame,
    departments: DataFrame,
) -> DataFrame:
    """The seven headline figures as (position, metric, value); the two means rounded half-even.

    The basket and catalogue figures enter the order summary's single row as
    scalar subqueries, which Spark evaluates once each (merging those over
    the same catalogue aggregate), so no join is needed.
    """
    catalog = catalog_summary(products, aisles, departments)
    row = order_summary(shop_orders).select(
        "total_orders",
        "avg_days_between_orders",
        "total_customers",
        avg_order_size(order_lines).scalar().alias("avg_order_size"),
        catalog.select("total_products").scalar().alias("total_products"),
        catalog.select("total_departments").scalar().alias("total_departments"),
        catalog.select("total_aisles").scalar().alias("total_aisles"),
    )
    values = [
        F.col("total_orders"),
        round_half_even(F.col("avg_days_between_orders")),
        F.col("total_customers"),
        round_half_even(F.col("avg_order_size")),
        F.col("total_products"),
        F.col("total_departments"),
        F.col("total_aisles"),
    ]
    return metrics_to_long(row, list(zip(KPI_METRICS, values)))


def catalog_preview(
    products: DataFrame, aisles: DataFrame, departments: DataFrame, n: int = 6
) -> DataFrame:
    """The n catalogue rows with the smallest product ids, numbered 1..n.

    The n rows are picked from products first (a top-k, n rows per task), and
    only those are named and numbered.
    """
    first = top_k(products, [F.col("product_id").asc()], n)
    named = product_catalog(first, aisles, departments)
    ranked = number_small_table(named, [F.col("product_id").asc()], "rank")
    return ranked.select(
        F.col("rank").cast("int"), "product_id", "product_name", "aisle_id", "department_id",
        "aisle", "department",
    )
