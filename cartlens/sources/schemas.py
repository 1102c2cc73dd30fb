"""Declared schemas of the five input tables.

Column names and types are fixed here, so every reader (Parquet or CSV) hands
the rest of the library the same shape, whatever the order of columns in the
files.
"""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.IntegerType()),
        T.StructField("order_dow", T.IntegerType()),
        T.StructField("order_hour_of_day", T.IntegerType()),
        T.StructField("days_since_prior_order", T.DoubleType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.IntegerType()),
        T.StructField("reordered", T.IntegerType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("department_id", T.IntegerType()),
    ]
)

AISLES = T.StructType(
    [
        T.StructField("aisle_id", T.IntegerType()),
        T.StructField("aisle", T.StringType()),
    ]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.IntegerType()),
        T.StructField("department", T.StringType()),
    ]
)

# Table name -> schema, in the order the reports list the tables.
TABLE_SCHEMAS = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
}
