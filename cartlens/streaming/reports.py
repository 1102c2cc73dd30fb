"""Streaming versions of three reports.

* ``products_per_weekday``: per batch, lines are counted per order, joined to
  the static cleaned orders and summed per weekday; the result sums the
  committed per-batch partials.
* ``department_share``: per batch, lines are counted per product, joined to
  the static products and summed per department id; names and shares are
  attached when the result is read.
* ``basket_sizes``: a table with one row per order id; every batch merges its
  lines into the rows it touches.

Each ``start_*`` function starts a query that writes its checkpoint to
``checkpoint`` and its result table to ``table``; restarting with the same
two folders resumes without losing or double counting lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartlens.operators.shares import share_of_total
from cartlens.plans.prepare import basket_line_counts, clean_orders, product_line_counts
from cartlens.sources.schemas import ORDER_LINES
from cartlens.streaming.sink import (
    append_batch,
    committed_rows,
    create_keyed_table,
    create_table,
    keyed_rows,
    upsert_batch,
)

_WEEKDAY_PARTIAL = T.StructType(
    [T.StructField("order_day", T.StringType()), T.StructField("num_products", T.LongType())]
)
_DEPARTMENT_PARTIAL = T.StructType(
    [T.StructField("department_id", T.IntegerType()), T.StructField("products_sold", T.LongType())]
)
_BASKET_SCHEMA = "order_id long, lines long, products array<bigint>"


def read_line_stream(
    spark: SparkSession, landing: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Order lines arriving as Parquet files in ``landing``, as a streaming DataFrame."""
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def _start(
    stream: DataFrame,
    handler,
    table: str,
    schema: T.StructType,
    checkpoint: str,
    output_mode: str,
    available_now: bool,
) -> StreamingQuery:
    create_table(stream.sparkSession, table, schema)
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_products_per_weekday(
    lines: DataFrame, shop_orders: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep products ordered per weekday (over cleaned orders) current as lines arrive."""
    orders = clean_orders(shop_orders).select("order_id", "order_day")

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_order = basket_line_counts(batch).select("order_id", "product_lines")
        partial = per_order.join(orders, "order_id").groupBy("order_day").agg(
            F.sum("product_lines").cast("long").alias("num_products")
        )
        append_batch(partial, table, batch_id)

    return _start(lines, handle, table, _WEEKDAY_PARTIAL, checkpoint, "append", available_now)


def read_products_per_weekday(spark: SparkSession, table: str) -> DataFrame:
    """Current products-per-weekday result: the sum of committed batch partials."""
    rows = committed_rows(spark, table, _WEEKDAY_PARTIAL)
    return rows.groupBy("order_day").agg(F.sum("num_products").cast("long").alias("num_products"))


def start_department_share(
    lines: DataFrame, products: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep units sold per department id (lines of known products) current as lines arrive."""
    catalog = products.select("product_id", "department_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = product_line_counts(batch).join(catalog, "product_id")
        partial = counts.groupBy("department_id").agg(
            F.sum("lines").cast("long").alias("products_sold")
        )
        append_batch(partial, table, batch_id)

    return _start(
        lines, handle, table, _DEPARTMENT_PARTIAL, checkpoint, "append", available_now
    )


def read_department_share(spark: SparkSession, table: str, departments: DataFrame) -> DataFrame:
    """Current department share: committed partials summed, named and divided by the total."""
    rows = committed_rows(spark, table, _DEPARTMENT_PARTIAL)
    per_dept = rows.groupBy("department_id").agg(
        F.sum("products_sold").cast("long").alias("products_sold")
    )
    named = per_dept.join(departments, "department_id", "left")
    return share_of_total(named, "products_sold").select(
        "department_id", "department", "products_sold", "proportion"
    )


def _merged_baskets(rows: DataFrame) -> DataFrame:
    """One row per order from rows of earlier and new lines."""
    return rows.groupBy("order_id").agg(
        F.sum("lines").alias("lines"),
        F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
    )


def start_basket_sizes(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain a table with one row per order, updated in place batch by batch.

    A row holds the order's line count and its distinct product ids, at most as many as
    the catalogue has. The stream itself keeps no state.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("lines"), F.collect_set("product_id").alias("products")
        )
        upsert_batch(rows, table, _BASKET_SCHEMA, "order_id", _merged_baskets, batch_id)

    create_keyed_table(lines.sparkSession, table)
    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_basket_sizes(spark: SparkSession, table: str) -> DataFrame:
    """Current basket sizes, one row per order seen."""
    return keyed_rows(spark, table, _BASKET_SCHEMA).select(
        "order_id",
        F.col("lines").alias("total_product_per_order"),
        F.size("products").cast("long").alias("unique_product_per_order"),
    )
