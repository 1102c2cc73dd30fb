"""Reading the shop's CSV extracts.

Files have a header row, comma separators, text in double quotes with inner
quotes doubled, and missing values written as an unquoted ``NA``. Columns are
bound by header name, so their order in the file does not matter, and cast
to the declared schema.

A blank text field stays the empty string, quoted or not; a blank number is
missing. ``NA`` is missing in every column: Spark's reader does not tell a quoted
``"NA"`` from an unquoted one, so a text that is really NA needs another spelling in
the extract. Leading and trailing spaces and tabs inside values are kept.
``multi_line`` is off by default, because a multi-line file cannot be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.sources.schemas import PRODUCTS, SHOP_ORDERS, TABLE_SCHEMAS
from cartlens.sources.tables import conform

# How the extracts write a missing value.
MISSING = "NA"

# Tables with free text, which may hold line breaks. They are small; orders and lines are not.
FREE_TEXT = {"products", "aisles", "departments"}


def read_csv_table(
    spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False
) -> DataFrame:
    """Read a header CSV file (or folder of them) and bind its columns to ``schema`` by name."""
    raw = spark.read.csv(
        path,
        header=True,
        inferSchema=False,
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        multiLine=multi_line,
        encoding="UTF-8",
        mode="FAILFAST",
    )
    # The reader gives blank unquoted fields as NULL and keeps NA as text.
    text = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    values = [
        F.nullif(F.coalesce(F.col(c), F.lit("")) if c in text else F.nullif(F.col(c), F.lit("")), F.lit(MISSING)).alias(c)
        for c in raw.columns
        if c in schema.names
    ]
    return conform(raw.select(values), schema)


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """The orders extract with the shop_orders schema."""
    return read_csv_table(spark, path, SHOP_ORDERS)


def read_products_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The product catalogue extract with the products schema."""
    return read_csv_table(spark, path, PRODUCTS, multi_line)


def read_table_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Any of the five input tables from CSV, by table name.

    Names may hold line breaks, so a catalogue file is one task. Orders and order lines hold
    numbers and codes only; their files are split across tasks, however large one is.
    """
    return read_csv_table(spark, path, TABLE_SCHEMAS[name], multi_line=name in FREE_TEXT)
