"""Data-quality operators: missing cells, incomplete rows, repeated rows.

Each audit is a single aggregation per table, so Spark computes it with
map-side partial aggregation and one tiny shuffle, however large the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.functions.numeric import is_missing, ratio

_FLOATING = (T.FloatType, T.DoubleType)


def _missing_flags(df: DataFrame) -> list[Column]:
    return [
        is_missing(F.col(f.name), isinstance(f.dataType, _FLOATING)) for f in df.schema.fields
    ]


def missing_cell_count(df: DataFrame) -> Column:
    """Aggregate expression: cells that are NULL (or NaN in floating columns) over all columns."""
    flags = _missing_flags(df)
    if not flags:
        return F.lit(0).cast("long")
    total = F.count_if(flags[0])
    for flag in flags[1:]:
        total = total + F.count_if(flag)
    return total.cast("long")


def missing_cell_summary(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table name, its row count and its number of missing cells."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(missing_cell_count(df), F.lit(0).cast("long")).alias("missing_cells"),
    )


def missing_fraction(df: DataFrame, column: str) -> DataFrame:
    """One row: rows missing ``column``, all rows, and their ratio (NULL for no rows)."""
    floating = isinstance(df.schema[column].dataType, _FLOATING)
    missing = F.count_if(is_missing(F.col(column), floating))
    total = F.count(F.lit(1))
    return df.agg(
        missing.cast("long").alias("missing_rows"),
        total.alias("total_rows"),
        ratio(missing, total).alias("missing_fraction"),
    )


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a value in every column; NaN counts as missing, '' does not."""
    return df.dropna(how="any")


def duplicate_summary(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row: row count, distinct rows (NULLs equal), repeated rows, distinct keys.

    Equal rows are grouped once; their groups then give all counts.
    """
    rows = df.select(F.struct(*df.columns).alias("row")).groupBy("row").agg(F.count("*").alias("n"))
    keys = rows.groupBy(F.col("row")[key].alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("rows"))
    summary = keys.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("distinct_rows"),
        F.count("key").alias("distinct_keys"),
    )
    return summary.select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"),
        "distinct_keys",
    )


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table name, 1-based position, name, type and row count."""
    columns = F.array(
        *[
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for pos, f in enumerate(df.schema.fields, start=1)
        ]
    )
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(
        F.lit(table_name).alias("table_name"),
        F.inline(columns),
        "row_count",
    ).select("table_name", "position", "column_name", "data_type", "row_count")
