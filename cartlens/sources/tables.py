"""Loading the input tables from Parquet.

Each table is read lazily and projected onto its declared schema by column
name. The projection is a no-op cast when the file already has the declared
types, and Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.sources.schemas import TABLE_SCHEMAS


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder``, stored as ``<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``<folder>/<name>.parquet`` with its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), TABLE_SCHEMAS[name])


class Tables:
    """The five input tables of a folder, each opened when it is first asked for."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._folder, name)

    @cached_property
    def shop_orders(self) -> DataFrame:
        return self._read("shop_orders")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._read("order_lines")

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products")

    @cached_property
    def aisles(self) -> DataFrame:
        return self._read("aisles")

    @cached_property
    def departments(self) -> DataFrame:
        return self._read("departments")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """The input tables in ``folder``; tables that a job does not use may be absent."""
    return Tables(spark, folder)


def stored_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five input tables exactly as their files hold them, for audits."""
    return {name: spark.read.parquet(table_path(folder, name)) for name in TABLE_SCHEMAS}
