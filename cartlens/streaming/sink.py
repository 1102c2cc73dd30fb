"""An append-only result table with exactly-once batch commits.

A micro-batch can run twice: if the query stops after writing a batch's
output but before recording the batch as done, the restarted query replays
it. Each run of ``append_batch`` therefore writes its rows under a fresh
write id, and only afterwards appends a commit row (batch id, write id).
Readers keep, for every batch id, the rows of one committed write (the
smallest write id), so a replayed batch is counted once and a write that was
cut short is never seen. Nothing is ever deleted or rewritten.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("write_id", T.StringType())]
)


def _data(table: str) -> str:
    return os.path.join(table, "data")


def _commits(table: str) -> str:
    return os.path.join(table, "commits")


def append_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add one micro-batch's rows to ``table`` and commit them."""
    write_id = uuid.uuid4().hex
    tagged = rows.withColumns(
        {"batch_id": F.lit(batch_id).cast("long"), "write_id": F.lit(write_id)}
    )
    tagged.write.mode("append").parquet(_data(table))
    spark = rows.sparkSession
    commit = spark.createDataFrame([(batch_id, write_id)], _COMMIT_SCHEMA)
    commit.write.mode("append").parquet(_commits(table))


def create_table(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Make sure ``table`` exists (possibly empty) so it can be read before any batch."""
    full = T.StructType(schema.fields + _COMMIT_SCHEMA.fields)
    spark.createDataFrame([], full).write.mode("append").parquet(_data(table))
    spark.createDataFrame([], _COMMIT_SCHEMA).write.mode("append").parquet(_commits(table))


def committed_rows(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Rows of committed writes, one write per batch id; ``batch_id`` is kept.

    ``schema`` is the schema of the rows passed to ``append_batch``.
    """
    full = T.StructType(schema.fields + _COMMIT_SCHEMA.fields)
    data = spark.read.schema(full).parquet(_data(table))
    chosen = (
        spark.read.schema(_COMMIT_SCHEMA)
        .parquet(_commits(table))
        .groupBy("batch_id")
        .agg(F.min("write_id").alias("write_id"))
    )
    return data.join(chosen, ["batch_id", "write_id"], "left_semi").drop("write_id")


# A table with one row per key ----------------------------------------------

#: Parts of a keyed table; a batch rewrites only the parts it touches.
PARTS = 64
_VERSION_SCHEMA = "batch_id long, part int, path string"


def create_keyed_table(spark: SparkSession, table: str) -> None:
    """Make sure the list of versions exists, so that the table can be read before any batch."""
    spark.createDataFrame([], _VERSION_SCHEMA).write.mode("append").parquet(_commits(table))


def _versions(spark: SparkSession, table: str) -> list:
    """The newest committed version of every part; one row per part."""
    commits = spark.read.schema(_VERSION_SCHEMA).parquet(_commits(table))
    newest = F.max(F.struct("batch_id", "path")).alias("v")
    return commits.groupBy("part").agg(newest).select("part", "v.*").collect()


def keyed_rows(spark: SparkSession, table: str, schema: str, parts: set[int] | None = None) -> DataFrame:
    """The current rows of a keyed table, or of some of its parts."""
    paths = [v.path for v in _versions(spark, table) if parts is None or v.part in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def upsert_batch(rows: DataFrame, table: str, schema: str, key: str, merge, batch_id: int) -> None:
    """Merge one micro-batch into a keyed table; a batch that runs twice counts once.

    ``merge`` turns old and new rows together into one row per ``key``. The parts that
    hold the batch's keys are written anew and then committed in a single file.
    """
    spark = rows.sparkSession
    commits = spark.read.schema(_VERSION_SCHEMA).parquet(_commits(table))
    if not commits.where(F.col("batch_id") == batch_id).isEmpty():
        return
    part = F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")
    touched = {r[0] for r in rows.select(part).distinct().collect()}
    if not touched:
        return
    merged = merge(keyed_rows(spark, table, schema, touched).unionByName(rows))
    folder = os.path.join(_data(table), f"{batch_id}-{uuid.uuid4().hex}")
    merged.withColumn("part", part).write.partitionBy("part").parquet(folder)
    listed = [(batch_id, p, os.path.join(folder, f"part={p}")) for p in sorted(touched)]
    spark.createDataFrame(listed, _VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(_commits(table))
