"""Where jobs write tables, and how.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(each run in its own new subfolder), so written tables survive the loss of an
executor and can cut long lineages. Only a local session without that
setting falls back to a new temporary folder; a cluster session without it is
an error, because a machine-local folder is not visible to other nodes.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (set on local sessions that have none)."""
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="cartlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run of a job."""
    return os.path.join(shared_folder(spark), "cartlens", f"{name}-{uuid.uuid4().hex}")


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return the table read back.

    ``options`` are those of the Parquet writer.

    The returned DataFrame starts from the files, so later steps do not
    recompute (or depend on) the plan that produced them.
    """
    df.write.mode("errorifexists").options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
