"""Site events grouped into visits while they arrive.

A visit is a run of one customer's events with pauses of less than half an hour. Each batch
turns its new events into partial visits and merges them into the stored ones; an event that
arrives late may extend a visit, start one, or join two. Repeated events are recognised by
the stream's own state, which is kept with the checkpoint and has no time limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartlens.sources.storage import new_output_folder, write_table
from cartlens.streaming.sink import create_keyed_table, keyed_rows, upsert_batch

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double, props string"
VISITS = "user_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, event_count long, purchase_count long"
PAUSE = "INTERVAL 30 MINUTES"


def join_visits(parts: DataFrame) -> DataFrame:
    """Visits from parts of visits, in any order: parts less than half an hour apart are one."""
    order = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
    reached = F.max("visit_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("visit_start") >= reached + F.expr(PAUSE), F.lit(True))
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(order))
    return (
        numbered.groupBy("user_id", "_visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("event_count").alias("event_count"),
            F.sum("purchase_count").alias("purchase_count"),
        )
        .drop("_visit")
    )


def visits_of(events: DataFrame) -> DataFrame:
    """The visits of different events; those without a customer or time are left out.

    Events of one minute belong together, so they are counted before customers' events meet.
    """
    purchase = F.col("event_type") == "purchase"
    minutes = (
        events.where("user_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("user_id", F.substring(F.col("ts").cast("string"), 1, 16).alias("_minute"))
        .agg(
            F.min("ts").alias("visit_start"),
            F.max("ts").alias("visit_end"),
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(purchase).alias("purchase_count"),
        )
    )
    return join_visits(minutes.drop("_minute"))


def read_event_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Events arriving as Parquet files in ``landing``, as a streaming DataFrame."""
    return spark.readStream.schema(EVENTS).parquet(landing)


def start_visits(events: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a table of all visits current as events arrive, late ones and repeats included.

    Exactly repeated events count once. A restart with the same two folders goes on where the
    last run stopped, without losing an event or counting it twice.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Written once, because the merge reads it several times.
        new = write_table(visits_of(batch), new_output_folder(batch.sparkSession, "new-visits"))
        upsert_batch(new, table, VISITS, "user_id", join_visits, batch_id)

    create_keyed_table(events.sparkSession, table)
    once = events.where("user_id IS NOT NULL AND ts IS NOT NULL").dropDuplicates()
    writer = once.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_visits(spark: SparkSession, table: str) -> DataFrame:
    """The current visits, one row each."""
    return keyed_rows(spark, table, VISITS)
