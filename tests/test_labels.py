"""Label expressions on single values, including out-of-range and NULL input."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartlens.functions import (
    bucket_label_position,
    daypart_label,
    hour_label,
    log_strength,
    reorder_label,
    round_half_even,
    size_bucket,
    size_bucket_position,
    weekday_name,
    weekend_label,
)


def apply(spark, expr_fn, values, dtype="int"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_weekday_name(spark):
    assert apply(spark, weekday_name, [0, 6, 7, -1, None]) == ["Sunday", "Saturday", None, None, None]


def test_hour_label(spark):
    assert apply(spark, hour_label, [0, 11, 12, 13, 24, None, -1]) == [
        "12AM", "11AM", "12PM", "1PM", "12PM", None, "-1AM",
    ]


def test_size_bucket(spark):
    values = [0, 5, 6, 20, 21, 80, 81, None]
    assert apply(spark, size_bucket, values) == [
        "0-5", "0-5", "6-10", "16-20", "21-30", "71-80", "80+", "80+",
    ]
    assert apply(spark, size_bucket_position, values) == [1, 1, 2, 4, 5, 10, 11, 11]


def test_bucket_label_position(spark):
    assert apply(spark, bucket_label_position, ["0-5", "80+", "9-9"], "string") == [1, 11, None]


def test_weekend_label(spark):
    assert apply(spark, weekend_label, [0, 3, 6, None]) == ["Weekend", "Weekday", "Weekend", "Weekday"]


def test_daypart_label(spark):
    assert apply(spark, daypart_label, [5, 6, 11, 12, 17, 18]) == [
        None, "Morning", "Morning", "Afternoon", "Afternoon", None,
    ]


def test_reorder_label(spark):
    assert apply(spark, reorder_label, [0, 1, 2, None]) == ["Not Reordered", "Reordered", None, None]


def test_round_half_even(spark):
    assert apply(spark, round_half_even, [0.125, 0.135, 10.8], "double") == [0.12, 0.14, 10.8]


def test_log_strength(spark):
    assert apply(spark, log_strength, [0], "long") == [0.0]
