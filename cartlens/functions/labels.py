"""Column expressions that turn codes into the labels the reports show.

All of them are built from native Spark expressions (``when``, ``concat``), so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names for order_dow codes 0 to 6; 0 is Sunday.
WEEKDAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Basket-size buckets as (label, lowest size, highest size), inclusive ranges,
# in report order; every size outside them falls into OVERFLOW_BUCKET.
SIZE_BUCKETS = [
    ("0-5", 0, 5),
    ("6-10", 6, 10),
    ("11-15", 11, 15),
    ("16-20", 16, 20),
    ("21-30", 21, 30),
    ("31-40", 31, 40),
    ("41-50", 41, 50),
    ("51-60", 51, 60),
    ("61-70", 61, 70),
    ("71-80", 71, 80),
]
OVERFLOW_BUCKET = "80+"
SIZE_BUCKET_LABELS = [label for label, _, _ in SIZE_BUCKETS] + [OVERFLOW_BUCKET]

# Weekend flag labels; weekdays 0 (Sunday) and 6 (Saturday) are the weekend.
WEEKEND, WEEKDAY = "Weekend", "Weekday"
WEEKEND_DAYS = (0, 6)

# Day parts as (label, first hour, last hour), inclusive.
DAYPARTS = [("Morning", 6, 11), ("Afternoon", 12, 17)]

# Labels of the reordered flag: 1 is a repeat purchase, 0 a first purchase.
REORDERED, NOT_REORDERED = "Reordered", "Not Reordered"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_name(dow: Column | str) -> Column:
    """Sunday..Saturday for codes 0..6; NULL for anything else."""
    dow = _col(dow)
    expr = None
    for code, name in enumerate(WEEKDAY_NAMES):
        expr = F.when(dow == code, name) if expr is None else expr.when(dow == code, name)
    return expr


def hour_label(hour: Column | str) -> Column:
    """12AM for 0, 12PM for 12, hAM below 12 and (h-12)PM above, h as a plain integer."""
    hour = _col(hour).cast("int")
    return (
        F.when(hour == 0, "12AM")
        .when(hour == 12, "12PM")
        .when(hour < 12, F.concat(hour.cast("string"), F.lit("AM")))
        .when(hour > 12, F.concat((hour - 12).cast("string"), F.lit("PM")))
    )


def size_bucket(size: Column | str) -> Column:
    """Basket-size bucket label; sizes outside every range (and NULL) give ``80+``."""
    size = _col(size)
    expr = None
    for label, low, high in SIZE_BUCKETS:
        cond = size.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OVERFLOW_BUCKET)


def size_bucket_position(size: Column | str) -> Column:
    """1-based place of the size's bucket in report order (1 to 11)."""
    size = _col(size)
    expr = None
    for position, (_, low, high) in enumerate(SIZE_BUCKETS, start=1):
        cond = size.between(low, high)
        expr = F.when(cond, position) if expr is None else expr.when(cond, position)
    return expr.otherwise(len(SIZE_BUCKETS) + 1)


def bucket_label_position(label: Column | str) -> Column:
    """1-based place of a bucket label in report order, NULL for an unknown label."""
    place = F.array_position(F.array(*[F.lit(x) for x in SIZE_BUCKET_LABELS]), _col(label))
    return F.nullif(place, F.lit(0)).cast("int")


def weekend_label(dow: Column | str) -> Column:
    """Weekend for Sunday and Saturday, Weekday for everything else, NULL included."""
    is_weekend = F.coalesce(_col(dow).isin(*WEEKEND_DAYS), F.lit(False))
    return F.when(is_weekend, WEEKEND).otherwise(WEEKDAY)


def daypart_label(hour: Column | str) -> Column:
    """Morning for hours 6-11, Afternoon for 12-17, NULL otherwise."""
    hour = _col(hour)
    expr = None
    for label, low, high in DAYPARTS:
        cond = hour.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def reorder_label(flag: Column | str) -> Column:
    """Reordered for 1, Not Reordered for 0, NULL otherwise."""
    flag = _col(flag)
    return F.when(flag == 1, REORDERED).when(flag == 0, NOT_REORDERED)
