"""Frequent keys with a bounded-memory summary (weighted Misra-Gries).

Each task folds its rows into at most ``capacity`` counters: a batch is
summed per key (vectorized in pandas), merged into the counters, and when
more than ``capacity`` keys remain, the (capacity + 1)-th largest count is
subtracted from every counter and keys at or below zero are dropped. A kept
count never exceeds the key's true count in that task, and falls short of it
by at most the total subtracted in that task.

Task summaries are then summed per key by Spark. For every key,
``estimate <= true count <= estimate + error_bound``, where ``error_bound``
is the sum of what the tasks subtracted. Only tasks x capacity rows are
shuffled, however many distinct keys the input has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartlens.sources.storage import shared_folder

# Ship this module's functions to Python workers by value, so executors need
# pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fold(
    batches: Iterator[pd.DataFrame], keys: list[str], weight: str, capacity: int
) -> Iterator[pd.DataFrame]:
    counters = None
    removed = 0
    for batch in batches:
        if batch.empty:
            continue
        summed = batch.groupby(keys, sort=False, as_index=False)[weight].sum()
        merged = summed if counters is None else pd.concat([counters, summed], ignore_index=True)
        counters = merged.groupby(keys, sort=False, as_index=False)[weight].sum()
        if len(counters) > capacity:
            cut = counters[weight].nlargest(capacity + 1).iloc[-1]
            counters[weight] = counters[weight] - cut
            counters = counters[counters[weight] > 0]
            removed += int(cut)
    if counters is not None:
        yield counters.assign(_kind=0)[["_kind", *keys, weight]]
    # One extra row per task carries the total this task subtracted.
    yield pd.DataFrame({"_kind": [1], **{k: [None] for k in keys}, weight: [removed]})


def frequent_keys(
    df: DataFrame, key_cols: Sequence[str], weight_col: str, capacity: int = 10000
) -> DataFrame:
    """Estimated total ``weight_col`` per key for the heaviest keys.

    Columns: the keys, ``estimate`` (a lower bound of the true total) and
    ``error_bound`` (the true total is at most estimate + error_bound). A key
    absent from the result has a true total of at most ``error_bound``.
    """
    keys = list(key_cols)
    schema = T.StructType(
        [T.StructField("_kind", T.IntegerType())]
        + [T.StructField(k, df.schema[k].dataType, True) for k in keys]
        + [T.StructField(weight_col, T.LongType())]
    )
    rows = df.select(*keys, F.col(weight_col).cast("long").alias(weight_col))
    summaries = rows.mapInPandas(
        lambda it: _fold(it, keys, weight_col, capacity), schema=schema
    )
    # At most tasks x (capacity + 1) rows. Checkpointed to the shared folder so
    # that the summaries are built once, not again for the error bound.
    shared_folder(df.sparkSession)
    totals = summaries.groupBy("_kind", *keys).agg(F.sum(weight_col).alias("_total")).checkpoint()
    bound = totals.where(F.col("_kind") == 1).agg(F.sum("_total")).scalar()
    return totals.where(F.col("_kind") == 0).select(
        *keys,
        F.col("_total").cast("long").alias("estimate"),
        F.coalesce(bound, F.lit(0)).cast("long").alias("error_bound"),
    )
