"""Pair counting, rankings and bounded-memory summaries against brute force."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.compute
import pytest
from pyspark.sql import functions as F
from cartlens.operators.heavy_hitters import frequent_keys
from cartlens.operators.ranking import rank_all, top_k_per_group
from cartlens.sources.csv import read_products_csv
from cartlens.sources.schemas import ORDER_LINES
from cartlens.streaming.reports import read_basket_sizes, read_line_stream, start_basket_sizes

LINE_SCHEMA = "order_id long, product_id long, add_to_cart_order int, reordered int"


def brute_force_pairs(lines):
    counts = Counter()
    by_order = {}
    for order_id, product_id, *_ in lines:
        if product_id is not None:
            by_order.setdefault(order_id, []).append(product_id)
    for items in by_order.values():
        for a, b in itertools.combinations(items, 2):
            if a != b:
                counts[(min(a, b), max(a, b))] += 1
    return counts


def random_lines(seed, orders=60, products=15):
    rng = random.Random(seed)
    lines = []
    for o in range(orders):
        for pos in range(1, rng.randint(1, 12) + 1):
            product = rng.randint(1, products) if rng.random() > 0.05 else None
            lines.append((o, product, pos, rng.randint(0, 1)))
            if rng.random() < 0.1:
                lines.append((o, product, pos, 0))
    return lines


def test_rank_all_numbers_every_row(spark):
    # So many rows that range limits are sampled, with every column selected.
    df = spark.range(300_000).select(
        "id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("score"), F.rand(3).alias("other")
    )
    ranked = rank_all(df, [F.col("score").desc(), F.col("id").asc()], partitions=7)
    got = sorted((r["rank"], -r.score, r.id) for r in ranked.select("rank", "score", "id", "other").collect())
    assert [r[0] for r in got] == list(range(1, 300_001))
    assert [r[1:] for r in got] == sorted(r[1:] for r in got)


def test_top_k_per_group_keeps_ties_by_order(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 4), ("b", 4, 1), (None, 5, 2), (None, 6, 3)]
    df = spark.createDataFrame(rows, "g string, id long, n long")
    top = top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("id").asc()], 2).collect()
    assert sorted((r.g or "", r.id, r["rank"]) for r in top) == [
        ("", 5, 2), ("", 6, 1), ("a", 1, 1), ("a", 2, 2), ("b", 4, 1),
    ]


def test_frequent_keys_bounds_hold(spark):
    rng = random.Random(9)
    keys = [rng.choice(range(30)) if rng.random() < 0.5 else rng.randint(30, 5000) for _ in range(20000)]
    df = spark.createDataFrame([(k, 1) for k in keys], "k long, w long").repartition(4)
    true = Counter(keys)
    summary = frequent_keys(df, ["k"], "w", capacity=200).collect()
    bound = summary[0].error_bound
    assert bound > 0
    for r in summary:
        assert r.estimate <= true[r.k] <= r.estimate + r.error_bound
    found = {r.k for r in summary}
    for k, n in true.items():
        if n > bound:
            assert k in found


def test_frequent_keys_are_exact_with_room(spark):
    df = spark.createDataFrame([(k % 7, 2) for k in range(100)], "k long, w long")
    summary = {r.k: (r.estimate, r.error_bound) for r in frequent_keys(df, ["k"], "w").collect()}
    assert summary == {k: (2 * len(range(k, 100, 7)), 0) for k in range(7)}


def test_streamed_baskets_hold_one_row_per_order(spark, tmp_path):
    table, landing, checkpoint = (str(tmp_path / x) for x in ("table", "landing", "checkpoint"))
    batches = [[(1, 7), (1, 7), (2, 8)], [(1, 9), (3, 7)], [(2, 8), (2, None)]]
    for batch in batches:
        rows = [(order, product, 1, 0) for order, product in batch]
        spark.createDataFrame(rows, ORDER_LINES).coalesce(1).write.mode("append").parquet(landing)
        start_basket_sizes(read_line_stream(spark, landing), table, checkpoint).awaitTermination()
    assert sorted(map(tuple, read_basket_sizes(spark, table).collect())) == [(1, 3, 2), (2, 3, 1), (3, 1, 1)]


def test_csv_keeps_blank_text_and_reads_na_as_missing(spark, tmp_path):
    # Made-up extract: blank and NA in text and number columns.
    lines = ["product_id,product_name,aisle_id,department_id", '1,,2,3', '2,"",NA,3', "3,NA,,4", '4," Tea",5,6']
    (tmp_path / "p.csv").write_text("\n".join(lines) + "\n")
    got = sorted(map(tuple, read_products_csv(spark, str(tmp_path / "p.csv")).collect()))
    assert got == [(1, "", 2, 3), (2, "", None, 3), (3, None, None, 4), (4, " Tea", 5, 6)]


def brute_force_top(lines, k):
    counts = brute_force_pairs(lines)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0][0], kv[0][1]))
    return [(a, b, n) for (a, b), n in ranked[:k]]


def skewed_lines(seed, orders=200, products=40):
    """Baskets where product 1 sits in most orders and popularity falls off fast."""
    rng = random.Random(seed)
    lines = []
    for o in range(orders):
        basket = [1] if rng.random() < 0.8 else []
        basket += [min(int(rng.paretovariate(1.2)), products) for _ in range(rng.randint(0, 8))]
        for pos, product in enumerate(basket, start=1):
            lines.append((o, product, pos, 0))
            if rng.random() < 0.05:
                lines.append((o, product, pos, 0))
    return lines
