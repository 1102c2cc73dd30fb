"""Rules, segments, predictions and lookup tables against plain recomputations."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

import pytest

from cartlens.plans import audits, baskets, orders, repeats
from cartlens.plans.jobs import sql_over_tables
from cartlens.sources.csv import read_table_csv
from cartlens.sources.tables import load_tables

LINES = "order_id long, product_id long, add_to_cart_order int, reordered int"
ORDERS = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
    "order_hour_of_day int, days_since_prior_order double"
)
PRODUCTS = "product_id long, product_name string, aisle_id int, department_id int"


def lines_of(spark, carts):
    """Order lines of ``carts`` (order id to product ids), made up for the test."""
    rows = [(o, p, i + 1, 0) for o, cart in carts.items() for i, p in enumerate(cart)]
    return spark.createDataFrame(rows, LINES)


def test_repurchase_cycle(spark):
    # Orders on days 0, 4, 4 (gap missing) and 34; repeated rows must not count.
    shop = spark.createDataFrame(
        [
            (1, 1, "prior", 1, 0, 9, None),
            (2, 1, "prior", 2, 0, 9, 4.0),
            (2, 1, "prior", 2, 0, 9, 4.0),
            (3, 1, None, 3, 0, 9, float("nan")),
            (4, 1, "train", 4, 0, 9, 30.0),
        ],
        ORDERS,
    )
    lines = lines_of(spark, {1: [7, 8], 2: [7, 7], 3: [8], 4: [7, 9], 99: [7]})
    products = spark.createDataFrame([(7, "Tea", 1, 1)], PRODUCTS)
    got = {r.product_id: tuple(r)[1:] for r in repeats.product_repurchase_cycle(shop, lines, products).collect()}
    assert got == {7: ("Tea", 2, 17.0, 17.0), 8: (None, 1, 4.0, 4.0)}


def test_column_contents_of_a_csv_extract(spark, tmp_path):
    # Made-up names with every character that needs quoting, in another column order.
    path = tmp_path / "products.csv"
    path.write_bytes(
        'product_name,department_id,product_id,aisle_id\n"a ""b"", c",1,1,\n"two\r\nlines",1,2,5\n'
        '" x ",,3,5\n,1,4,5\nNA,1,5,5\n"NA",1,6,5\n'.encode()
    )
    products = read_table_csv(spark, str(path), "products")
    names = {r.product_id: r.product_name for r in products.collect()}
    assert names == {1: 'a "b", c', 2: "two\r\nlines", 3: " x ", 4: "", 5: None, 6: None}
    got = {r.column_name: tuple(r)[2:] for r in audits.column_contents({"products": products}).collect()}
    assert got == {
        "product_id": (6, 0, 0, 6),
        "product_name": (6, 2, 1, 4),
        "aisle_id": (6, 1, 0, 1),
        "department_id": (6, 1, 0, 1),
    }


# Approximate reports stay within their error limits ------------------------------


def test_estimated_customers_are_within_five_percent(spark, small_folder):
    shop_orders = load_tables(spark, small_folder).shop_orders
    for estimate, exact, keys in [
        (orders.approx_users_by_hour, orders.users_by_hour, ["order_hour_of_day"]),
        (orders.approx_users_by_hour_and_day, orders.users_by_hour_and_day, ["order_hour_of_day", "order_dow"]),
    ]:
        want = {tuple(r[k] for k in keys): r.unique_users for r in exact(shop_orders).collect()}
        got = {tuple(r[k] for k in keys): r.unique_users for r in estimate(shop_orders).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_estimated_quartiles_are_within_one_percent_of_the_ranks(spark, small_folder):
    t = load_tables(spark, small_folder)
    gaps = defaultdict(list)
    for r in baskets.order_size_buckets(t.shop_orders, t.order_lines).collect():
        gaps[r.order_size_in_buckets].append(r.days_since_prior_order)
    rows = baskets.approx_gap_by_order_size(t.shop_orders, t.order_lines).collect()
    assert {r.order_size_in_buckets: r.n for r in rows} == {b: len(g) for b, g in gaps.items()}
    for r in rows:
        values = gaps[r.order_size_in_buckets]
        for share, found in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            below, up_to = sum(v < found for v in values), sum(v <= found for v in values)
            slack = 0.01 * len(values) + 1
            assert below - slack <= share * len(values) <= up_to + slack
