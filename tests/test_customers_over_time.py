"""Customer reach, history checks, recommendations, visits and name matching against plain recomputations."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from cartlens.plans import jobs, names
from cartlens.sources.tables import load_tables
from cartlens.streaming import visits

ORDERS = (
    "order_id long, user_id long, eval_set string, order_number int, order_dow int, "
    "order_hour_of_day int, days_since_prior_order double"
)
LINES = "order_id long, product_id long, add_to_cart_order int, reordered int"
PRODUCTS = "product_id long, product_name string, aisle_id int, department_id int"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_reach_from_overlapping_extracts(spark, folder):
    orders = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).shop_orders
    far = spark.createDataFrame([(-1, 10**12, "", 1, 3, 5, 0.0), (-2, 7, "prior", 1, 9, 5, 0.0)], ORDERS)
    orders = orders.unionByName(far)
    table = jobs.add_to_customer_sets(orders.where("order_id % 3 > 0"))
    table = jobs.add_to_customer_sets(orders.where("order_id % 3 < 2"), table)
    got = {tuple(r)[:3]: r.customers for r in jobs.customer_reach(spark, table).collect()}
    seen = defaultdict(set)
    for o in orders.collect():
        if all(v is not None and v == v for v in o) and 0 <= o.order_dow <= 6 and 0 <= o.order_hour_of_day <= 23:
            for day in (o.order_dow, None):
                seen[day, o.order_hour_of_day].add(o.user_id)
    assert len(got) == 2400
    for (day, start, end), customers in got.items():
        assert customers == len(set().union(*[seen[day, hour] for hour in range(start, end + 1)]))


def test_visits_from_late_and_repeated_events(spark, tmp_path):
    rng = random.Random(6)
    start = datetime(2024, 3, 31)  # A day on which clocks change in many places.
    events = [
        (i, start + timedelta(minutes=rng.randrange(2000), seconds=rng.choice([0, 0, 30])), rng.choice([1, 1, 1, 2, 3, None]),
         rng.choice(["view", "purchase", None]), None, "x")
        for i in range(400)
    ]
    events += [(1000, start + timedelta(days=9), 1, "view", 1.0, None), (1001, start + timedelta(days=9, minutes=30), 1, "view", 1.0, None)]
    events += [(1001, start + timedelta(days=9, minutes=30), 1, "view", 2.0, None), (5, None, 1, "view", 1.0, None)]
    rng.shuffle(events)
    landing, table, checkpoint = (str(tmp_path / name) for name in ("landing", "table", "checkpoint"))
    for delivery in (events[:150], events[100:300], events[250:] + events[:9]):
        spark.createDataFrame(delivery, visits.EVENTS).write.mode("append").parquet(landing)
        visits.start_visits(visits.read_event_stream(spark, landing), table, checkpoint).awaitTermination()
    visits.start_visits(visits.read_event_stream(spark, landing), table, checkpoint).awaitTermination()
    want = []
    known = sorted({e for e in events if e[1] and e[2]}, key=lambda e: (e[2], e[1]))
    for event in known:
        if want and want[-1][0] == event[2] and event[1] - want[-1][2] < timedelta(minutes=30):
            want[-1][2:] = [event[1], want[-1][3] + 1, want[-1][4] + (event[3] == "purchase")]
        else:
            want.append([event[2], event[1], event[1], 1, int(event[3] == "purchase")])
    got = visits.read_visits(spark, table).orderBy("user_id", "visit_start").collect()
    assert [list(r) for r in got] == want


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelled_names_match_the_nearest_product(spark):
    rng = random.Random(7)
    catalogue = ["".join(rng.choice("abé ") for _ in range(rng.randrange(1, 12))) for _ in range(150)] + [None, " Ab  C\t", "ab c"]
    products = spark.createDataFrame([(i, name, 1, 1) for i, name in enumerate(catalogue)], PRODUCTS)
    typed = {"".join(rng.choice("abéx") for _ in range(rng.randrange(1, 13))) for _ in range(150)} | {"ab c"}
    got = names.match_names(spark.createDataFrame([(t,) for t in typed], "typed_name string"), products).collect()
    keys = [(i, " ".join(name.lower().split())) for i, name in enumerate(catalogue) if name]
    want = {}
    for name in typed:
        edits, match = min((edits_between(name, key), i) for i, key in keys if len(key) > 1)
        if edits <= 2:
            want[name] = (match, edits)
    assert {r.typed_name: (r.match_id, r.edits) for r in got} == want and len(want) > 50
