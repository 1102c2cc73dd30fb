"""Paths, waits, communities and the sales cube against plain recomputations."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cartlens.plans import communities
from cartlens.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shop(spark, request):
    """The tables of a folder, and their rows as plain dictionaries."""
    import os

    tables = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))
    names = ("shop_orders", "order_lines", "products", "departments")
    rows = {n: [r.asDict() for r in getattr(tables, n).collect()] for n in names}
    return tables, rows


def histories(rows) -> dict[int, dict[int, list[tuple]]]:
    """Per customer and product, the (order_number, order_id) that hold it, in order."""
    orders = {o["order_id"]: o for o in rows["shop_orders"]}
    bought = defaultdict(lambda: defaultdict(set))
    for line in rows["order_lines"]:
        if order := orders.get(line["order_id"]):
            bought[order["user_id"]][line["product_id"]].add((order["order_number"], order["order_id"]))
    return {u: {p: sorted(o) for p, o in items.items()} for u, items in bought.items()}


def days_of(rows) -> dict[int, float]:
    orders = {tuple(o.values()) if o["days_since_prior_order"] == o["days_since_prior_order"] else (*list(o.values())[:-1], None): o for o in rows["shop_orders"]}
    per_user = defaultdict(list)
    for o in orders.values():
        gap = o["days_since_prior_order"]
        per_user[o["user_id"]].append((o["order_number"], o["order_id"], 0 if gap is None or math.isnan(gap) else gap))
    return {
        i: sum(g for other, _, g in items if other <= number) for items in per_user.values() for number, i, _ in items
    }


def test_product_communities(shop):
    tables, rows = shop
    baskets = defaultdict(set)
    for line in rows["order_lines"]:
        baskets[line["order_id"]].add(line["product_id"])
    held = Counter(p for b in baskets.values() for p in b)
    both = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b)
    best = {}
    for (a, b), n in both.items():
        lift = Fraction(n * len(baskets), held[a] * held[b])
        if n >= 10 and lift > 1:
            best[a] = max(best.get(a, (0, 0, 0)), (lift, n, -b))
    leader = {p: p for p in held}

    def find(p):
        while leader[p] != p:
            p = leader[p]
        return p

    for a, (_, _, b) in best.items():
        x, y = sorted((find(a), find(-b)))
        leader[y] = x
    size = Counter(map(find, held))
    want = {
        p: (-best[p][2] if p in best else None, float(best[p][0]) if p in best else None, find(p), size[find(p)]) for p in held
    }
    got = communities.product_communities(tables.order_lines).collect()
    assert len(got) == len(want) and best and max(size.values()) > 2
    for row in got:
        companion, lift, *community = want[row.product_id]
        assert [row.companion_id, row.community_id, row.community_size] == [companion, *community]
        assert row.lift == (lift and pytest.approx(lift, rel=1e-12))
