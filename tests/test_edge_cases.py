"""Reports on the hand-made shop, against answers worked out by hand."""

from __future__ import annotations

import math

import pytest

from cartlens.plans import audits, baskets, departments, orders, repeats, summary
from cartlens.sources.tables import load_tables
from edge_tables import edge_tables


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return edge_tables(spark, str(tmp_path_factory.mktemp("edge")))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_csv_keeps_blank_and_missing_apart(shop):
    rows = {r.order_id: r for r in shop.shop_orders.collect()}
    assert rows[104].eval_set == ""
    assert rows[105].eval_set is None
    assert rows[100].days_since_prior_order is None
    names = as_dict(shop.products, "product_id", "product_name")
    assert names[3] == 'Milk "Fresh", 2%'


def test_missing_cells(shop):
    audit = as_dict(audits.missing_cell_audit(vars(shop)), "table_name", "missing_cells")
    assert audit == {"shop_orders": 2, "order_lines": 0, "products": 0, "aisles": 0, "departments": 0}
    row = audits.gap_missing_fraction(shop.shop_orders).first()
    assert (row.missing_rows, row.total_rows) == (1, 7)
    assert row.missing_fraction == pytest.approx(1 / 7)


def test_kpi_table(shop):
    kpis = summary.kpi_table(
        shop.shop_orders, shop.order_lines, shop.products, shop.aisles, shop.departments
    ).orderBy("position")
    assert [r.value for r in kpis.collect()] == [5.0, 10.8, 4.0, 2.2, 6.0, 3.0, 3.0]


def test_order_summary_of_no_orders(spark, shop):
    empty = shop.shop_orders.where("order_id < 0")
    row = orders.order_summary(empty).first()
    assert (row.total_orders, row.avg_days_between_orders, row.total_customers) == (0, None, 0)


def test_feature_correlation(shop):
    corr = {
        (r.feature_1, r.feature_2): r.correlation
        for r in baskets.order_feature_correlation(shop.shop_orders, shop.order_lines).collect()
    }
    assert len(corr) == 36
    total_unique = corr[("total_product_per_order", "unique_product_per_order")]
    assert total_unique == pytest.approx(0.852803, abs=1e-6)
    assert corr[("order_dow", "order_hour_of_day")] == pytest.approx(0.833476, abs=1e-6)
    assert corr[("order_number", "order_number")] == 1.0


def test_gap_by_order_size(shop):
    rows = baskets.gap_by_order_size(shop.shop_orders, shop.order_lines).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.order_size_in_buckets, r.bucket_position, r.n) == ("0-5", 1, 4)
    assert (r.q1, r.median, r.q3) == (5.25, 10.5, 18.0)
    assert (r.whisker_low, r.whisker_high, r.outlier_count) == (0.0, 30.0, 0)


def test_cart_position_mix(shop):
    mix = {
        (r.add_to_cart_order, r.department): r.proportion
        for r in departments.cart_position_mix(
            shop.order_lines, shop.products, shop.departments
        ).collect()
    }
    expected = {
        (1, "produce"): 0.6, (1, "dairy"): 0.2, (1, None): 0.2,
        (2, "produce"): 0.75, (2, None): 0.25,
        (3, "produce"): 0.5, (3, "dairy"): 0.5,
    }
    assert mix.keys() == expected.keys()
    for key, value in expected.items():
        assert mix[key] == pytest.approx(value)


def test_products_per_weekday(shop):
    counts = as_dict(
        orders.products_per_weekday(shop.shop_orders, shop.order_lines), "order_day", "num_products"
    )
    assert counts == {"Sunday": 6, "Wednesday": 1, "Saturday": 2}


def test_department_share(shop):
    rows = {
        r.department_id: (r.department, r.products_sold, r.proportion)
        for r in departments.department_share(
            shop.order_lines, shop.products, shop.departments
        ).collect()
    }
    assert rows.keys() == {1, 2, 9}
    assert rows[1][:2] == ("produce", 7) and rows[1][2] == pytest.approx(0.7)
    assert rows[2][:2] == ("dairy", 2) and rows[2][2] == pytest.approx(0.2)
    assert rows[9][:2] == (None, 1) and rows[9][2] == pytest.approx(0.1)


def test_department_reorder_mix(shop):
    rows = departments.department_reorder_mix(
        shop.order_lines, shop.products, shop.departments
    ).collect()
    counts = {(r.department, r.reordered): r.product_count for r in rows}
    assert counts == {("produce", 0): 4, ("produce", 1): 3, ("dairy", 1): 2, (None, 0): 1}
    positions = {r.department: r.department_position for r in rows}
    assert positions == {"dairy": 1, "produce": 2, None: 3}


def test_users_by_hour(shop):
    counts = as_dict(orders.users_by_hour(shop.shop_orders), "order_hour_of_day", "unique_users")
    assert counts == {12: 2, 0: 1, 11: 1, 23: 1}


def test_peak_hours(shop):
    rows = orders.peak_hours_by_day(shop.shop_orders).collect()
    hours = {}
    for r in rows:
        hours.setdefault(r.day_of_week, []).append((r.unique_customers, r.order_hour_of_day))
    assert {day: sorted(v, reverse=True) for day, v in hours.items()} == {
        "Sunday": [(2, 12), (1, 0)],
        "Wednesday": [(1, 11)],
        "Saturday": [(1, 23)],
    }


def test_best_sellers_differ_by_counting_rule(shop):
    by_name = as_dict(
        departments.best_seller_by_department(shop.order_lines, shop.products, shop.departments),
        "department",
        "product_name",
    )
    assert by_name == {"produce": "Apple", "dairy": 'Milk "Fresh", 2%', None: "Mystery"}
    top = departments.top_products_by_department(
        shop.order_lines, shop.products, shop.aisles, shop.departments
    ).collect()
    ranked = {}
    for r in sorted(top, key=lambda r: r.rank):
        ranked.setdefault(r.department, []).append(r.product_id)
    assert ranked == {"produce": [1, 2, 4], "dairy": [3], None: [6, 7]}


def test_department_sales_counts_unsold_products(shop):
    sales = as_dict(
        departments.department_sales(shop.products, shop.departments, shop.order_lines),
        "department",
        "n",
    )
    assert sales == {"produce": 7, "dairy": 2, None: 1, "pets": 1}
    unsold = departments.unsold_products(shop.products, shop.departments, shop.order_lines)
    assert [r.product_id for r in unsold.collect()] == [5]


def test_orphan_lines(shop):
    rows = audits.orphan_line_audit(shop.order_lines, shop.shop_orders, shop.products).collect()
    assert [(r.order_id, r.product_id, r.reason) for r in rows] == [(104, 7, "unknown_product")]


def test_department_spans_reduce_lines_after_hashing_them_by_order(spark, small_folder, capsys):
    t = load_tables(spark, small_folder)
    repeats.basket_department_span(t.order_lines, t.products, t.departments).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan[plan.rindex("hashpartitioning(order_id") :]
