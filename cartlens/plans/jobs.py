"""Jobs: each report as a function of (SparkSession, input folder).

A job loads the five tables from ``<folder>/<table>.parquet`` and returns the
report as a lazy DataFrame, except where its purpose is to write tables
(cleaned orders, the catalog, the KPI table, the orphan-line quarantine, the
full report run); those write under the session's shared folder and return
what they wrote, read back from the files.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.operators.cleaning import missing_cell_summary
from cartlens.plans import (
    audits,
    baskets,
    communities,
    cube,
    customers,
    departments,
    histories,
    orders,
    pairs,
    prepare,
    reach,
    recommendations,
    repeats,
    rules,
    sequences,
    summary,
)
from cartlens.sources.csv import read_table_csv
from cartlens.sources.schemas import TABLE_SCHEMAS
from cartlens.sources.storage import new_output_folder, write_table
from cartlens.sources.tables import load_tables, stored_tables


# Cleaning and the catalog -------------------------------------------------


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the orders, write them, and write missing-cell counts before and after.

    Returns the cleaned orders read back from the written table; the counts
    are in the ``missing_cells`` table beside it.
    """
    t = load_tables(spark, folder)
    out = new_output_folder(spark, "clean_orders")
    cleaned = write_table(prepare.clean_orders(t.shop_orders), os.path.join(out, "orders"))
    # The labels are derived; only cells that came from the extract can be missing.
    source = [c for c in t.shop_orders.columns if c in cleaned.columns]
    counts = missing_cell_summary(t.shop_orders, "shop_orders").unionByName(
        missing_cell_summary(cleaned.select(source), "clean_orders")
    )
    write_table(counts, os.path.join(out, "missing_cells"))
    return cleaned


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Build the catalog (products with aisle and department names) and write it."""
    t = load_tables(spark, folder)
    catalog = prepare.product_catalog(t.products, t.aisles, t.departments)
    return write_table(catalog, new_output_folder(spark, "product_catalog"))


def load_extracts(spark: SparkSession, csv_paths: dict[str, str]) -> DataFrame:
    """Load the five CSV extracts into typed tables and report what each column received.

    ``csv_paths`` gives the file (or folder of files) of each table. The typed tables are
    written first; the report reads them back, one column at a time.
    """
    out = new_output_folder(spark, "extracts")
    loaded = {
        name: write_table(read_table_csv(spark, csv_paths[name], name), os.path.join(out, name))
        for name in TABLE_SCHEMAS
    }
    return audits.column_contents(loaded)


def order_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide table of order lines and write it; returns the written table.

    A file holds every product name once and refers to it, if its dictionary has room for the
    names of a large catalogue.
    """
    t = load_tables(spark, folder)
    facts = prepare.order_line_facts(t.order_lines, t.shop_orders, t.products, t.aisles, t.departments)
    room = {"parquet.dictionary.page.size": str(16 * 1024 * 1024)}
    return write_table(facts, new_output_folder(spark, "order_line_facts"), **room)


def product_master(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.product_master(load_tables(spark, folder).products)


def catalog_preview(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return summary.catalog_preview(t.products, t.aisles, t.departments)


# Report 1 ---------------------------------------------------------------


def order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_summary(load_tables(spark, folder).shop_orders)


def avg_order_size(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.avg_order_size(load_tables(spark, folder).order_lines)


def catalog_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return summary.catalog_summary(t.products, t.aisles, t.departments)


def kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the KPI table and write it; returns the written table."""
    t = load_tables(spark, folder)
    kpis = summary.kpi_table(t.shop_orders, t.order_lines, t.products, t.aisles, t.departments)
    return write_table(kpis, new_output_folder(spark, "kpi_table"))


# Report 2 and 3 -----------------------------------------------------------


def basket_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.basket_sizes(load_tables(spark, folder).order_lines)


def order_features(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return baskets.order_features(t.shop_orders, t.order_lines)


def order_feature_correlation(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return baskets.order_feature_correlation(t.shop_orders, t.order_lines)


def order_size_buckets(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return baskets.order_size_buckets(t.shop_orders, t.order_lines)


def gap_by_order_size(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return baskets.gap_by_order_size(t.shop_orders, t.order_lines)


def gap_outliers_by_size(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return baskets.gap_outliers_by_size(t.shop_orders, t.order_lines)


def approx_gap_by_order_size(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return baskets.approx_gap_by_order_size(t.shop_orders, t.order_lines)


def basket_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return baskets.basket_size_histogram(t.shop_orders, t.order_lines)


# Reports 4, 7, 8, 11, 12 and other catalogue views ------------------------


def cart_position_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.cart_position_mix(t.order_lines, t.products, t.departments)


def cart_position_stack(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.cart_position_stack(t.order_lines, t.products, t.departments)


def department_share(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.department_share(t.order_lines, t.products, t.departments)


def department_share_slices(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.department_share_slices(t.order_lines, t.products, t.departments)


def department_reorder_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.department_reorder_mix(t.order_lines, t.products, t.departments)


def department_reorder_stack(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.department_reorder_stack(t.order_lines, t.products, t.departments)


def department_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.department_sales(t.products, t.departments, t.order_lines)


def best_seller_by_department(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.best_seller_by_department(t.order_lines, t.products, t.departments)


def top_products_by_department(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.top_products_by_department(
        t.order_lines, t.products, t.aisles, t.departments
    )


def aisle_share(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.aisle_share(t.order_lines, t.products, t.aisles)


def aisle_reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.aisle_reorder_rate(t.order_lines, t.products, t.aisles)


def top_products_by_aisle(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.top_products_by_aisle(t.order_lines, t.products, t.aisles)


def reorder_rate_by_cart_position(spark: SparkSession, folder: str) -> DataFrame:
    return departments.reorder_rate_by_cart_position(load_tables(spark, folder).order_lines)


def weekday_department_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.weekday_department_mix(
        t.shop_orders, t.order_lines, t.products, t.departments
    )


def department_by_hour_mix(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.department_by_hour_mix(
        t.shop_orders, t.order_lines, t.products, t.departments
    )


def product_sales_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return departments.product_sales_ranking(load_tables(spark, folder).order_lines)


def top_products_overall(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.top_products_overall(t.order_lines, t.products, t.aisles, t.departments)


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return departments.unsold_products(t.products, t.departments, t.order_lines)


# Report 5 and other order-time views -------------------------------------


def products_per_weekday(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orders.products_per_weekday(t.shop_orders, t.order_lines)


def basket_size_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orders.basket_size_by_weekday(t.shop_orders, t.order_lines)


def basket_size_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orders.basket_size_by_hour(t.shop_orders, t.order_lines)


def reorder_rate_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orders.reorder_rate_by_hour(t.shop_orders, t.order_lines)


def orders_by_day_and_hour(spark: SparkSession, folder: str) -> DataFrame:
    return orders.orders_by_day_and_hour(load_tables(spark, folder).shop_orders)


def gap_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return orders.gap_by_weekday(load_tables(spark, folder).shop_orders)


def gap_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return orders.gap_distribution(load_tables(spark, folder).shop_orders)


def customer_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    return orders.customer_order_profile(load_tables(spark, folder).shop_orders)


# Reports 9 and 10 ---------------------------------------------------------


def users_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return orders.users_by_hour(load_tables(spark, folder).shop_orders)


def users_by_hour_and_day(spark: SparkSession, folder: str) -> DataFrame:
    return orders.users_by_hour_and_day(load_tables(spark, folder).shop_orders)


def hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return orders.hourly_trend(load_tables(spark, folder).shop_orders)


def hourly_trend_by_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return orders.hourly_trend_by_weekend(load_tables(spark, folder).shop_orders)


def peak_hours_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return orders.peak_hours_by_day(load_tables(spark, folder).shop_orders)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return orders.daily_activity(load_tables(spark, folder).shop_orders)


def approx_users_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return orders.approx_users_by_hour(load_tables(spark, folder).shop_orders)


def approx_users_by_hour_and_day(spark: SparkSession, folder: str) -> DataFrame:
    return orders.approx_users_by_hour_and_day(load_tables(spark, folder).shop_orders)


# Report 6 -----------------------------------------------------------------


def product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pairs.product_pairs(load_tables(spark, folder).order_lines)


def top_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return pairs.top_product_pairs(t.order_lines, t.products)


def pair_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return pairs.pair_heatmap(t.order_lines, t.products)


def pair_matrix_wide(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return pairs.pair_matrix_wide(t.order_lines, t.products)


def matrix_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of the matrix of top pair counts as a row, as a heat map reads it."""
    t = load_tables(spark, folder)
    return pairs.pair_matrix_cells(t.order_lines, t.products)


def department_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return pairs.department_pair_affinity(t.order_lines, t.products, t.departments)


def aisle_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return pairs.aisle_pair_affinity(t.order_lines, t.products, t.aisles)


def approx_top_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return pairs.approx_top_product_pairs(t.order_lines, t.products)


# Repeat purchases ---------------------------------------------------------


def reorder_rate_by_gap(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return repeats.reorder_rate_by_gap(t.shop_orders, t.order_lines)


def product_reorder_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return repeats.product_reorder_rate(t.order_lines, t.products)


def first_in_cart_share(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return repeats.first_in_cart_share(t.order_lines, t.products, t.departments)


def reorder_rate_by_order_number(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return repeats.reorder_rate_by_order_number(t.shop_orders, t.order_lines)


def basket_department_span(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return repeats.basket_department_span(t.order_lines, t.products, t.departments)


def customer_reorder_interval(spark: SparkSession, folder: str) -> DataFrame:
    return repeats.customer_reorder_interval(load_tables(spark, folder).shop_orders)


def product_repurchase_cycle(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return repeats.product_repurchase_cycle(t.shop_orders, t.order_lines, t.products)


# Customers and rules --------------------------------------------------------


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return customers.customer_segments(t.shop_orders, t.order_lines)


def reorder_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the predictions, and how good they are in the table ``quality`` beside them."""
    t = load_tables(spark, folder)
    out = new_output_folder(spark, "reorder_prediction")
    predictions = write_table(
        customers.reorder_prediction(t.shop_orders, t.order_lines), os.path.join(out, "predictions")
    )
    write_table(customers.prediction_quality(predictions), os.path.join(out, "quality"))
    return predictions


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the recommendations, and how they compare with the latest orders in ``quality`` beside them."""
    t = load_tables(spark, folder)
    out = new_output_folder(spark, "product_recommendations")
    offered = write_table(
        recommendations.product_recommendations(t.shop_orders, t.order_lines, t.products),
        os.path.join(out, "recommendations"),
    )
    quality = recommendations.recommendation_quality(offered, t.shop_orders, t.order_lines, t.products)
    write_table(quality, os.path.join(out, "quality"))
    return offered


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    return rules.basket_rules(load_tables(spark, folder).order_lines)


def purchase_sequences(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return sequences.purchase_sequences(t.shop_orders, t.order_lines)


def time_to_repurchase(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return sequences.time_to_repurchase(t.shop_orders, t.order_lines, t.products, t.departments)


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    return communities.product_communities(load_tables(spark, folder).order_lines)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return cube.sales_cube(t.shop_orders, t.order_lines, t.products, t.departments)


def add_to_customer_sets(shop_orders: DataFrame, table: str | None = None) -> str:
    """Write the customers per weekday and hour of an extract, united with those of ``table``.

    Returns the path of the new table. ``table`` stays as it is, and the orders behind it
    are not read again.
    """
    spark = shop_orders.sparkSession
    sets = reach.customer_sets(shop_orders)
    if table is not None:
        sets = reach.unite_sets(spark.read.parquet(table), sets)
    path = new_output_folder(spark, "customer_sets")
    write_table(sets, path)
    return path


def customer_reach(spark: SparkSession, table: str) -> DataFrame:
    """Customers reached in every window of hours, from a table of :func:`add_to_customer_sets`."""
    return reach.customer_reach(spark.read.parquet(table))


# Audits -------------------------------------------------------------------


def history_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write everything that contradicts a customer's history, and count it per check.

    The failing orders, customers and lines are in the table ``failures``, the counts beside it.
    """
    t = load_tables(spark, folder)
    out = new_output_folder(spark, "history_audit")
    examined = histories.examined_items(t.shop_orders, t.order_lines)
    items = write_table(examined, new_output_folder(spark, "examined_items"))
    write_table(histories.failing_items(items), os.path.join(out, "failures"))
    return write_table(histories.check_counts(items), os.path.join(out, "counts"))


def missing_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.missing_cell_audit(stored_tables(spark, folder))


def gap_missing_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return audits.gap_missing_fraction(load_tables(spark, folder).shop_orders)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.table_profiles(stored_tables(spark, folder))


def duplicate_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_row_audit(stored_tables(spark, folder))


def orphan_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Split order lines into a quarantine of orphans and the valid lines, in one write.

    The table is partitioned by ``valid``; the quarantine is returned, read back.
    """
    t = load_tables(spark, folder)
    out = new_output_folder(spark, "orphan_line_audit")
    flagged = audits.flag_orphan_lines(t.order_lines, t.shop_orders, t.products)
    split = flagged.withColumn("valid", F.col("reason").isNull())
    split.write.mode("errorifexists").partitionBy("valid").parquet(out)
    return spark.read.schema(split.schema).parquet(out).where("NOT valid").drop("valid")


# SQL and the full run -----------------------------------------------------

# An analyst's question for when no text is given: in which aisles do people put what they
# always buy into the cart first, on weekends?
DEFAULT_ANALYST_SQL = """
WITH weekend AS (SELECT DISTINCT order_id FROM {clean_orders} WHERE order_dow IN (0, 6))
SELECT aisle, count_if(reordered = 1) AS repeat_lines,
       avg(add_to_cart_order) FILTER (WHERE reordered = 1) AS repeat_position,
       avg(add_to_cart_order) FILTER (WHERE reordered = 0) AS first_time_position
FROM weekend JOIN {order_lines} USING (order_id) JOIN {product_catalog} USING (product_id)
GROUP BY aisle
"""


def sql_over_frames(spark: SparkSession, text: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Run SQL ``text`` in which each key of ``frames`` names its DataFrame.

    A name stands in the text in braces, as in ``SELECT * FROM {order_lines}``, so views
    of the session are neither needed nor replaced.
    """
    return spark.sql(text, **frames)


def sql_over_tables(spark: SparkSession, folder: str, text: str | None = None) -> DataFrame:
    """Run an analyst's SQL over the five tables, ``clean_orders`` and ``product_catalog``."""
    t = load_tables(spark, folder)
    frames = t.as_dict()
    frames["clean_orders"] = prepare.clean_orders(t.shop_orders)
    frames["product_catalog"] = prepare.product_catalog(t.products, t.aisles, t.departments)
    return sql_over_frames(spark, text or DEFAULT_ANALYST_SQL, frames)


def full_report_run(
    spark: SparkSession, folder: str, out_folder: str | None = None, parallel_writes: int = 4
) -> DataFrame:
    """Load, clean, build the catalog and write every report of the twelve charts.

    Cleaned orders, the catalog and two fact tables (lines per order, and lines per
    product, cart position and reorder flag) are written first, and the reports read
    those; only product pairs need the order lines again. Derived charts (the
    heat map, the trend line) are computed from their written source
    reports, so each expensive step runs once. Independent reports are
    written concurrently. Returns (report, path, row_count) per written table.
    """
    t = load_tables(spark, folder)
    out = out_folder or new_output_folder(spark, "full_report_run")

    def path(name: str) -> str:
        return os.path.join(out, name)

    def write_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            written = pool.map(lambda name: write_table(tables[name], path(name)), tables)
            return dict(zip(tables, written))

    prods, depts = t.products, t.departments
    base = write_all(
        {
            "clean_orders": prepare.clean_orders(t.shop_orders),
            "product_catalog": prepare.product_catalog(prods, t.aisles, depts),
            "basket_facts": prepare.basket_facts(t.order_lines),
            "product_facts": prepare.product_line_counts(t.order_lines, "add_to_cart_order", "reordered"),
        }
    )
    cleaned, per_order, per_product = base["clean_orders"], base["basket_facts"], base["product_facts"]
    independent = write_all(
        {
            "kpi_table": summary.kpi_table(cleaned, per_order, prods, t.aisles, depts),
            "order_feature_correlation": baskets.order_feature_correlation(cleaned, per_order),
            "gap_by_order_size": baskets.gap_by_order_size(cleaned, per_order),
            "gap_outliers_by_size": baskets.gap_outliers_by_size(cleaned, per_order),
            "cart_position_mix": departments.cart_position_mix(per_product, prods, depts),
            "products_per_weekday": orders.products_per_weekday(cleaned, per_order),
            "top_product_pairs": pairs.top_product_pairs(t.order_lines, prods),
            "department_share": departments.department_share(per_product, prods, depts),
            "department_reorder_mix": departments.department_reorder_mix(per_product, prods, depts),
            "users_by_hour": orders.users_by_hour(cleaned),
            "users_by_hour_and_day": orders.users_by_hour_and_day(cleaned),
            "peak_hours_by_day": orders.peak_hours_by_day(cleaned),
            "daily_activity": orders.daily_activity(cleaned),
            "best_seller_by_department": departments.best_seller_by_department(per_product, prods, depts),
            "top_products_by_department": departments.top_products_by_department(
                per_product, prods, t.aisles, depts
            ),
            "department_sales": departments.department_sales(prods, depts, per_product),
        }
    )
    derived = write_all(
        {
            "pair_heatmap": pairs.heatmap_from_top_pairs(independent["top_product_pairs"]),
            "hourly_trend": orders.trend_from_cells(independent["users_by_hour_and_day"]),
        }
    )
    counts = [
        table.agg(
            F.lit(name).alias("report"),
            F.lit(path(name)).alias("path"),
            F.count(F.lit(1)).alias("row_count"),
        )
        for name, table in (base | independent | derived).items()
    ]
    return reduce(DataFrame.unionByName, counts)
