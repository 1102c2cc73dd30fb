"""How CSV extracts are read. The rows are made up."""

from __future__ import annotations

from cartlens.sources.csv import read_table_csv


def test_a_large_orders_file_is_read_by_many_tasks(spark, tmp_path):
    header = "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order\n"
    path = tmp_path / "shop_orders.csv"
    path.write_text(header + "".join(f"{i},{i // 9},prior,{i % 9},1,12,\n" for i in range(200_000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 20))
    try:
        orders = read_table_csv(spark, str(path), "shop_orders")
        assert orders.rdd.getNumPartitions() >= 5
        assert orders.count() == orders.select("order_id").distinct().count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_line_breaks_in_names_are_kept(spark, tmp_path):
    path = tmp_path / "products.csv"
    path.write_text('product_id,product_name,aisle_id,department_id\n1,"two\nlines",2,3\n2,plain,2,3\n')
    assert [r.product_name for r in read_table_csv(spark, str(path), "products").orderBy("product_id").collect()] == ["two\nlines", "plain"]
