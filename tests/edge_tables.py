"""A hand-made shop with the cases the generated tables lack.

All rows are made up for the tests. Department 4 (bulk) has no products;
products 2 and 4 share a name; product 3's name needs quote handling;
product 5 is never sold; product 6 refers to an aisle and a department that
do not exist. Order 100 has no gap, 104 an empty evaluation set, 105 a
missing one, 106 no lines. Order 102 lists product 4 twice and order 104
names product 7, which is not in the catalogue.
"""

from __future__ import annotations

import os
from types import SimpleNamespace

from pyspark.sql import SparkSession

from cartlens.sources.csv import read_table_csv


CSV_FILES = {
    "departments": """department_id,department
1,"produce"
2,"dairy"
3,"pets"
4,"bulk"
""",
    "aisles": """aisle_id,aisle
10,"fruit"
20,"milk"
30,"pet food"
""",
    "products": """product_id,product_name,aisle_id,department_id
1,"Banana",10,1
2,"Apple",10,1
3,"Milk ""Fresh"", 2%",20,2
4,"Apple",10,1
5,"Kibble",30,3
6,"Mystery",99,9
""",
    "shop_orders": """order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order
100,1,"prior",1,0,08,NA
101,1,"train",2,0,00,7.0
102,2,"train",2,0,12,30.0
103,2,"train",3,6,23,0.0
104,3,"",2,3,11,14.0
105,3,NA,3,3,13,5.0
106,4,"test",2,0,12,3.0
""",
    "order_lines": """order_id,product_id,add_to_cart_order,reordered
100,1,1,0
100,2,2,0
101,1,1,1
101,2,2,1
101,3,3,1
102,1,1,0
102,4,2,0
102,4,3,1
103,3,1,1
103,6,2,0
104,7,1,0
""",
}


def edge_tables(spark: SparkSession, folder: str) -> SimpleNamespace:
    """Write the CSV files into ``folder`` and read them back with the library's reader."""
    frames = {}
    for name, text in CSV_FILES.items():
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        frames[name] = read_table_csv(spark, path, name)
    return SimpleNamespace(**frames)
