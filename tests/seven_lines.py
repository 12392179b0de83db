"""A made-up export of seven order lines, small enough to build its warehouse by hand."""

import datetime as dt
from decimal import Decimal as D

from warestar.sources.tables import ORDER_EXPORT

DAY = {"O1": dt.date(2017, 1, 1), "O2": dt.date(2017, 1, 1), "O3": dt.date(2017, 2, 1), "O4": dt.date(2017, 3, 1), "O5": dt.date(2017, 4, 1)}
LINES = [
    (1, "O1", "C1", "Ann Lee", 10001, "East", "AAA-XX-10000001", "Alpha", "10.005", 1, "0.285", "-2.675"),
    (2, "O1", "C1", "Ann Lee", 10001, "East", "AAA-XX-10000001", "Alpha", "10.005", 1, "0.285", "-2.675"),
    (3, "O1", "C1", "Ann Lee", 10001, "East", "AAA-XX-10000001", "Beta", "20", 2, "0", "5"),
    (4, "O2", "C1", "Ann Lee", 10001, "East", "AAA-XX-10000001", "Alpha", "30", 3, "0.2", "6"),
    (5, "O3", "C2", "Bo van Dyk", 90001, "West", "BBB-XX-10000002", "Gamma", "40", 4, "0.1", "8"),
    (6, "O4", "C2", "Bo van Dyk", 90001, "West", "BBB-XX-10000003", "Gamma", "50", 5, "0", "10"),
    (7, "O5", "C3", "Cy-Ray", None, "West", "BBB-XX-10000002", "Gamma", "60", 6, "0", "12"),
]
CITY = {"C1": "Eastham", "C2": "Westby", "C3": "Westby"}
CATEGORY = {"AAA": ("Alpha goods", "Sub A"), "BBB": ("Beta goods", "Sub B")}


def seven_lines(spark):
    """Order lines, returns, people, labels and (no) name fixes."""
    rows = []
    for row_id, order, cust, name, postal, region, pid, pname, sales, qty, disc, profit in LINES:
        cat, sub = CATEGORY[pid[:3]]
        rows.append((row_id, order, DAY[order], DAY[order], "Ground", cust, name, "Consumer", "Country", CITY[cust],
                     "State", postal, region, pid, cat, sub, pname, D(sales), qty, D(disc), D(profit)))
    orders = spark.createDataFrame(rows, ORDER_EXPORT)
    returns = spark.createDataFrame([("Yes", "O1"), ("Yes", "O1"), ("Yes", "O5")], "returned string, order_id string")
    people = spark.createDataFrame([("Manager E", "East"), ("Manager W", "West")], "regional_manager string, region string")
    labels = spark.createDataFrame(
        [("C1", None, None, "Female"), ("C2", None, None, "Male"), ("C3", None, None, "Unknown")],
        "customer_id string, first_name string, last_name string, gender_label string",
    )
    patches = spark.createDataFrame([], "patch_id long, customer_id string, first_name string, last_name string, patched_at timestamp")
    return orders, returns, people, labels, patches
