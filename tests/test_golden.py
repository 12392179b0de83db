"""A seven-line warehouse build worked out by hand (all rows are made up for the test)."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from seven_lines import seven_lines
from warestar.plans.checks import warehouse_tables
from warestar.plans.warehouse import build_from_frames


@pytest.fixture(scope="module")
def inputs(spark):
    return seven_lines(spark)


@pytest.fixture(scope="module")
def tables(inputs):
    wh = build_from_frames(*inputs)
    return wh, warehouse_tables(wh)


def test_dimensions(tables):
    _, t = tables
    assert {(r.region, r.region_id) for r in t["dim_people"].collect()} == {("East", 101), ("West", 102)}
    assert {(r.product_name, r.product_id) for r in t["dim_products"].collect()} == {
        ("Alpha", "AAA-XX-10000001"), ("Beta", "AAA-XX-11000001"), ("Gamma", "BBB-XX-10000002"),
    }
    assert {(r.first_name, r.last_name) for r in t["dim_customers"].collect()} == {("Ann", "Lee"), ("Bo", "van Dyk"), ("Cy-Ray", None)}
    assert {(r.customer_id, r.customer_details_id) for r in t["dim_customer_details"].collect()} == {("C1", 2000), ("C2", 2001), ("C3", 2002)}


def test_orders_and_returns(tables):
    wh, t = tables
    lines = wh.order_lines.collect()
    assert len(lines) == 6 and sum(r.customer_details_id is None for r in lines) == 1
    orders = t["dim_orders"].collect()
    assert len(orders) == 5
    by_region = {}
    for r in orders:
        by_region[r.region_id] = by_region.get(r.region_id, 0) + 1
    assert by_region == {101: 2, 102: 2, None: 1}
    flags = {(r.product_id, r.order_date, r.is_returned) for r in orders}
    assert ("AAA-XX-10000001", dt.date(2017, 1, 1), "Yes") in flags and ("AAA-XX-11000001", dt.date(2017, 1, 1), "Yes") in flags
    assert sum(r.is_returned == "No" for r in orders) == 3
    returns = t["order_returns"].collect()
    assert len(returns) == 6 and sorted(r.return_id for r in returns) == list(range(30001, 30007))
    joined = t["dim_orders"].join(t["order_returns"], "order_id")
    matches = [r.returned == r.is_returned for r in joined.collect()]
    assert (matches.count(True), matches.count(False)) == (5, 1)


def test_fact(tables):
    _, t = tables
    fact = t["fact_order_sales"].collect()
    assert len(fact) == 6
    assert sorted(r.order_sales_id for r in fact) == list(range(4000001, 4000007))
    assert (D("10.0100"), 1, 29, D("-2.6800")) in {(r.sales, r.quantity, r.discount_rate_pct, r.profit) for r in fact}
    assert sum(r.sales is None for r in fact) == 1
    by_region = {}
    for r in fact:
        by_region[r.region_id] = by_region.get(r.region_id, 0) + 1
    assert by_region == {101: 3, 102: 2, None: 1}
    assert t["fact_order_sales"].agg(F.sum("sales")).first()[0] == D("150.0100")


def test_null_safe_keeps_measures_and_flag(inputs):
    wh = build_from_frames(*inputs, null_safe=True)
    fact = wh.fact_order_sales()
    assert fact.agg(F.sum("sales")).first()[0] == D("210.0100")
    orders = {r.order_date: r for r in wh.orders_with_return_flag().collect() if r.customer_details_id is None}
    assert orders[dt.date(2017, 4, 1)].is_returned == "Yes"
    # The order's region still comes from its address row, and it has none.
    assert orders[dt.date(2017, 4, 1)].region_id is None
