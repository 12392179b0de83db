"""Products ordered together and customer versions: SQL, large orders and the forecast's held-out months."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from warestar.plans import baskets, customer_history, models
from warestar.plans.reports_sql import CUSTOMER_VERSION_HISTORY_SQL, PRODUCTS_BOUGHT_TOGETHER_SQL
from warestar.sources.tables import read_table


@pytest.mark.parametrize("which", ["small", "odd"])
def test_pairs_and_versions_match_sql(spark, small_dir, odd_dir, assert_matches_sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(baskets.products_bought_together(spark, data_dir), PRODUCTS_BOUGHT_TOGETHER_SQL, data_dir)
    assert_matches_sql(customer_history.customer_version_history(spark, data_dir), CUSTOMER_VERSION_HISTORY_SQL, data_dir)


def test_large_orders_are_cut_into_parts(spark):
    """A made-up order of 60 products next to small ones, in parts of about 8."""
    orders = {1: range(60), 2: range(5), 3: [3], 4: range(55, 63)}
    rows = [(o, f"p{i:02}") for o, own in orders.items() for i in own]
    want = Counter(p for own in orders.values() for p in combinations([f"p{i:02}" for i in own], 2))
    frame = spark.createDataFrame(rows + rows[:9], "order_id int, product_id string")
    got = baskets.pair_lift(frame, part_products=8)
    assert {(r.product_a, r.product_b): r.order_count for r in got.collect()} == want
    lift = {(r.product_a, r.product_b): r.lift for r in got.collect()}
    assert lift["p00", "p01"] == pytest.approx(2 * 4 / (2 * 2)) and lift["p10", "p20"] == pytest.approx(4)


def totals(rows):
    return sum(abs(r.forecast_sales - float(r.actual_sales)) for r in rows)


def test_backtest_beats_the_bar_and_sees_no_held_out_sales(spark, data_root):
    orders = read_table(spark, f"{data_root}/sf0.01", "order_export")
    rows = models.held_out_months(orders).collect()
    months = sorted({r.month_start for r in rows})
    assert len(months) == 6 and len(rows) == 6 * orders.select("category").distinct().count()
    year_before = orders.select("row_id", "category", "order_date", "sales").distinct().groupBy("category", F.add_months(F.trunc("order_date", "month"), 12).alias("m")).agg(F.sum("sales").alias("s"))
    naive = {(r.category, r.m): float(r.s or 0) for r in year_before.collect()}
    assert totals(rows) <= 1.2 * sum(abs(naive.get((r.category, r.month_start), 0.0) - float(r.actual_sales)) for r in rows)
    changed = orders.withColumn("sales", F.when(F.col("order_date") >= months[0], F.col("sales") * 3).otherwise(F.col("sales")).cast("decimal(19,4)"))
    again = models.held_out_months(changed).collect()
    assert {(r.category, r.month_start): r.forecast_sales for r in again} == {(r.category, r.month_start): r.forecast_sales for r in rows}
    for r in rows:
        own = [x for x in rows if x.category == r.category]
        assert r.category_error == pytest.approx(totals(own) / float(sum(x.actual_sales for x in own)))


def test_backtest_of_odd_categories(spark):
    """Made-up lines: a category without a name, one that stopped selling, and one that is new."""
    day = lambda m: dt.date(2016 + m // 12, m % 12 + 1, 3)
    rows = [(i, None, day(i), 10) for i in range(24)] + [(100 + i, "old", day(i), 5) for i in range(12)] + [(200, "new", day(22), 7), (201, "new", day(23), None)]
    got = models.held_out_months(spark.createDataFrame(rows, "row_id long, category string, order_date date, sales int").withColumn("sales", F.col("sales").cast("decimal(19,4)"))).collect()
    assert len(got) == 18
    by = {(r.category, r.month_start): r for r in got}
    assert by[None, dt.date(2017, 7, 1)].forecast_sales == pytest.approx(10, rel=0.05)
    assert all(r.actual_sales == 0 and r.category_error is None for r in got if r.category == "old")
    assert all(r.forecast_sales == 0 for r in got if r.category == "new") and by["new", dt.date(2017, 11, 1)].actual_sales == 7
