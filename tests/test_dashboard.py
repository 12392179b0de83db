"""The dashboard's sheet and totals, from staged tables and from a published version."""

import pytest
from pyspark.sql import functions as F
from warestar.plans import dashboard
from warestar.plans.dashboard_sql import DASHBOARD_SALES_SHEET_SQL, WAREHOUSE_SALES_CUBE_SQL


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sheet_and_cube_match_sql(spark, small_dir, odd_dir, assert_matches_sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(dashboard.dashboard_sales_sheet(spark, data_dir), DASHBOARD_SALES_SHEET_SQL, data_dir)
    assert_matches_sql(dashboard.warehouse_sales_cube(spark, data_dir), WAREHOUSE_SALES_CUBE_SQL, data_dir)


def test_fact_that_holds_its_orders_needs_no_order_dimension(spark):
    columns = "order_sales_id int, order_date date, ship_date date, ship_mode string, is_returned string, customer_id string, customer_details_id int, product_id string, region_id int, sales int, quantity int, discount_rate_pct int, profit int"
    rows = [(n, None, None, None, "No", customer, address, "P", 101, n, 1, 0, 0) for n, (customer, address) in enumerate([("A", 1), ("A", None), ("B", None), (None, None)])]
    tables = {
        "fact_order_sales": spark.createDataFrame(rows, columns),
        "dim_people": spark.createDataFrame([(101, "East", "M")], "region_id int, region string, regional_manager string"),
        "dim_products": spark.createDataFrame([("P", "c", "s", "b"), ("P", "c", "s", "a")], "product_id string, category string, subcategory string, product_name string"),
        "dim_customers": spark.createDataFrame([("A", "Ann", "Z", "F", "Home"), ("A", "Ann", "Y", "F", "Home")], "customer_id string, first_name string, last_name string, gender string, segment string"),
        "dim_customer_details": spark.createDataFrame([(1, "A", "X", "Town", "S", 5, 101)], "customer_details_id int, customer_id string, country string, city string, state string, postal_code int, region_id int"),
    }
    got = dashboard.sales_sheet(tables).orderBy("order_sales_id").select("last_name", "city", "product_name", "region").collect()
    assert [tuple(r) for r in got] == [("Y", "Town", "a", "East"), ("Y", None, "a", "East"), (None, None, "a", "East"), (None, None, "a", "East")]
