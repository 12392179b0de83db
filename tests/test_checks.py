"""Key checks and reconciliations against their plain-SQL statements."""

import pytest

from warestar.plans import checks as c
from warestar.plans import warehouse_sql as q
from warestar.session import stored

CASES = [
    (c.check_primary_keys, q.CHECK_PRIMARY_KEYS_SQL),
    (c.check_foreign_keys, q.CHECK_FOREIGN_KEYS_SQL),
    (c.reconcile_return_flag, q.RECONCILE_RETURN_FLAG_SQL),
    (c.migration_sales_totals, q.MIGRATION_SALES_TOTALS_SQL),
    (c.order_key_null_parts, q.ORDER_KEY_NULL_PARTS_SQL),
    (c.orders_sharing_order_key, q.ORDERS_SHARING_ORDER_KEY_SQL),
    (c.customers_missing_last_name, q.CUSTOMERS_MISSING_LAST_NAME_SQL),
    (c.star_sales_by_category_region, q.STAR_SALES_BY_CATEGORY_REGION_SQL),
    (c.migration_sales_by_region, q.MIGRATION_SALES_BY_REGION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_check_matches_sql(spark, small_dir, odd_dir, assert_matches_sql, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_star_sales_add_up_to_the_fact(spark, data_root):
    from pyspark.sql import functions as F

    data_dir = f"{data_root}/sf0.1"
    grouped = c.star_sales_by_category_region(spark, data_dir).agg(F.sum("total_sales"), F.sum("fact_rows")).first()
    fact = c.migration_sales_totals(spark, data_dir).collect()
    assert any(grouped[0] in r and grouped[1] in r for r in map(tuple, fact))


def test_foreign_keys_are_read_from_rows_that_are_stored_already(spark, small_dir, monkeypatch):
    held = []
    monkeypatch.setattr(c, "stored", lambda df, label: held.append(df.columns) or stored(df, label))
    c.check_foreign_keys(spark, small_dir)
    assert held == [["customer_id"]]
