"""The warehouse build against its plain-SQL statement, on the small tables and the odd rows."""

import pytest
from pyspark.sql import functions as F

from test_plans import physical_plan
from warestar.functions.keys import packed_text, unpacked_text
from warestar.plans import warehouse as w
from warestar.plans import warehouse_sql as q
from warestar.session import stored
from warestar.sources.tables import ORDER_EXPORT, REGION_MANAGERS, RETURN_EXPORT

CASES = [
    (w.build_dim_people, q.DIM_PEOPLE_SQL, False),
    (w.build_dim_products, q.DIM_PRODUCTS_SQL, False),
    (w.repair_product_ids, q.REPAIRED_PRODUCT_IDS_SQL, False),
    (w.build_dim_customers, q.DIM_CUSTOMERS_SQL, False),
    (w.build_dim_customer_details, q.DIM_CUSTOMER_DETAILS_SQL, False),
    (w.build_order_lines, q.ORDER_LINES_SQL, False),
    (w.build_dim_orders, q.DIM_ORDERS_SQL, False),
    (w.build_order_returns, q.ORDER_RETURNS_SQL, False),
    (w.build_orders_with_return_flag, q.ORDERS_WITH_RETURN_FLAG_SQL, False),
    (w.build_fact_order_sales, q.FACT_ORDER_SALES_SQL, False),
    (w.build_fact_order_sales_null_safe, q.FACT_ORDER_SALES_NULL_SAFE_SQL, False),
    (w.split_customer_names, q.SPLIT_CUSTOMER_NAMES_SQL, False),
    (w.orders_per_region, q.ORDERS_PER_REGION_SQL, True),
    (w.fact_rows_per_region, q.FACT_ROWS_PER_REGION_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_build_matches_sql(spark, small_dir, odd_dir, assert_matches_sql, job, sql, ordered, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), sql, data_dir, ordered=ordered)


def test_key_checks_move_guids_in_half_the_space(spark):
    guid = "0123ABCD-4567-89EF-0123-456789ABCDEF"
    texts = [guid, guid.lower(), guid + "\n", guid.replace("-", ""), "", "é", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed_text(F.col("t")).alias("p"))
    got = rows.select("t", F.octet_length("p").alias("size"), unpacked_text(F.col("p")).alias("back")).collect()
    assert [r.back for r in got] == texts and got[0].size == 17
    assert rows.select("p").distinct().count() == len(texts)


def test_lines_move_once_for_the_fact(spark):
    line = {"row_id": 1, "order_id": "O1", "ship_mode": "Air", "customer_id": "C1", "country": "X", "postal_code": 5, "region": "East", "product_id": "P1", "product_name": "Pen"}
    lines = spark.createDataFrame([line, line | {"row_id": 2, "customer_id": None}], ORDER_EXPORT)
    returns = spark.createDataFrame([("Yes", "O1")], RETURN_EXPORT)
    wh = w.build_from_frames(lines, returns, spark.createDataFrame([("M", "East")], REGION_MANAGERS))
    assert sorted((r.customer_id or "", r.returned) for r in wh.order_lines.collect()) == [("", "Yes"), ("C1", "Yes")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moves = [step for step in physical_plan(wh.fact_rows()).splitlines() if "Exchange hashpartitioning" in step]
        # The other shuffle is that of the numbers of addresses, a row per partition.
        assert len([step for step in moves if "_ws_part" not in step]) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_returns_are_numbered_from_rows_stored_once_as_bytes(spark, monkeypatch):
    held = []
    monkeypatch.setattr(w, "stored", lambda df, label: held.append(dict(df.dtypes)) or stored(df, label))
    a, b = "0123ABCD-4567-89EF-0123-456789ABCDEF", "F123ABCD-4567-89EF-0123-456789ABCDEF"
    pairs = spark.createDataFrame([(b, "Yes"), (a, "Yes"), (a, None), (a, "Yes")], "order_id string, returned string")
    got = sorted(map(tuple, w.numbered_returns(pairs).collect()))
    assert got == [(30001, a, "No"), (30002, a, "Yes"), (30003, b, "Yes")]
    assert [types["guid"] for types in held] == ["binary"]
