"""The repaired warehouse: whole lines, keys that hold, and product IDs of their own."""
from decimal import ROUND_HALF_UP, Decimal as D

import pytest
from warestar.plans.warehouse import assign_unique_product_ids, build_dim_products, named_products
from warestar.sources.tables import read_table


def fold(text):
    return text if text is None else text.rstrip(" ").lower()


def rounded(value, places):
    return value if value is None else value.quantize(D(places), ROUND_HALF_UP)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_products_get_ids_of_their_own(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    rows = assign_unique_product_ids(spark, data_dir).collect()
    exported = {r.product_id for r in read_table(spark, data_dir, "order_export").select("product_id").distinct().collect()}
    first = {r.product_name for r in named_products(read_table(spark, data_dir, "order_export")).where("id_rank = 1").collect()}
    assert len({r.product_id for r in rows}) == len(rows) == build_dim_products(spark, data_dir).count()
    for r in rows:
        if r.product_name in first:
            assert r.product_id == r.exported_id
        else:
            assert r.product_id not in exported and r.product_id[:7] == r.exported_id[:7]
            assert r.product_id[7:].isdigit() and len(r.product_id) <= 25
