"""Profiling queries against their plain-SQL statements."""

import pytest
from pyspark.sql import functions as F

from seven_lines import seven_lines
from warestar.plans import profiling as p
from warestar.plans import profiling_sql as q

CASES = [
    (p.product_id_conflicts, q.PRODUCT_ID_CONFLICTS_SQL),
    (p.product_name_conflicts, q.PRODUCT_NAME_CONFLICTS_SQL),
    (p.customer_attribute_conflicts, q.CUSTOMER_ATTRIBUTE_CONFLICTS_SQL),
    (p.address_conflicts, q.ADDRESS_CONFLICTS_SQL),
    (p.label_file_conflicts, q.LABEL_FILE_CONFLICTS_SQL),
    (p.unlabeled_customers, q.UNLABELED_CUSTOMERS_SQL),
    (p.unmatched_regions, q.UNMATCHED_REGIONS_SQL),
    (p.returns_without_orders, q.RETURNS_WITHOUT_ORDERS_SQL),
    (p.case_variant_ids, q.CASE_VARIANT_IDS_SQL),
    (p.repeated_export_rows, q.REPEATED_EXPORT_ROWS_SQL),
    (p.ship_date_anomalies, q.SHIP_DATE_ANOMALIES_SQL),
    (p.conform_order_export, q.CONFORM_ORDER_EXPORT_SQL),
    (p.latest_customer_patches, q.LATEST_CUSTOMER_PATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_profile_matches_sql(spark, small_dir, odd_dir, assert_matches_sql, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_profiles_find_planted_conflicts(spark, small_dir):
    assert p.product_id_conflicts(spark, small_dir).count() > 0
    assert p.product_name_conflicts(spark, small_dir).count() > 0
    assert p.repeated_export_rows(spark, small_dir).count() > 0


def test_only_lines_of_repeated_ids_are_compared_whole(spark, tmp_path, capsys):
    lines = seven_lines(spark)[0]
    changed = lines.where("row_id = 2").withColumn("city", F.lit("Elsewhere"))
    lines.unionByName(lines.where("row_id < 3")).unionByName(changed).write.parquet(f"{tmp_path}/order_export.parquet")
    found = p.repeated_export_rows(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(1, 2, True), (2, 3, False)}
    found.explain()
    assert "Join" in capsys.readouterr().out
