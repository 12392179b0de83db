"""Access jobs against their plain-SQL statements, plus the hand-counted grant fixture."""

import pytest

from warestar.plans import access as a
from warestar.plans import access_sql as q

CASES = [
    (a.effective_privileges, q.EFFECTIVE_PRIVILEGES_SQL),
    (a.audit_access, q.AUDIT_ACCESS_SQL),
    (a.authorized_change_set, q.AUTHORIZED_CHANGE_SET_SQL),
    (a.apply_authorized_changes, q.APPLY_AUTHORIZED_CHANGES_SQL),
    (a.denied_requests_by_user, q.DENIED_REQUESTS_BY_USER_SQL),
    (a.privilege_matrix, q.PRIVILEGE_MATRIX_SQL),
    (a.orphan_grants, q.ORPHAN_GRANTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_access_matches_sql(spark, small_dir, odd_dir, assert_matches_sql, job, sql, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


FINAL_TABLES = ["dim_customer_details", "dim_customers", "dim_orders", "dim_products", "fact_order_sales", "dim_people"]


def test_grant_fixture_counts(spark, small_dir):
    rights = a.effective_privileges(spark, small_dir).where("table_name in ('" + "','".join(FINAL_TABLES) + "')")
    reads = rights.where("privilege = 'SELECT'").count()
    # 84 reads and 64 writes for five roles of four users, plus two reads (products and the
    # fact) that support_2 gains as a member of the sales role as well.
    assert (reads, rights.count() - reads) == (84 + 2, 64)


def test_finance_user_cannot_rename_products(spark):
    members = spark.createDataFrame([("finance_4", "finance")], "user_name string, role_name string")
    grants = spark.createDataFrame(
        [(1, "finance", "table", "dim_products", "SELECT")],
        "grant_id long, principal string, grant_scope string, object_name string, privilege string",
    )
    catalog = spark.createDataFrame([("dw", "dim_products")], "schema_name string, table_name string")
    requests = spark.createDataFrame(
        [(1, "finance_4", "dim_products", "UPDATE"), (2, "finance_4", "dim_products", "select")],
        "request_id long, user_name string, table_name string, privilege string",
    )
    rights = a.resolve_privileges(members, grants, catalog)
    verdicts = {r.request_id: r.allowed for r in a.judge_requests(requests, rights).collect()}
    assert verdicts == {1: False, 2: True}
