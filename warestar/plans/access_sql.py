"""Plain-SQL statements of the access jobs, used to check the Spark jobs."""

from warestar.plans.warehouse_sql import WAREHOUSE_BUILD_SQL

PRIVILEGES_CTE = """
WITH roles AS (SELECT DISTINCT role_name FROM role_members),
held AS (
  SELECT m.user_name, g.grant_scope, g.object_name, g.privilege
  FROM access_grants g JOIN role_members m ON m.role_name = g.principal
  UNION ALL
  SELECT g.principal, g.grant_scope, g.object_name, g.privilege
  FROM access_grants g WHERE g.principal NOT IN (SELECT role_name FROM roles)
),
privileges AS (
  SELECT DISTINCT user_name, table_name, privilege FROM (
    SELECT user_name, object_name AS table_name, privilege FROM held WHERE grant_scope = 'table'
    UNION ALL
    SELECT h.user_name, c.table_name, h.privilege FROM held h JOIN catalog_tables c ON c.schema_name = h.object_name
    WHERE h.grant_scope = 'schema')
),
audit AS (
  SELECT r.request_id, r.user_name, r.table_name, r.privilege, r.requested_at, r.record_key, r.column_name, r.new_value,
         EXISTS (SELECT 1 FROM privileges p WHERE p.user_name = r.user_name AND p.table_name = r.table_name
                 AND upper(p.privilege) = upper(r.privilege)) AS allowed
  FROM change_requests r
),
changes AS (
  SELECT table_name, record_key, column_name, new_value, request_id, requested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, record_key, column_name
                                 ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM audit WHERE allowed AND upper(privilege) = 'UPDATE'))
  WHERE rn = 1
)
"""

EFFECTIVE_PRIVILEGES_SQL = PRIVILEGES_CTE + "SELECT * FROM privileges"

AUDIT_ACCESS_SQL = PRIVILEGES_CTE + "SELECT request_id, user_name, table_name, privilege, allowed FROM audit"

AUTHORIZED_CHANGE_SET_SQL = PRIVILEGES_CTE + "SELECT * FROM changes"

DENIED_REQUESTS_BY_USER_SQL = PRIVILEGES_CTE + """
SELECT user_name, count(DISTINCT request_id) AS request_count,
       count(DISTINCT CASE WHEN NOT allowed THEN request_id END) AS denied_count,
       CAST(count(DISTINCT CASE WHEN NOT allowed THEN request_id END) AS DOUBLE)
         / CAST(count(DISTINCT request_id) AS DOUBLE) AS denied_share
FROM audit GROUP BY user_name
"""

PRIVILEGE_MATRIX_SQL = PRIVILEGES_CTE + """
SELECT table_name, privilege, count(DISTINCT user_name) AS user_count FROM privileges GROUP BY 1, 2
"""

ORPHAN_GRANTS_SQL = """
SELECT grant_id, principal, object_name, problem FROM (
  SELECT g.grant_id, g.principal, g.object_name,
    CASE
      WHEN g.principal NOT IN (SELECT role_name FROM role_members UNION SELECT user_name FROM role_members)
        THEN 'unknown_principal'
      WHEN g.grant_scope = 'table' AND g.object_name NOT IN (SELECT table_name FROM catalog_tables) THEN 'unknown_object'
      WHEN g.grant_scope = 'schema' AND g.object_name NOT IN (SELECT schema_name FROM catalog_tables) THEN 'unknown_object'
      WHEN EXISTS (SELECT 1 FROM access_grants e WHERE e.principal = g.principal AND e.grant_scope = g.grant_scope
                   AND e.object_name = g.object_name AND e.privilege = g.privilege AND e.grant_id < g.grant_id)
        THEN 'duplicate'
    END AS problem
  FROM access_grants g)
WHERE problem IS NOT NULL
"""

APPLY_AUTHORIZED_CHANGES_SQL = (
    WAREHOUSE_BUILD_SQL
    + ",\n"
    + PRIVILEGES_CTE.replace("WITH roles", "roles", 1)
    + """
SELECT p.product_id, p.category, p.subcategory,
       CASE WHEN c.record_key IS NOT NULL THEN c.new_value ELSE p.product_name END AS product_name,
       c.record_key IS NOT NULL AS changed
FROM dim_products p
LEFT JOIN (SELECT * FROM changes WHERE table_name = 'dim_products' AND column_name = 'product_name') c
  ON c.record_key = p.product_id
"""
)
