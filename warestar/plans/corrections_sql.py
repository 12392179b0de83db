"""Plain-SQL statement of the values that late corrections change, used to check the Spark job."""

from __future__ import annotations

from warestar.plans.warehouse_sql import WAREHOUSE_BUILD_SQL

LATE_CORRECTIONS_SQL = WAREHOUSE_BUILD_SQL + """
SELECT 'dim_orders' AS table_name, order_id AS record_key, 'is_returned' AS column_name, 'No' AS old_value, is_returned AS new_value
FROM orders_with_return_flag WHERE is_returned <> 'No'
UNION
SELECT 'dim_customers', s.customer_id, v.column_name, v.old_value, v.new_value
FROM split_customers s
JOIN name_labels l ON l.customer_id = s.customer_id
JOIN winning_patches p ON p.customer_id = s.customer_id
CROSS JOIN LATERAL (VALUES ('first_name', s.first_name, p.first_name), ('last_name', s.last_name, p.last_name)) v(column_name, old_value, new_value)
WHERE v.old_value IS DISTINCT FROM v.new_value
"""
