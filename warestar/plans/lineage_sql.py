"""Plain-SQL statement of the line tracing, used to check the Spark job."""

from __future__ import annotations

from warestar.plans.warehouse_sql import WAREHOUSE_BUILD_SQL

TRACE_STAGED_LINES_SQL = WAREHOUSE_BUILD_SQL + """,
staged AS (SELECT DISTINCT * FROM order_export),
held AS (
    SELECT DISTINCT s.row_id, f.order_sales_id
    FROM staged s
    JOIN dim_products p ON p.product_name = s.product_name
    JOIN dim_customer_details d ON d.customer_id = s.customer_id AND d.postal_code = s.postal_code
    JOIN dim_orders o ON o.order_date = s.order_date AND o.ship_date = s.ship_date AND o.ship_mode = s.ship_mode AND o.customer_id = s.customer_id
                     AND o.product_id = p.product_id AND o.customer_details_id = d.customer_details_id
    JOIN fact_order_sales f ON f.order_id = o.order_id
     AND f.sales IS NOT DISTINCT FROM CAST(round(s.sales, 2) AS DECIMAL(19,4)) AND f.quantity IS NOT DISTINCT FROM s.quantity
     AND f.discount_rate_pct IS NOT DISTINCT FROM CAST(round(s.discount * 100, 0) AS INTEGER) AND f.profit IS NOT DISTINCT FROM CAST(round(s.profit, 2) AS DECIMAL(19,4))
),
crowd AS (SELECT order_sales_id, count(*) AS n FROM held GROUP BY 1)
SELECT l.row_id, count(h.order_sales_id) AS fact_rows,
       CASE WHEN count(h.order_sales_id) = 0 THEN 'lost' WHEN count(h.order_sales_id) > 1 THEN 'doubled' WHEN max(c.n) > 1 THEN 'merged' ELSE 'kept' END AS fate
FROM (SELECT DISTINCT row_id FROM order_export) l LEFT JOIN held h USING (row_id) LEFT JOIN crowd c USING (order_sales_id)
GROUP BY l.row_id
"""
