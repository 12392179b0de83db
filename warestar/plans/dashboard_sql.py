"""Plain-SQL statements of the dashboard's sheet and totals, used to check the Spark jobs."""

from __future__ import annotations

from warestar.plans.warehouse_sql import WAREHOUSE_BUILD_SQL

_SHEET = """,
first_customers AS (
    SELECT * FROM dim_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, gender NULLS FIRST, segment NULLS FIRST) = 1
),
first_products AS (
    SELECT * FROM dim_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST) = 1
),
sheet AS (
    SELECT f.order_sales_id, f.order_id, o.order_date, o.ship_date, o.ship_mode, o.is_returned, o.customer_id, c.first_name, c.last_name, c.gender, c.segment,
           d.country, d.city, d.state, d.postal_code, pe.region, pe.regional_manager, f.product_id, p.category, p.subcategory, p.product_name,
           f.sales, f.quantity, f.discount_rate_pct, f.profit
    FROM fact_order_sales f
    LEFT JOIN orders_with_return_flag o ON o.order_id = f.order_id
    LEFT JOIN first_customers c ON c.customer_id = o.customer_id
    LEFT JOIN dim_customer_details d ON d.customer_details_id = o.customer_details_id
    LEFT JOIN dim_people pe ON pe.region_id = f.region_id
    LEFT JOIN first_products p ON p.product_id = f.product_id
)
"""

DASHBOARD_SALES_SHEET_SQL = WAREHOUSE_BUILD_SQL + _SHEET + "SELECT * FROM sheet"

WAREHOUSE_SALES_CUBE_SQL = WAREHOUSE_BUILD_SQL + _SHEET + """
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END, CASE WHEN grouping(region) = 0 THEN 'region' END,
                      CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(segment) = 0 THEN 'segment' END) AS grouped_by,
       order_year, region, category, segment, sum(sales) AS total_sales, sum(profit) AS total_profit, sum(quantity) AS total_quantity,
       count(DISTINCT order_id) AS order_count, count(DISTINCT order_id) FILTER (WHERE is_returned <> 'No') AS returned_orders,
       CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END AS margin
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year FROM sheet)
GROUP BY CUBE (order_year, region, category, segment)
"""
