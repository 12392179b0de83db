"""Plain-SQL statements of the warehouse queries, used to check the Spark jobs.

Each constant is a complete query over the staged tables registered as views under their
own names. The build chain lives in ``warehouse_build.sql``; a constant adds its final SELECT.
"""

from __future__ import annotations

from pathlib import Path

WAREHOUSE_BUILD_SQL = (Path(__file__).with_name("warehouse_build.sql")).read_text()


def _over_build(select: str) -> str:
    return WAREHOUSE_BUILD_SQL + "\n" + select


DIM_PEOPLE_SQL = _over_build("SELECT region_id, region, regional_manager FROM dim_people")
DIM_PRODUCTS_SQL = _over_build("SELECT product_id, category, subcategory, product_name FROM dim_products")
REPAIRED_PRODUCT_IDS_SQL = _over_build(
    "SELECT product_id, category, subcategory, product_name, id_rank, name_rank, repaired_id FROM repaired_products"
)
DIM_CUSTOMERS_SQL = _over_build("SELECT customer_id, first_name, last_name, gender, segment FROM dim_customers")
DIM_CUSTOMER_DETAILS_SQL = _over_build(
    "SELECT customer_details_id, customer_id, country, city, state, postal_code, region_id FROM dim_customer_details"
)
ORDER_LINES_SQL = _over_build("SELECT * FROM order_lines")
DIM_ORDERS_SQL = _over_build("SELECT * FROM dim_orders")
ORDER_RETURNS_SQL = _over_build("SELECT return_id, order_id, returned FROM order_returns")
ORDERS_WITH_RETURN_FLAG_SQL = _over_build("SELECT * FROM orders_with_return_flag")
FACT_ORDER_SALES_SQL = _over_build("SELECT * FROM fact_order_sales")
FACT_ORDER_SALES_NULL_SAFE_SQL = _over_build("SELECT * FROM fact_order_sales_null_safe")
ORDERS_PER_REGION_SQL = _over_build(
    "SELECT region_id, count(*) AS order_count FROM dim_orders GROUP BY region_id "
    "ORDER BY order_count DESC, region_id ASC NULLS FIRST"
)
FACT_ROWS_PER_REGION_SQL = _over_build(
    "SELECT region_id, count(*) AS fact_count FROM fact_order_sales GROUP BY region_id "
    "ORDER BY fact_count DESC, region_id ASC NULLS FIRST"
)
SPLIT_CUSTOMER_NAMES_SQL = """
SELECT customer_name,
       CASE WHEN strpos(t, ' ') > 0 THEN substring(t, 1, strpos(t, ' ') - 1) ELSE t END AS first_name,
       CASE WHEN strpos(t, ' ') > 0 THEN substring(t, strpos(t, ' ') + 1) END AS last_name
FROM (SELECT DISTINCT customer_name, trim(customer_name, ' ') AS t FROM order_export WHERE customer_name IS NOT NULL)
"""

_PK = [
    ("dim_people", "region_id", "dim_people"),
    ("dim_products", "product_id", "dim_products"),
    ("dim_customers", "customer_id", "dim_customers"),
    ("dim_customer_details", "customer_details_id", "dim_customer_details"),
    ("dim_orders", "order_id", "orders_with_return_flag"),
    ("order_returns", "return_id", "order_returns"),
    ("fact_order_sales", "order_sales_id", "fact_order_sales"),
]
CHECK_PRIMARY_KEYS_SQL = _over_build(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS row_count "
        f"FROM {view} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
        for name, key, view in _PK
    )
)

_FK = [
    ("dim_customer_details", "dim_customer_details", "customer_id", "dim_customers", "customer_id"),
    ("dim_customer_details", "dim_customer_details", "region_id", "dim_people", "region_id"),
    ("dim_orders", "orders_with_return_flag", "customer_id", "dim_customers", "customer_id"),
    ("dim_orders", "orders_with_return_flag", "customer_details_id", "dim_customer_details", "customer_details_id"),
    ("dim_orders", "orders_with_return_flag", "product_id", "dim_products", "product_id"),
    ("dim_orders", "orders_with_return_flag", "region_id", "dim_people", "region_id"),
    ("fact_order_sales", "fact_order_sales", "order_id", "orders_with_return_flag", "order_id"),
    ("fact_order_sales", "fact_order_sales", "product_id", "dim_products", "product_id"),
    ("fact_order_sales", "fact_order_sales", "region_id", "dim_people", "region_id"),
]
CHECK_FOREIGN_KEYS_SQL = _over_build(
    "\nUNION ALL\n".join(
        f"SELECT '{name}' AS child_table, '{col}' AS child_column, CAST(c.{col} AS VARCHAR) AS key_value, "
        f"count(*) AS row_count FROM {view} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) GROUP BY c.{col}"
        for name, view, col, parent, pcol in _FK
    )
)

RECONCILE_RETURN_FLAG_SQL = _over_build(
    "SELECT o.order_id, r.return_id, r.returned, o.is_returned, "
    "CASE WHEN r.returned = o.is_returned THEN 'YES' ELSE 'NO' END AS flag_match "
    "FROM orders_with_return_flag o JOIN order_returns r ON r.order_id = o.order_id"
)

MIGRATION_SALES_TOTALS_SQL = _over_build(
    "SELECT (SELECT count(*) FROM order_export) AS staged_rows, (SELECT sum(sales) FROM order_export) AS staged_sales, "
    "(SELECT count(*) FROM order_lines) AS line_rows, (SELECT sum(sales) FROM order_lines) AS line_sales, "
    "(SELECT count(*) FROM fact_order_sales) AS fact_rows, (SELECT sum(sales) FROM fact_order_sales) AS fact_sales"
)

ORDER_KEY_NULL_PARTS_SQL = _over_build(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS key_column, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
        f"sum(sales) FILTER (WHERE {c} IS NULL) AS null_sales FROM order_lines"
        for c in ["order_date", "ship_date", "ship_mode", "customer_id", "product_id", "customer_details_id"]
    )
)

ORDERS_SHARING_ORDER_KEY_SQL = _over_build(
    "SELECT order_date, ship_date, ship_mode, customer_id, product_id, customer_details_id, "
    "count(DISTINCT order_id) AS source_orders, min(order_id) AS min_order_id, max(order_id) AS max_order_id "
    "FROM order_lines GROUP BY ALL HAVING count(DISTINCT order_id) >= 2"
)

CUSTOMERS_MISSING_LAST_NAME_SQL = _over_build(
    "SELECT customer_id, first_name, gender, segment FROM dim_customers WHERE last_name IS NULL"
)

_PUBLISHED_VIEWS = [
    ("dim_people", "dim_people"),
    ("dim_products", "dim_products"),
    ("dim_customers", "dim_customers"),
    ("dim_customer_details", "dim_customer_details"),
    ("dim_orders", "orders_with_return_flag"),
    ("fact_order_sales", "fact_order_sales"),
]
MIGRATE_WAREHOUSE_SQL = (
    WAREHOUSE_BUILD_SQL
    + ",\npk AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name FROM {view} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"
        for name, key, view in _PK
        if name != "order_returns"
    )
    + "),\nfk AS ("
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name FROM {view} c WHERE c.{col} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) GROUP BY c.{col}"
        for name, view, col, parent, pcol in _FK
    )
    + "),\nviolations AS (SELECT table_name, count(*) AS n FROM (SELECT * FROM pk UNION ALL SELECT * FROM fk) GROUP BY 1),\n"
    + "counts AS ("
    + "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {view}" for name, view in _PUBLISHED_VIEWS)
    + ")\n"
    + "SELECT c.table_name, c.row_count, coalesce(v.n, 0) AS key_violations, "
    + "(SELECT coalesce(sum(n), 0) = 0 FROM violations) AS published "
    + "FROM counts c LEFT JOIN violations v ON v.table_name = c.table_name"
)

STAR_SALES_BY_CATEGORY_REGION_SQL = _over_build(
    "SELECT p.category, pe.region, sum(f.sales) AS total_sales, sum(f.profit) AS total_profit, count(*) AS fact_rows "
    "FROM fact_order_sales f LEFT JOIN (SELECT product_id, category, row_number() OVER (PARTITION BY product_id "
    "ORDER BY category NULLS FIRST, subcategory NULLS FIRST, product_name NULLS FIRST) AS n FROM dim_products) p "
    "ON p.product_id = f.product_id AND p.n = 1 LEFT JOIN dim_people pe ON pe.region_id = f.region_id GROUP BY 1, 2"
)

MIGRATION_SALES_BY_REGION_SQL = _over_build(
    "SELECT region, count(*) FILTER (WHERE src = 'staged') AS staged_rows, "
    "sum(sales) FILTER (WHERE src = 'staged') AS staged_sales, count(*) FILTER (WHERE src = 'fact') AS fact_rows, "
    "sum(sales) FILTER (WHERE src = 'fact') AS fact_sales, "
    "sum(sales) FILTER (WHERE src = 'fact') - sum(sales) FILTER (WHERE src = 'staged') AS sales_difference "
    "FROM (SELECT n.region, 'staged' AS src, o.sales FROM order_export o "
    "      LEFT JOIN (SELECT DISTINCT region FROM dim_people) n ON n.region = o.region "
    "      UNION ALL SELECT p.region, 'fact', f.sales FROM fact_order_sales f "
    "      LEFT JOIN dim_people p ON p.region_id = f.region_id) GROUP BY region"
)
