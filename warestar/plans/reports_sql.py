"""Plain-SQL statements of the sales reports, used to check the Spark jobs.

Each is a complete query over the staged tables registered as views under their own names.
"""

LINES = "WITH lines AS (SELECT DISTINCT * FROM order_export), "
RETURNED = "returned_orders AS (SELECT DISTINCT order_id FROM return_export WHERE order_id IS NOT NULL), "
FLAGGED = (
    "flagged AS (SELECT l.*, r.order_id IS NOT NULL AS is_returned FROM lines l "
    "LEFT JOIN returned_orders r ON r.order_id = l.order_id) "
)
MARGIN = "CASE WHEN sum(sales) <> 0 THEN CAST(sum(profit) AS DOUBLE) / CAST(sum(sales) AS DOUBLE) END"
RETURN_RATE = (
    "CAST(count(DISTINCT CASE WHEN is_returned THEN order_id END) AS DOUBLE) / CAST(count(DISTINCT order_id) AS DOUBLE)"
)

SALES_SUMMARY_SQL = LINES + RETURNED + FLAGGED + f"""
SELECT sum(sales) AS total_sales, sum(profit) AS total_profit, sum(quantity) AS total_quantity,
       count(*) AS line_count, count(DISTINCT order_id) AS order_count, {MARGIN} AS margin, {RETURN_RATE} AS return_rate
FROM flagged
"""

SALES_SUMMARY_BY_REGION_YEAR_SQL = LINES + RETURNED + FLAGGED + f"""
SELECT region, CAST(year(order_date) AS INTEGER) AS order_year, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(quantity) AS total_quantity, count(DISTINCT order_id) AS order_count, {MARGIN} AS margin,
       {RETURN_RATE} AS return_rate
FROM flagged GROUP BY 1, 2
"""

PRODUCT_PERFORMANCE_SQL = LINES + """
p AS (SELECT product_id, sum(sales) AS total_sales, sum(profit) AS total_profit, sum(quantity) AS total_quantity
      FROM lines WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id ASC) AS INTEGER) AS sales_rank,
       product_id, total_sales, total_profit, total_quantity
FROM p ORDER BY sales_rank LIMIT 10
"""

TOP_CUSTOMERS_SQL = LINES + """
c AS (SELECT customer_id, sum(sales) AS total_sales, sum(profit) AS total_profit, count(DISTINCT order_id) AS order_count
      FROM lines GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_id ASC NULLS LAST) AS INTEGER) AS sales_rank,
       customer_id, total_sales, total_profit, order_count
FROM c ORDER BY sales_rank LIMIT 20
"""

CATEGORY_PERFORMANCE_SQL = LINES.rstrip(", ") + f"""
SELECT category, subcategory, sum(sales) AS total_sales, sum(profit) AS total_profit, sum(quantity) AS total_quantity,
       count(*) AS line_count, {MARGIN} AS margin
FROM lines GROUP BY 1, 2
"""

SEGMENT_PERFORMANCE_SQL = LINES.rstrip(", ") + f"""
SELECT segment, sum(sales) AS total_sales, sum(profit) AS total_profit, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_id) AS order_count, {MARGIN} AS margin
FROM lines GROUP BY 1
"""

REGION_PERFORMANCE_SQL = LINES + RETURNED + FLAGGED + f""",
r AS (SELECT region, sum(sales) AS total_sales, sum(profit) AS total_profit, count(DISTINCT order_id) AS order_count,
             {RETURN_RATE} AS return_rate
      FROM flagged GROUP BY 1)
SELECT region, total_sales, total_profit, order_count, return_rate,
       CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, region ASC NULLS LAST) AS INTEGER) AS sales_rank
FROM r
"""

MANAGER_PERFORMANCE_SQL = LINES + """
r AS (SELECT region, sum(sales) AS s, sum(profit) AS p, count(*) AS n FROM lines GROUP BY region)
SELECT m.regional_manager, m.region, CASE WHEN r.n IS NULL THEN 0 ELSE r.s END AS total_sales,
       CASE WHEN r.n IS NULL THEN 0 ELSE r.p END AS total_profit, coalesce(r.n, 0) AS line_count
FROM (SELECT DISTINCT regional_manager, region FROM region_managers) m LEFT JOIN r ON r.region = m.region
"""

LOSS_MAKING_PRODUCTS_SQL = LINES.rstrip(", ") + """
SELECT product_id, sum(sales) AS total_sales, sum(profit) AS total_profit, count(*) AS line_count,
       avg(CAST(discount AS DOUBLE)) AS avg_discount
FROM lines WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(profit) < 0
"""

SALES_BY_STATE_CITY_SQL = LINES.rstrip(", ") + """
SELECT state, city, sum(sales) AS total_sales, sum(profit) AS total_profit, count(DISTINCT customer_id) AS customer_count,
       count(*) AS line_count
FROM lines GROUP BY 1, 2
"""

DISCOUNT_BAND_PROFIT_SQL = LINES.rstrip(", ") + f"""
SELECT CAST(round(discount * 100, 0) AS INTEGER) AS discount_pct, count(*) AS line_count, sum(sales) AS total_sales,
       sum(profit) AS total_profit, {MARGIN} AS margin
FROM lines GROUP BY 1
"""

RETURN_RATE_BY_CATEGORY_SQL = LINES + RETURNED + FLAGGED + """
SELECT category, count(*) AS line_count, count(*) FILTER (WHERE is_returned) AS returned_lines,
       CAST(count(*) FILTER (WHERE is_returned) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS return_rate,
       CASE WHEN count(*) FILTER (WHERE is_returned) = 0 THEN 0 ELSE sum(sales) FILTER (WHERE is_returned) END
           AS returned_sales
FROM flagged GROUP BY 1
"""

SHIP_DELAY_BY_MODE_SQL = LINES.rstrip(", ") + """
SELECT ship_mode, count(*) AS line_count, avg(CAST(ship_date - order_date AS DOUBLE)) AS avg_delay,
       CAST(min(ship_date - order_date) AS INTEGER) AS min_delay, CAST(max(ship_date - order_date) AS INTEGER) AS max_delay,
       avg(CASE WHEN ship_date - order_date > 7 THEN 1.0 ELSE 0.0 END) AS late_share
FROM lines WHERE order_date IS NOT NULL AND ship_date IS NOT NULL GROUP BY 1
"""

CUSTOMER_ORDER_HISTORY_SQL = LINES.rstrip(", ") + """
SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(DISTINCT order_id) AS order_count, count(*) AS line_count, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM lines GROUP BY 1
"""

SALES_TREND_MONTHLY_SQL = LINES + """
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, sum(sales) AS total_sales,
             sum(profit) AS total_profit
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT m.month_start, m.total_sales, m.total_profit, p.total_sales AS prev_sales, m.total_sales - p.total_sales AS sales_change
FROM m LEFT JOIN m p ON p.month_start = CAST(m.month_start - INTERVAL 1 MONTH AS DATE)
"""

SALES_TREND_YEARLY_SQL = LINES + """
y AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, sum(sales) AS total_sales, sum(profit) AS total_profit,
             count(DISTINCT order_id) AS order_count
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1)
SELECT y.order_year, y.total_sales, y.total_profit, y.order_count, p.total_sales AS prev_sales,
       CASE WHEN p.total_sales <> 0 THEN CAST(y.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) * 100 END
           AS growth_pct
FROM y LEFT JOIN y p ON p.order_year = y.order_year - 1
"""

RUNNING_SALES_BY_YEAR_SQL = LINES + """
m AS (SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
             sum(sales) AS total_sales
      FROM lines WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, order_month, total_sales,
       sum(total_sales) OVER (PARTITION BY order_year ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS ytd_sales
FROM m
"""

CATEGORY_YOY_GROWTH_SQL = LINES + """
y AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year, sum(sales) AS total_sales FROM lines GROUP BY 1, 2)
SELECT y.category, y.order_year, y.total_sales, p.total_sales AS prev_sales,
       CASE WHEN p.total_sales <> 0 THEN CAST(y.total_sales - p.total_sales AS DOUBLE) / CAST(p.total_sales AS DOUBLE) * 100 END
           AS growth_pct
FROM y LEFT JOIN y p ON p.category IS NOT DISTINCT FROM y.category AND p.order_year = y.order_year - 1
"""

NEW_CUSTOMERS_PER_MONTH_SQL = """
WITH f AS (SELECT customer_id, min(order_date) AS first_order FROM order_export GROUP BY 1),
m AS (SELECT CAST(date_trunc('month', first_order) AS DATE) AS month_start, count(*) AS new_customers
      FROM f WHERE first_order IS NOT NULL GROUP BY 1)
SELECT month_start, new_customers,
       sum(new_customers) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_customers
FROM m
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_export WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
holding AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM order_export) / (CAST(any_value(ha.n) AS DOUBLE) * any_value(hb.n)) AS lift
FROM baskets a JOIN baskets b ON b.order_id = a.order_id AND a.product_id < b.product_id
JOIN holding ha ON ha.product_id = a.product_id JOIN holding hb ON hb.product_id = b.product_id
GROUP BY 1, 2
"""

CUSTOMER_VERSION_HISTORY_SQL = """
WITH lines AS (SELECT DISTINCT row_id, customer_id, order_date, customer_name, segment, sales FROM order_export),
days AS (
    SELECT l.*, (SELECT sum(s.sales) FROM lines s WHERE s.customer_id = l.customer_id AND s.order_date = l.order_date) AS day_sales
    FROM lines l QUALIFY row_number() OVER (PARTITION BY customer_id, order_date ORDER BY row_id DESC) = 1
),
marked AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(customer_name) OVER w IS NOT DISTINCT FROM customer_name
                    AND lag(segment) OVER w IS NOT DISTINCT FROM segment THEN 0 ELSE 1 END AS opens
    FROM days WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY order_date) AS version FROM marked)
SELECT customer_id, min(order_date) AS valid_from,
       CAST(lead(min(order_date)) OVER (PARTITION BY customer_id ORDER BY version) - INTERVAL 1 DAY AS DATE) AS valid_to,
       any_value(customer_name) AS customer_name, any_value(segment) AS segment, sum(day_sales) AS total_sales
FROM numbered GROUP BY customer_id, version
"""
