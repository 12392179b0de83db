-- The warehouse build written as one chain of plain SQL views, over the staged tables
-- order_export, return_export, region_managers, name_labels and customer_patches.
-- Queries append a final SELECT to this WITH list.
WITH
dim_people AS (
    SELECT CAST(100 + row_number() OVER (ORDER BY region ASC NULLS FIRST, regional_manager ASC NULLS FIRST) AS INTEGER) AS region_id,
           region, regional_manager
    FROM region_managers
),
product_tuples AS (
    SELECT DISTINCT product_id, category, subcategory, product_name
    FROM order_export
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL
),
ranked_products AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS INTEGER) AS id_rank,
           CAST(row_number() OVER (PARTITION BY product_name ORDER BY product_id ASC NULLS FIRST, category ASC NULLS FIRST, subcategory ASC NULLS FIRST) AS INTEGER) AS name_rank
    FROM product_tuples
),
repaired_products AS (
    SELECT *,
           CASE WHEN id_rank = 1 THEN product_id
                ELSE left(product_id, 7) || CAST(TRY_CAST(right(product_id, 8) AS BIGINT) + 1000000 AS VARCHAR)
           END AS repaired_id
    FROM ranked_products
),
dim_products AS (
    SELECT repaired_id AS product_id, category, subcategory, product_name
    FROM repaired_products WHERE name_rank = 1
),
split_customers AS (
    SELECT customer_id, segment,
           CASE WHEN strpos(trim(customer_name, ' '), ' ') > 0
                THEN substring(trim(customer_name, ' '), 1, strpos(trim(customer_name, ' '), ' ') - 1)
                ELSE trim(customer_name, ' ') END AS first_name,
           CASE WHEN strpos(trim(customer_name, ' '), ' ') > 0
                THEN substring(trim(customer_name, ' '), strpos(trim(customer_name, ' '), ' ') + 1)
           END AS last_name
    FROM (SELECT DISTINCT customer_id, customer_name, segment FROM order_export)
),
winning_patches AS (
    SELECT customer_id, first_name, last_name
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY patched_at DESC, patch_id DESC) AS rn
          FROM customer_patches)
    WHERE rn = 1
),
dim_customers AS (
    SELECT s.customer_id,
           CASE WHEN p.customer_id IS NOT NULL THEN p.first_name ELSE s.first_name END AS first_name,
           CASE WHEN p.customer_id IS NOT NULL THEN p.last_name ELSE s.last_name END AS last_name,
           l.gender_label AS gender,
           s.segment
    FROM split_customers s
    JOIN name_labels l ON l.customer_id = s.customer_id
    LEFT JOIN winning_patches p ON p.customer_id = s.customer_id
),
addresses AS (
    SELECT a.customer_id, a.country, a.city, a.state, a.postal_code, p.region_id
    FROM (SELECT DISTINCT customer_id, country, city, state, postal_code, region FROM order_export) a
    JOIN dim_people p ON p.region = a.region
),
dim_customer_details AS (
    SELECT CAST(1999 + row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, country ASC NULLS FIRST, city ASC NULLS FIRST,
                                             state ASC NULLS FIRST, postal_code ASC NULLS FIRST, region_id ASC NULLS FIRST) AS INTEGER)
               AS customer_details_id,
           customer_id, country, city, state, postal_code, region_id
    FROM addresses
),
order_lines AS (
    SELECT DISTINCT o.order_id, o.order_date, o.ship_date, o.ship_mode, o.customer_id, pe.region_id,
           pr.product_id, d.customer_details_id, r.returned, o.sales, o.quantity, o.discount, o.profit
    FROM order_export o
    LEFT JOIN dim_products pr ON pr.product_name = o.product_name
    LEFT JOIN dim_customer_details d ON d.customer_id = o.customer_id AND d.postal_code = o.postal_code
    LEFT JOIN return_export r ON r.order_id = o.order_id
    LEFT JOIN dim_people pe ON pe.region = o.region
),
order_keys AS (
    SELECT DISTINCT order_date, ship_date, ship_mode, customer_id, product_id, customer_details_id FROM order_lines
),
dim_orders AS (
    SELECT upper(substring(h, 1, 8) || '-' || substring(h, 9, 4) || '-' || substring(h, 13, 4) || '-' ||
                 substring(h, 17, 4) || '-' || substring(h, 21, 12)) AS order_id,
           k.order_date, k.ship_date, k.ship_mode, k.customer_id, k.product_id, k.customer_details_id, d.region_id
    FROM (SELECT *, md5(concat_ws('|',
                 coalesce(CAST(length(CAST(order_date AS VARCHAR)) AS VARCHAR) || ':' || CAST(order_date AS VARCHAR), '~'),
                 coalesce(CAST(length(CAST(ship_date AS VARCHAR)) AS VARCHAR) || ':' || CAST(ship_date AS VARCHAR), '~'),
                 coalesce(CAST(length(ship_mode) AS VARCHAR) || ':' || ship_mode, '~'),
                 coalesce(CAST(length(customer_id) AS VARCHAR) || ':' || customer_id, '~'),
                 coalesce(CAST(length(product_id) AS VARCHAR) || ':' || product_id, '~'),
                 coalesce(CAST(length(CAST(customer_details_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(customer_details_id AS VARCHAR), '~')
           )) AS h FROM order_keys) k
    LEFT JOIN dim_customer_details d ON d.customer_details_id = k.customer_details_id
),
order_joined AS (
    SELECT o.order_id, o.product_id, o.region_id, l.returned, l.sales, l.quantity, l.discount, l.profit
    FROM dim_orders o
    LEFT JOIN order_lines l
      ON l.order_date = o.order_date AND l.ship_date = o.ship_date AND l.ship_mode = o.ship_mode
     AND l.customer_id = o.customer_id AND l.product_id = o.product_id AND l.customer_details_id = o.customer_details_id
),
order_joined_null_safe AS (
    SELECT o.order_id, o.product_id, o.region_id, l.returned, l.sales, l.quantity, l.discount, l.profit
    FROM dim_orders o
    LEFT JOIN order_lines l
      ON l.order_date IS NOT DISTINCT FROM o.order_date AND l.ship_date IS NOT DISTINCT FROM o.ship_date
     AND l.ship_mode IS NOT DISTINCT FROM o.ship_mode AND l.customer_id IS NOT DISTINCT FROM o.customer_id
     AND l.product_id IS NOT DISTINCT FROM o.product_id AND l.customer_details_id IS NOT DISTINCT FROM o.customer_details_id
),
order_returns AS (
    SELECT CAST(30000 + row_number() OVER (ORDER BY order_id ASC NULLS FIRST, returned ASC NULLS FIRST) AS INTEGER) AS return_id,
           order_id, coalesce(returned, 'No') AS returned
    FROM (SELECT DISTINCT order_id, returned FROM order_joined)
),
orders_with_return_flag AS (
    SELECT o.*, (SELECT max(r.returned) FROM order_returns r WHERE r.order_id = o.order_id) AS is_returned
    FROM dim_orders o
),
fact_rows AS (
    SELECT DISTINCT order_id, product_id,
           CAST(round(sales, 2) AS DECIMAL(19,4)) AS sales, quantity,
           CAST(round(discount * 100, 0) AS INTEGER) AS discount_rate_pct,
           CAST(round(profit, 2) AS DECIMAL(19,4)) AS profit, region_id
    FROM order_joined
),
fact_order_sales AS (
    SELECT CAST(4000000 + row_number() OVER (ORDER BY order_id ASC NULLS FIRST, product_id ASC NULLS FIRST, sales ASC NULLS FIRST,
                quantity ASC NULLS FIRST, discount_rate_pct ASC NULLS FIRST, profit ASC NULLS FIRST) AS INTEGER) AS order_sales_id,
           order_id, product_id, sales, quantity, discount_rate_pct, profit, region_id
    FROM fact_rows
),
fact_rows_null_safe AS (
    SELECT DISTINCT order_id, product_id,
           CAST(round(sales, 2) AS DECIMAL(19,4)) AS sales, quantity,
           CAST(round(discount * 100, 0) AS INTEGER) AS discount_rate_pct,
           CAST(round(profit, 2) AS DECIMAL(19,4)) AS profit, region_id
    FROM order_joined_null_safe
),
fact_order_sales_null_safe AS (
    SELECT CAST(4000000 + row_number() OVER (ORDER BY order_id ASC NULLS FIRST, product_id ASC NULLS FIRST, sales ASC NULLS FIRST,
                quantity ASC NULLS FIRST, discount_rate_pct ASC NULLS FIRST, profit ASC NULLS FIRST) AS INTEGER) AS order_sales_id,
           order_id, product_id, sales, quantity, discount_rate_pct, profit, region_id
    FROM fact_rows_null_safe
)
