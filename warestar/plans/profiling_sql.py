"""Plain-SQL statements of the profiling queries, used to check the Spark jobs."""

PRODUCT_ID_CONFLICTS_SQL = """
SELECT product_id, count(DISTINCT (category, subcategory, product_name)) AS tuple_count,
       count(DISTINCT product_name) AS name_count, count(*) AS line_count
FROM order_export WHERE product_id IS NOT NULL GROUP BY product_id
HAVING count(DISTINCT (category, subcategory, product_name)) >= 2
"""

PRODUCT_NAME_CONFLICTS_SQL = """
SELECT product_name, count(DISTINCT product_id) AS id_count, min(product_id) AS min_product_id,
       max(product_id) AS max_product_id
FROM order_export WHERE product_id IS NOT NULL AND product_name IS NOT NULL GROUP BY product_name
HAVING count(DISTINCT product_id) >= 2
"""

CUSTOMER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT customer_id, count(DISTINCT ROW(customer_name)) AS name_count, count(DISTINCT ROW(segment)) AS segment_count
FROM order_export GROUP BY customer_id
HAVING count(DISTINCT ROW(customer_name)) >= 2 OR count(DISTINCT ROW(segment)) >= 2
"""

ADDRESS_CONFLICTS_SQL = """
SELECT customer_id, postal_code, count(DISTINCT (country, city, state, region)) AS address_count, count(*) AS line_count
FROM order_export WHERE customer_id IS NOT NULL AND postal_code IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT (country, city, state, region)) >= 2
"""

LABEL_FILE_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS row_count, count(DISTINCT gender_label) AS label_count,
       array_to_string(list_sort(list_distinct(list(gender_label))), ',') AS labels
FROM name_labels GROUP BY customer_id HAVING count(*) >= 2
"""

UNLABELED_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS line_count FROM order_export o
WHERE NOT EXISTS (SELECT 1 FROM name_labels l WHERE l.customer_id = o.customer_id)
GROUP BY customer_id
"""

UNMATCHED_REGIONS_SQL = """
SELECT region, count(*) AS line_count FROM order_export o
WHERE NOT EXISTS (SELECT 1 FROM region_managers m WHERE m.region = o.region)
GROUP BY region
"""

RETURNS_WITHOUT_ORDERS_SQL = """
SELECT order_id, count(*) AS return_rows FROM return_export r
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_export o WHERE o.order_id = r.order_id)
GROUP BY order_id
"""

CASE_VARIANT_IDS_SQL = """
SELECT 'customer' AS id_kind, lower(customer_id) AS folded_id, count(DISTINCT customer_id) AS variant_count,
       count(*) AS line_count
FROM order_export WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT customer_id) >= 2
UNION ALL
SELECT 'product', lower(product_id), count(DISTINCT product_id), count(*)
FROM order_export WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(DISTINCT product_id) >= 2
"""

REPEATED_EXPORT_ROWS_SQL = """
SELECT row_id, count(*) AS copies, count(DISTINCT o) = 1 AS identical
FROM order_export o GROUP BY row_id HAVING count(*) > 1
"""

SHIP_DATE_ANOMALIES_SQL = """
SELECT DISTINCT row_id, order_id, order_date, ship_date, CAST(ship_date - order_date AS INTEGER) AS days
FROM order_export WHERE ship_date IS NULL OR ship_date < order_date
"""

CONFORM_ORDER_EXPORT_SQL = """
SELECT DISTINCT row_id, column_name, char_length FROM (
  UNPIVOT (SELECT row_id,
      CASE WHEN length(order_id) > 20 THEN length(order_id) END AS order_id,
      CASE WHEN length(ship_mode) > 25 THEN length(ship_mode) END AS ship_mode,
      CASE WHEN length(customer_id) > 20 THEN length(customer_id) END AS customer_id,
      CASE WHEN length(customer_name) > 50 THEN length(customer_name) END AS customer_name,
      CASE WHEN length(segment) > 20 THEN length(segment) END AS segment,
      CASE WHEN length(country) > 20 THEN length(country) END AS country,
      CASE WHEN length(city) > 20 THEN length(city) END AS city,
      CASE WHEN length(state) > 20 THEN length(state) END AS state,
      CASE WHEN length(region) > 15 THEN length(region) END AS region,
      CASE WHEN length(product_id) > 50 THEN length(product_id) END AS product_id,
      CASE WHEN length(category) > 20 THEN length(category) END AS category,
      CASE WHEN length(subcategory) > 20 THEN length(subcategory) END AS subcategory,
      CASE WHEN length(product_name) > 255 THEN length(product_name) END AS product_name
    FROM order_export)
  ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE char_length)
WHERE char_length IS NOT NULL
"""

LATEST_CUSTOMER_PATCHES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY patched_at DESC, patch_id DESC) AS rn,
         count(*) OVER (PARTITION BY customer_id) AS patch_count
  FROM customer_patches)
SELECT customer_id, patch_id, first_name, last_name, patch_count,
       EXISTS (SELECT 1 FROM order_export o WHERE o.customer_id = ranked.customer_id) AS known
FROM ranked WHERE rn = 1
"""
