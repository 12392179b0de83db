"""Plain-SQL statements of the exact label jobs, used to check the Spark jobs."""

LABEL_BY_FIRST_NAME_SQL = """
WITH totals AS (SELECT first_name, gender_label, sum(n) AS total FROM name_counts GROUP BY 1, 2),
best AS (
  SELECT first_name, CASE WHEN count(*) = 1 THEN min(gender_label) ELSE 'Unknown' END AS label
  FROM (SELECT *, max(total) OVER (PARTITION BY first_name) AS top FROM totals) WHERE total = top
  GROUP BY first_name),
customers AS (
  SELECT customer_id,
         CASE WHEN strpos(t, ' ') > 0 THEN substring(t, 1, strpos(t, ' ') - 1) ELSE t END AS first_name,
         CASE WHEN strpos(t, ' ') > 0 THEN substring(t, strpos(t, ' ') + 1) END AS last_name
  FROM (SELECT DISTINCT customer_id, customer_name, trim(customer_name, ' ') AS t FROM order_export
        WHERE customer_name IS NOT NULL))
SELECT c.customer_id, c.first_name, c.last_name, coalesce(b.label, 'Unknown') AS gender_label
FROM customers c LEFT JOIN best b ON b.first_name = c.first_name
"""

GENDER_LABEL_AGREEMENT_SQL = (
    "WITH derived AS (" + LABEL_BY_FIRST_NAME_SQL + ")\n"
    "SELECT l.gender_label AS file_label, d.gender_label AS derived_label, count(*) AS pair_count\n"
    "FROM name_labels l JOIN derived d ON d.customer_id = l.customer_id GROUP BY 1, 2"
)
