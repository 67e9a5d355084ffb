"""Reference SQL (DuckDB) for the reports on customers over time."""

_EDGE = r"E' \t\n\x0b\x0c\r'"

CUSTOMER_LOCATION_HISTORY_SQL = f"""
WITH moves AS (
  SELECT customer_unique_id AS person, order_purchase_timestamp AS bought, order_id,
         lower(nullif(trim(customer_city, {_EDGE}), '')) AS city, nullif(trim(customer_state, {_EDGE}), '') AS state
  FROM purchase_orders JOIN order_customers USING (customer_id)
), last AS (
  SELECT * FROM moves WHERE person IS NOT NULL AND bought IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person, bought ORDER BY order_id DESC) = 1
), starts AS (
  SELECT * FROM last WINDOW w AS (PARTITION BY person ORDER BY bought)
  QUALIFY lag(bought) OVER w IS NULL OR city <> lag(city) OVER w OR state <> lag(state) OVER w
)
SELECT person AS customer_unique_id, city AS customer_city, state AS customer_state, bought AS valid_from,
       lead(bought) OVER w AS valid_to, lead(bought) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY person ORDER BY bought)
"""

COHORT_RETENTION_SQL = f"""
WITH months AS (
  SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp) AS month
  FROM purchase_orders JOIN order_customers USING (customer_id)
  WHERE trim(order_status, {_EDGE}) = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
), firsts AS (
  SELECT person, min(month) AS cohort FROM months GROUP BY person
), sizes AS (
  SELECT cohort, count(*) AS n FROM firsts GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month) AS months_since, n AS cohort_size,
       count(*) AS active_customers, count(*) / n AS retention
FROM months JOIN firsts USING (person) JOIN sizes USING (cohort) GROUP BY cohort, month, n
"""
