"""Reference SQL (DuckDB) of the seller and price reports."""

from martlake.plans.star_sql import STAR_CTES

EDGE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

SELLER_LATE_RATE_SQL = f"""
WITH delivered AS (
    SELECT order_id, bool_or(coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)) AS late
    FROM purchase_orders WHERE trim(order_status, {EDGE_SPACE}) = 'delivered' GROUP BY order_id
), states AS (
    SELECT seller_id, min(nullif(trim(seller_state, {EDGE_SPACE}), '')) AS seller_state FROM sellers GROUP BY seller_id
)
SELECT i.seller_id, any_value(s.seller_state) AS seller_state, count(DISTINCT i.order_id) AS delivered_orders,
       count(DISTINCT i.order_id) FILTER (d.late) AS late_orders,
       count(DISTINCT i.order_id) FILTER (d.late) / count(DISTINCT i.order_id) AS late_share
FROM order_items i JOIN delivered d USING (order_id) LEFT JOIN states s ON s.seller_id = i.seller_id
WHERE i.seller_id IS NOT NULL
GROUP BY i.seller_id
"""

CATEGORY_PRICE_BANDS_SQL = f"""
WITH categories AS (
    SELECT product_id, min(nullif(trim(product_category_name, {EDGE_SPACE}), '')) AS product_category_name
    FROM products GROUP BY product_id
)
SELECT c.product_category_name, count(*) AS lines, quantile_cont(i.price, 0.25) AS q1,
       quantile_cont(i.price, 0.5) AS median, quantile_cont(i.price, 0.75) AS q3
FROM (SELECT DISTINCT * FROM order_items) i LEFT JOIN categories c ON c.product_id = i.product_id
WHERE i.price IS NOT NULL AND NOT isnan(i.price)
GROUP BY c.product_category_name
"""

CATEGORY_SALES_GROWTH_SQL = STAR_CTES + """,
monthly AS (
  SELECT make_date(year::INT, month::INT, 1) AS first_day, product_category_name AS category, sum(total_item_value) AS revenue
  FROM fact_sales JOIN dim_date USING (date_key) LEFT JOIN dim_product USING (product_key) GROUP BY ALL
), compared AS (
  SELECT m.*, coalesce(p.revenue, 0) AS previous
  FROM monthly m LEFT JOIN monthly p ON p.first_day = m.first_day - INTERVAL 1 MONTH AND p.category IS NOT DISTINCT FROM m.category
)
SELECT strftime(first_day, '%Y-%m') AS month, category AS product_category_name, revenue AS total_revenue, previous AS previous_revenue,
       CASE WHEN previous <> 0 THEN round((revenue - previous) / previous, 6) END AS growth
FROM compared
"""
