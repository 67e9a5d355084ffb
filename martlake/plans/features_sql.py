"""Reference SQL (DuckDB dialect) for the customer feature groups and table."""

from __future__ import annotations

_DAY_US = 86400000000

# O, OP and OPI rows, exact repeats of every input counted once.
GRAIN_CTES = f"""
WITH o AS (
  SELECT po.*, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state
  FROM (SELECT DISTINCT * FROM purchase_orders) po
  JOIN (SELECT DISTINCT * FROM order_customers) c ON po.customer_id = c.customer_id
  WHERE regexp_replace(po.order_status, '^\\s+|\\s+$', '', 'g') = 'delivered'),
op AS (SELECT o.*, p.payment_sequential, p.payment_type, p.payment_installments, p.payment_value
       FROM o LEFT JOIN (SELECT DISTINCT * FROM order_payments) p ON o.order_id = p.order_id),
opi AS (SELECT op.*, i.order_item_id, i.product_id, i.price, i.freight_value, pr.product_category_name
        FROM op LEFT JOIN (SELECT DISTINCT * FROM order_items) i ON op.order_id = i.order_id
        LEFT JOIN (SELECT DISTINCT * FROM products) pr ON i.product_id = pr.product_id),
rfm AS (
  SELECT a.customer_unique_id, a.frequency,
         CAST(floor((epoch_us((SELECT max(order_purchase_timestamp) FROM o)) - epoch_us(a.latest))
                    / {_DAY_US}) + 1 AS BIGINT) AS recency,
         b.monetary
  FROM (SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS frequency,
               max(order_purchase_timestamp) AS latest FROM o GROUP BY 1) a
  JOIN (SELECT customer_unique_id, COALESCE(sum(payment_value), 0.0) AS monetary FROM op GROUP BY 1) b
    ON a.customer_unique_id IS NOT DISTINCT FROM b.customer_unique_id)
"""


def _mode_or_last(src: str, col: str, order: list[str], name: str) -> str:
    """One CTE named ``name`` with (customer_unique_id, col) by mode_or_last."""
    desc = ", ".join(f"{c} DESC NULLS FIRST" for c in order + [col])
    return f""", {name}_counts AS (
  SELECT customer_unique_id, {col} AS v, count(*) AS n FROM {src} WHERE {col} IS NOT NULL GROUP BY 1, 2),
{name}_unique AS (
  SELECT c.customer_unique_id, any_value(c.v) AS v FROM {name}_counts c
  JOIN (SELECT customer_unique_id, max(n) AS m FROM {name}_counts GROUP BY 1) t
    ON c.customer_unique_id IS NOT DISTINCT FROM t.customer_unique_id AND c.n = t.m
  GROUP BY 1 HAVING count(*) = 1),
{name}_last AS (
  SELECT customer_unique_id, {col} AS v FROM (
    SELECT customer_unique_id, {col},
           row_number() OVER (PARTITION BY customer_unique_id ORDER BY {desc}) AS rn FROM {src})
  WHERE rn = 1),
{name} AS (
  SELECT l.customer_unique_id, COALESCE(u.v, l.v) AS {col}
  FROM {name}_last l LEFT JOIN {name}_unique u
    ON l.customer_unique_id IS NOT DISTINCT FROM u.customer_unique_id)
"""


_O_ORDER = ["order_purchase_timestamp", "order_id"]
_OPI_ORDER = ["order_purchase_timestamp", "order_id", "payment_sequential", "order_item_id"]

FEATURE_CTES = (
    GRAIN_CTES
    + _mode_or_last("o", "customer_zip_code_prefix", _O_ORDER, "m_zip")
    + _mode_or_last("o", "customer_city", _O_ORDER, "m_city")
    + _mode_or_last("o", "customer_state", _O_ORDER, "m_state")
    + _mode_or_last("opi", "product_category_name", _OPI_ORDER, "m_cat")
    + _mode_or_last("opi", "payment_type", _OPI_ORDER, "m_pay")
    + f""", lines AS (
  SELECT customer_unique_id,
         CAST(count(order_item_id) AS BIGINT) AS total_item,
         CAST(count(DISTINCT product_category_name) AS BIGINT) AS unique_category,
         CAST(count(DISTINCT payment_type) AS BIGINT) AS payment_type_diversity,
         avg(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / {_DAY_US}))
           AS avg_delivery_days,
         avg(floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / {_DAY_US}))
           AS avg_shipping_delay,
         avg(floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / {_DAY_US}))
           AS avg_estimated_gap,
         avg(CASE WHEN COALESCE(order_delivered_customer_date > order_estimated_delivery_date, false)
                  THEN 1.0 ELSE 0.0 END) AS late_delivery_ratio,
         avg(CASE WHEN price + freight_value <> 0 THEN freight_value / (price + freight_value) END)
           AS avg_freight_ratio,
         avg(freight_value) AS avg_freight_value
  FROM opi GROUP BY 1),
people AS (
  SELECT r.customer_unique_id, z.customer_zip_code_prefix, ci.customer_city, st.customer_state,
         r.frequency, r.recency, r.monetary, l.total_item, l.unique_category,
         ca.product_category_name AS favorite_category, l.payment_type_diversity,
         pa.payment_type AS dominant_payment_type, l.avg_delivery_days, l.avg_shipping_delay,
         l.late_delivery_ratio, l.avg_freight_ratio, l.avg_freight_value, l.avg_estimated_gap
  FROM rfm r
  LEFT JOIN m_zip z ON r.customer_unique_id IS NOT DISTINCT FROM z.customer_unique_id
  LEFT JOIN m_city ci ON r.customer_unique_id IS NOT DISTINCT FROM ci.customer_unique_id
  LEFT JOIN m_state st ON r.customer_unique_id IS NOT DISTINCT FROM st.customer_unique_id
  LEFT JOIN m_cat ca ON r.customer_unique_id IS NOT DISTINCT FROM ca.customer_unique_id
  LEFT JOIN m_pay pa ON r.customer_unique_id IS NOT DISTINCT FROM pa.customer_unique_id
  LEFT JOIN lines l ON r.customer_unique_id IS NOT DISTINCT FROM l.customer_unique_id),
customer_features AS (
  SELECT DISTINCT customer_zip_code_prefix, customer_city, customer_state, frequency, recency,
         monetary, total_item, unique_category, favorite_category, payment_type_diversity,
         dominant_payment_type, avg_delivery_days, avg_shipping_delay, late_delivery_ratio,
         avg_freight_ratio, avg_freight_value, avg_estimated_gap
  FROM people WHERE dominant_payment_type IS NOT NULL)
"""
)

RFM_FEATURES_SQL = FEATURE_CTES + "SELECT customer_unique_id, frequency, recency, monetary FROM rfm"
HOME_LOCATION_SQL = FEATURE_CTES + (
    "SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM people")
BASKET_FEATURES_SQL = FEATURE_CTES + (
    "SELECT customer_unique_id, total_item, unique_category, favorite_category FROM people")
PAYMENT_FEATURES_SQL = FEATURE_CTES + (
    "SELECT customer_unique_id, payment_type_diversity, dominant_payment_type FROM people")
DELIVERY_FEATURES_SQL = FEATURE_CTES + (
    "SELECT customer_unique_id, avg_delivery_days, avg_shipping_delay, avg_estimated_gap, "
    "late_delivery_ratio FROM people")
FREIGHT_FEATURES_SQL = FEATURE_CTES + (
    "SELECT customer_unique_id, avg_freight_ratio, avg_freight_value FROM people")
CUSTOMER_FEATURES_SQL = FEATURE_CTES + "SELECT * FROM customer_features"
