"""Reference SQL (DuckDB dialect) for the data-quality reports."""

from __future__ import annotations

from martlake.schemas import PRODUCT_NUMERIC, SOURCE_KEYS, SOURCE_SCHEMAS


def _null_profile() -> str:
    parts = []
    for table, schema in SOURCE_SCHEMAS.items():
        for f in schema.fields:
            parts.append(
                f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                f"'{f.dataType.simpleString()}' AS data_type, "
                f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count, "
                f"100.0 * count(*) FILTER (WHERE {f.name} IS NULL) / count(*) AS null_percent FROM {table}")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile()

NULL_PROFILE_BY_STATUS_SQL = "\nUNION ALL ".join(
    f"SELECT order_status, '{f.name}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE {f.name} IS NULL) AS BIGINT) AS null_count, "
    f"100.0 * count(*) FILTER (WHERE {f.name} IS NULL) / count(*) AS null_percent "
    f"FROM purchase_orders GROUP BY order_status"
    for f in SOURCE_SCHEMAS["purchase_orders"].fields)


def _duplicates() -> str:
    parts = []
    for table, keys in SOURCE_KEYS.items():
        k = ", ".join(keys)
        parts.append(
            f"SELECT '{table}' AS table_name, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM {table}) AS rows, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM {table}) - "
            f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows, "
            f"(SELECT CAST(count(*) AS BIGINT) FROM (SELECT {k} FROM (SELECT DISTINCT * FROM {table}) "
            f"GROUP BY ALL HAVING count(*) >= 2)) AS conflicting_keys")
    return "\nUNION ALL ".join(parts)


DUPLICATE_ROWS_REPORT_SQL = _duplicates()

DUPLICATE_LINE_LISTING_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
       CAST(count(*) AS BIGINT) AS copies
FROM order_items GROUP BY ALL HAVING count(*) >= 2
"""


def _box(col: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, CAST(count({col}) AS BIGINT) AS count, avg({col}) AS mean, "
        f"stddev_samp({col}) AS std, min({col}) AS min, quantile_cont({col}, 0.25) AS q1, "
        f"quantile_cont({col}, 0.5) AS median, quantile_cont({col}, 0.75) AS q3, max({col}) AS max "
        f"FROM products")


PRODUCT_BOX_STATS_SQL = (
    "SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence "
    "FROM (" + "\nUNION ALL ".join(_box(c) for c in PRODUCT_NUMERIC) + ")")

WEIGHT_OUTLIERS_SQL = """
WITH f AS (SELECT quantile_cont(product_weight_g, 0.25) AS q1, quantile_cont(product_weight_g, 0.75) AS q3
           FROM products)
SELECT product_id, product_weight_g,
       CASE WHEN product_weight_g < q1 - 1.5 * (q3 - q1) THEN 'low' ELSE 'high' END AS side
FROM products, f
WHERE product_weight_g < q1 - 1.5 * (q3 - q1) OR product_weight_g > q3 + 1.5 * (q3 - q1)
"""

PRODUCT_NULL_PATTERN_SQL = """
SELECT * FROM products
WHERE product_category_name IS NULL AND product_name_lenght IS NULL
  AND product_description_lenght IS NULL AND product_photos_qty IS NULL
"""

RECONCILE_PAYMENTS_SQL = """
WITH paid AS (SELECT order_id, sum(payment_value) AS payment_total
              FROM (SELECT DISTINCT * FROM order_payments) GROUP BY 1),
lines AS (SELECT order_id, sum(price + freight_value) AS items_total
          FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT o.order_id, paid.payment_total, lines.items_total,
       round(paid.payment_total - lines.items_total, 2) AS difference,
       COALESCE(round(paid.payment_total - lines.items_total, 2) = 0, false) AS matches
FROM purchase_orders o LEFT JOIN paid ON o.order_id = paid.order_id
LEFT JOIN lines ON o.order_id = lines.order_id
"""

ORDER_STAGE_DELAYS_SQL = """
SELECT order_id,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3.6e9 AS approval_delay_h,
       (epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at)) / 3.6e9 AS carrier_delay_h,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)) / 3.6e9
         AS delivery_delay_h,
       COALESCE(order_approved_at < order_purchase_timestamp
                OR order_delivered_carrier_date < order_approved_at
                OR order_delivered_customer_date < order_delivered_carrier_date, false) AS has_violation
FROM purchase_orders
"""

CANCELLATION_STAGE_SQL = """
SELECT CASE WHEN order_approved_at IS NULL THEN 'none'
            WHEN order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL THEN 'approved'
            WHEN order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NULL THEN 'carrier'
            WHEN order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
              THEN 'delivered'
            ELSE 'other' END AS stage,
       CAST(count(*) AS BIGINT) AS orders
FROM purchase_orders
WHERE regexp_replace(order_status, '^\\s+|\\s+$', '', 'g') = 'canceled'
GROUP BY 1
"""

MONTHLY_ORDER_COUNTS_SQL = """
SELECT strftime(timezone('UTC', order_purchase_timestamp), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS orders
FROM purchase_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

PAYMENT_TYPE_SHARES_SQL = """
SELECT payment_type, CAST(count(*) AS BIGINT) AS rows,
       100.0 * count(*) / (SELECT count(*) FROM order_payments WHERE payment_type IS NOT NULL) AS percent
FROM order_payments WHERE payment_type IS NOT NULL GROUP BY 1
"""


def _orphans(name, child, ref, parent, key) -> str:
    return (f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS orphan_rows, "
            f"CAST(count(DISTINCT {ref}) AS BIGINT) AS orphan_ids FROM {child} "
            f"WHERE {ref} IS NOT NULL AND {ref} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")


SOURCE_ORPHAN_REPORT_SQL = "\nUNION ALL ".join([
    _orphans("item_order", "order_items", "order_id", "purchase_orders", "order_id"),
    _orphans("item_product", "order_items", "product_id", "products", "product_id"),
    _orphans("item_seller", "order_items", "seller_id", "sellers", "seller_id"),
    _orphans("payment_order", "order_payments", "order_id", "purchase_orders", "order_id"),
    _orphans("order_customer", "purchase_orders", "customer_id", "order_customers", "customer_id"),
])
