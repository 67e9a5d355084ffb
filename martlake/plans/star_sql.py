"""Reference SQL (DuckDB dialect) for staging, the star schema and the cubes.

Each constant is a complete query over views named after the source tables;
tests run it in DuckDB and compare the result with the Spark job.
"""

from __future__ import annotations


def _trim(c: str) -> str:
    return f"NULLIF(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '') AS {c}"


def _staged(table: str, strings: list[str], others: list[str]) -> str:
    cols = [_trim(c) if c in strings else c for c in strings + others]
    names = strings + others
    where = " AND ".join(f"{c} IS NOT NULL" for c in names)
    return (f"SELECT DISTINCT * FROM (SELECT {', '.join(cols)} FROM {table}) "
            f"WHERE {where}")


STAGED_PURCHASE_ORDERS_SQL = _staged(
    "purchase_orders", ["order_id", "customer_id", "order_status"],
    ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
     "order_delivered_customer_date", "order_estimated_delivery_date"])
STAGED_ORDER_CUSTOMERS_SQL = _staged(
    "order_customers", ["customer_id", "customer_unique_id", "customer_city", "customer_state"],
    ["customer_zip_code_prefix"])
STAGED_ORDER_ITEMS_SQL = _staged(
    "order_items", ["order_id", "product_id", "seller_id"],
    ["order_item_id", "shipping_limit_date", "price", "freight_value"])
STAGED_ORDER_PAYMENTS_SQL = _staged(
    "order_payments", ["order_id", "payment_type"],
    ["payment_sequential", "payment_installments", "payment_value"])
STAGED_PRODUCTS_SQL = _staged(
    "products", ["product_id", "product_category_name"],
    ["product_name_lenght", "product_description_lenght", "product_photos_qty", "product_weight_g",
     "product_length_cm", "product_height_cm", "product_width_cm"])
STAGED_SELLERS_SQL = _staged(
    "sellers", ["seller_id", "seller_city", "seller_state"], ["seller_zip_code_prefix"])

STAGE_PURCHASE_ORDERS_SQL = (
    "SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, "
    "order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date "
    f"FROM ({STAGED_PURCHASE_ORDERS_SQL})")
STAGE_ORDER_CUSTOMERS_SQL = (
    "SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state "
    f"FROM ({STAGED_ORDER_CUSTOMERS_SQL})")
STAGE_ORDER_ITEMS_SQL = (
    "SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value "
    f"FROM ({STAGED_ORDER_ITEMS_SQL})")
STAGE_ORDER_PAYMENTS_SQL = (
    "SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value "
    f"FROM ({STAGED_ORDER_PAYMENTS_SQL})")
STAGE_PRODUCTS_SQL = (
    "SELECT product_id, product_category_name, product_name_lenght, product_description_lenght, "
    "product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm "
    f"FROM ({STAGED_PRODUCTS_SQL})")
STAGE_SELLERS_SQL = (
    "SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state "
    f"FROM ({STAGED_SELLERS_SQL})")

PAYMENT_SUMMARY_SQL = f"""
SELECT order_id,
       arg_min(payment_type, (payment_sequential, payment_type)) AS payment_type,
       max(payment_installments) AS max_payment_installments
FROM ({STAGED_ORDER_PAYMENTS_SQL}) GROUP BY order_id
"""

# Common table expressions building the whole star from the staged sources.
STAR_CTES = f"""
WITH so AS ({STAGED_PURCHASE_ORDERS_SQL}),
sc AS ({STAGED_ORDER_CUSTOMERS_SQL}),
si AS ({STAGED_ORDER_ITEMS_SQL}),
sp AS ({STAGED_ORDER_PAYMENTS_SQL}),
spr AS ({STAGED_PRODUCTS_SQL}),
ss AS ({STAGED_SELLERS_SQL}),
ps AS (SELECT order_id,
              arg_min(payment_type, (payment_sequential, payment_type)) AS payment_type,
              max(payment_installments) AS max_payment_installments
       FROM sp GROUP BY order_id),
oa AS (SELECT so.order_id, so.customer_id, so.order_status, so.order_approved_at,
              ps.payment_type, ps.max_payment_installments,
              COALESCE(so.order_delivered_customer_date > so.order_estimated_delivery_date, false)
                AS is_late_delivery
       FROM so LEFT JOIN ps ON so.order_id = ps.order_id),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY customer_id ASC NULLS LAST, customer_unique_id ASC NULLS LAST,
                            customer_city ASC NULLS LAST, customer_state ASC NULLS LAST) AS customer_key,
         customer_id, customer_unique_id, customer_city, customer_state, true AS is_current
  FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_city, customer_state FROM sc)),
dim_seller AS (
  SELECT row_number() OVER (ORDER BY seller_id ASC NULLS LAST, seller_city ASC NULLS LAST,
                            seller_state ASC NULLS LAST) AS seller_key,
         seller_id, seller_city, seller_state, true AS is_current
  FROM (SELECT DISTINCT seller_id, seller_city, seller_state FROM ss)),
dim_product AS (
  SELECT row_number() OVER (ORDER BY product_id ASC NULLS LAST, product_category_name ASC NULLS LAST,
                            product_weight_g ASC NULLS LAST, product_volume_cm3 ASC NULLS LAST,
                            product_photos_qty ASC NULLS LAST) AS product_key, *
  FROM (SELECT DISTINCT product_id, product_category_name, product_weight_g,
               product_width_cm * product_height_cm * product_length_cm AS product_volume_cm3,
               CAST(product_photos_qty AS BIGINT) AS product_photos_qty FROM spr)),
dim_order_info AS (
  SELECT row_number() OVER (ORDER BY order_status ASC NULLS LAST, payment_type ASC NULLS LAST,
                            max_payment_installments ASC NULLS LAST, is_late_delivery ASC NULLS LAST)
           AS order_info_key, *
  FROM (SELECT DISTINCT order_status, payment_type, max_payment_installments, is_late_delivery FROM oa)),
dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS date_key, d AS full_date,
         CAST(day(d) AS BIGINT) AS day, CAST(month(d) AS BIGINT) AS month,
         CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter,
         CAST(isodow(d) - 1 AS BIGINT) AS day_of_week, isodow(d) >= 6 AS is_weekend,
         false AS is_holiday
  FROM (SELECT DISTINCT CAST(timezone('UTC', order_approved_at) AS DATE) AS d FROM so
        WHERE order_approved_at IS NOT NULL)),
ok AS (
  SELECT oa.order_id, dc.customer_key, di.order_info_key,
         CAST(strftime(CAST(timezone('UTC', oa.order_approved_at) AS DATE), '%Y%m%d') AS BIGINT) AS date_key
  FROM oa
  LEFT JOIN dim_order_info di
    ON oa.order_status IS NOT DISTINCT FROM di.order_status
   AND oa.payment_type IS NOT DISTINCT FROM di.payment_type
   AND oa.max_payment_installments IS NOT DISTINCT FROM di.max_payment_installments
   AND oa.is_late_delivery IS NOT DISTINCT FROM di.is_late_delivery
  LEFT JOIN dim_customer dc ON oa.customer_id = dc.customer_id),
fact_sales AS (
  SELECT DISTINCT si.order_id, si.order_item_id AS order_id_item, ok.date_key, ok.customer_key,
         dp.product_key, ds.seller_key, ok.order_info_key, si.price, si.freight_value,
         si.price + si.freight_value AS total_item_value
  FROM si
  LEFT JOIN ok ON si.order_id = ok.order_id
  LEFT JOIN dim_product dp ON si.product_id = dp.product_id
  LEFT JOIN dim_seller ds ON si.seller_id = ds.seller_id)
"""

DIM_CUSTOMER_SQL = STAR_CTES + "SELECT * FROM dim_customer"
DIM_SELLER_SQL = STAR_CTES + "SELECT * FROM dim_seller"
DIM_PRODUCT_SQL = STAR_CTES + "SELECT * FROM dim_product"
DIM_ORDER_INFO_SQL = STAR_CTES + "SELECT * FROM dim_order_info"
DIM_DATE_SQL = STAR_CTES + "SELECT * FROM dim_date"
FACT_SALES_SQL = STAR_CTES + "SELECT * FROM fact_sales"

STAR_COUNTS_SQL = STAR_CTES + """
SELECT 'dim_customer' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_order_info', count(*) FROM dim_order_info
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""

SALES_CELLS_CTE = """,
sales_cells AS (
  SELECT d.year, oi.payment_type, c.customer_state, p.product_category_name,
         sum(f.total_item_value) AS total_revenue, CAST(count(f.order_id_item) AS BIGINT) AS qty_items,
         avg(f.total_item_value) AS avg_item_value
  FROM fact_sales f
  LEFT JOIN dim_date d ON f.date_key = d.date_key
  LEFT JOIN dim_order_info oi ON f.order_info_key = oi.order_info_key
  LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
  LEFT JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY ALL)
"""

LOGISTICS_CELLS_CTE = """,
logistics_cells AS (
  SELECT d.year, s.seller_state, c.customer_state, p.product_category_name,
         CAST(count(DISTINCT f.order_id) AS BIGINT) AS late_orders,
         sum(f.freight_value) AS total_freight, avg(f.freight_value) AS avg_freight
  FROM fact_sales f
  JOIN dim_order_info oi ON f.order_info_key = oi.order_info_key AND oi.is_late_delivery
  LEFT JOIN dim_date d ON f.date_key = d.date_key
  LEFT JOIN dim_seller s ON f.seller_key = s.seller_key
  LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
  LEFT JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY ALL)
"""


def _iceberg(cells: str, dims: list[str], support: str, rank: str, min_sup: float, k: int | None) -> str:
    order = (f"{rank} DESC NULLS LAST, {support} DESC NULLS LAST, "
             + ", ".join(f"{d} ASC NULLS LAST" for d in dims))
    top = f"SELECT * FROM {cells} ORDER BY {order}" + (f" LIMIT {k}" if k is not None else "")
    return (f", top AS ({top}) SELECT * FROM top "
            f"WHERE {support} >= {min_sup} * (SELECT max({support}) FROM top)")


_SALES_DIMS = ["year", "payment_type", "customer_state", "product_category_name"]
_LOGISTICS_DIMS = ["year", "seller_state", "customer_state", "product_category_name"]

SALES_CUBE_SQL = STAR_CTES + SALES_CELLS_CTE + _iceberg(
    "sales_cells", _SALES_DIMS, "total_revenue", "avg_item_value", 0.2, 500)
SALES_CUBE_NO_LIMIT_SQL = STAR_CTES + SALES_CELLS_CTE + _iceberg(
    "sales_cells", _SALES_DIMS, "total_revenue", "avg_item_value", 0.1, None)
SALES_CUBE_ALL_CELLS_SQL = STAR_CTES + SALES_CELLS_CTE + "SELECT * FROM sales_cells"
LOGISTICS_CUBE_SQL = STAR_CTES + LOGISTICS_CELLS_CTE + _iceberg(
    "logistics_cells", _LOGISTICS_DIMS, "late_orders", "avg_freight", 0.1, 500)
LOGISTICS_CUBE_NO_LIMIT_SQL = STAR_CTES + LOGISTICS_CELLS_CTE + _iceberg(
    "logistics_cells", _LOGISTICS_DIMS, "late_orders", "avg_freight", 0.1, None)

SALES_CUBE_BY_STATE_SQL = f"""
SELECT customer_state, sum(total_revenue) AS total_revenue
FROM ({SALES_CUBE_SQL}) GROUP BY customer_state
ORDER BY total_revenue DESC NULLS LAST, customer_state ASC NULLS LAST LIMIT 12
"""
LOGISTICS_CUBE_BY_SELLER_STATE_SQL = f"""
SELECT seller_state, CAST(sum(late_orders) AS BIGINT) AS late_orders
FROM ({LOGISTICS_CUBE_SQL}) GROUP BY seller_state
ORDER BY late_orders DESC NULLS LAST, seller_state ASC NULLS LAST LIMIT 12
"""
