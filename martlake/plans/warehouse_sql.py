"""Reference SQL (DuckDB dialect) for snapshot, load and warehouse reports."""

from __future__ import annotations

from martlake.plans import star_sql
from martlake.schemas import SOURCE_TABLES

_STAGED = {
    "purchase_orders": star_sql.STAGED_PURCHASE_ORDERS_SQL,
    "order_customers": star_sql.STAGED_ORDER_CUSTOMERS_SQL,
    "order_items": star_sql.STAGED_ORDER_ITEMS_SQL,
    "order_payments": star_sql.STAGED_ORDER_PAYMENTS_SQL,
    "products": star_sql.STAGED_PRODUCTS_SQL,
    "sellers": star_sql.STAGED_SELLERS_SQL,
}

EXTRACT_SOURCE_SNAPSHOTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, r.n AS rows_read, k.n AS rows_kept, r.n - k.n AS rows_removed "
    f"FROM (SELECT CAST(count(*) AS BIGINT) AS n FROM {t}) r, "
    f"(SELECT CAST(count(*) AS BIGINT) AS n FROM ({_STAGED[t]})) k WHERE r.n > 0"
    for t in SOURCE_TABLES)

# A first load into an empty warehouse inserts the whole batch.
LOAD_WAREHOUSE_INCREMENTAL_SQL = f"""
SELECT table_name, CAST(0 AS BIGINT) AS rows_before, rows AS rows_inserted, rows AS rows_after
FROM ({star_sql.STAR_COUNTS_SQL})
"""

# One run into an empty warehouse leaves exactly the built star.
RUN_ETL_SQL = star_sql.STAR_COUNTS_SQL
WAREHOUSE_TABLE_COUNTS_SQL = star_sql.STAR_COUNTS_SQL

_REFERENCES = [("date_key", "dim_date"), ("customer_key", "dim_customer"), ("product_key", "dim_product"),
               ("seller_key", "dim_seller"), ("order_info_key", "dim_order_info")]

WAREHOUSE_FOREIGN_KEY_CHECK_SQL = star_sql.STAR_CTES + "\nUNION ALL ".join(
    f"SELECT '{k}' AS key_column, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM fact_sales WHERE {k} IS NULL) AS null_rows, "
    f"(SELECT CAST(count(*) AS BIGINT) FROM fact_sales f WHERE f.{k} IS NOT NULL "
    f"AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{k})) AS dangling_rows"
    for k, d in _REFERENCES)

REFRESH_WAREHOUSE_AND_CUBES_SQL = f"""
SELECT table_name, rows FROM ({star_sql.STAR_COUNTS_SQL})
UNION ALL SELECT 'iceberg_sales_growth_cube', count(*) FROM ({star_sql.SALES_CUBE_SQL})
UNION ALL SELECT 'iceberg_logistics_risk_cube', count(*) FROM ({star_sql.LOGISTICS_CUBE_SQL})
"""
