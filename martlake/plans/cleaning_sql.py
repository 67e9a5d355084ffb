"""Reference SQL (DuckDB dialect) for the product and order repairs."""

from __future__ import annotations

from martlake.schemas import PRODUCT_NUMERIC, SOURCE_SCHEMAS

_COLS = SOURCE_SCHEMAS["products"].fieldNames()
_SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
_DESC = ["product_category_name", "product_name_lenght", "product_description_lenght", "product_photos_qty"]
_SAME_CAT = "p.product_category_name IS NOT DISTINCT FROM m.product_category_name"


def _select(replacements: dict[str, str]) -> str:
    return ", ".join(f"{replacements[c]} AS {c}" if c in replacements else f"p.{c}" for c in _COLS)


def weight_step(src: str) -> str:
    return (
        "SELECT " + _select({"product_weight_g":
                             "CASE WHEN p.product_weight_g > 25000 AND m.med IS NOT NULL THEN m.med "
                             "ELSE p.product_weight_g END"})
        + f" FROM {src} p LEFT JOIN (SELECT product_category_name, quantile_cont(product_weight_g, 0.5) AS med "
        f"FROM {src} WHERE product_weight_g <= 25000 GROUP BY 1) m ON {_SAME_CAT}")


def empty_step(src: str) -> str:
    empty = " AND ".join(f"p.{c} IS NULL" for c in _DESC + _SIZES)
    repl = {"product_category_name": f"CASE WHEN {empty} THEN 'Unknown' ELSE p.product_category_name END"}
    repl.update({c: f"CASE WHEN {empty} THEN 0.0 ELSE p.{c} END" for c in PRODUCT_NUMERIC})
    return "SELECT " + _select(repl) + f" FROM {src} p"


def median_step(src: str, cols: list[str], null_category_fills: bool = False) -> str:
    meds = ", ".join(f"quantile_cont({c}, 0.5) AS m_{c}" for c in cols)
    cond = "" if null_category_fills else "WHERE product_category_name IS NOT NULL"
    repl = {c: f"COALESCE(p.{c}, m.m_{c})" for c in cols}
    return ("SELECT " + _select(repl)
            + f" FROM {src} p LEFT JOIN (SELECT product_category_name, {meds} FROM {src} {cond} GROUP BY 1) m "
            f"ON p.product_category_name = m.product_category_name")


def donor_step(src: str) -> str:
    keys = ", ".join(_SIZES)
    dons = ", ".join(f"CASE WHEN count(DISTINCT {t}) = 1 THEN min({t}) END AS d_{t}" for t in _DESC)
    all_match = " AND ".join(f"{c} IS NOT NULL" for c in _SIZES)
    missing = " AND ".join(f"p.{t} IS NULL" for t in _DESC)
    on = " AND ".join(f"p.{c} = d.{c}" for c in _SIZES)
    repl = {t: f"CASE WHEN {missing} THEN d.d_{t} ELSE p.{t} END" for t in _DESC}
    return ("SELECT " + _select(repl)
            + f" FROM {src} p LEFT JOIN (SELECT {keys}, {dons} FROM {src} WHERE {all_match} GROUP BY ALL) d "
            f"ON {on}")


REPLACE_WEIGHT_OUTLIERS_SQL = weight_step("products")
FILL_EMPTY_PRODUCTS_SQL = empty_step("products")
IMPUTE_PRODUCT_SIZES_SQL = median_step("products", _SIZES)
IMPUTE_CATEGORY_FROM_DONORS_SQL = donor_step("products")

CLEAN_PRODUCTS_CTES = (
    f"WITH s1 AS ({weight_step('products')}), s2 AS ({empty_step('s1')}), s3 AS ({median_step('s2', _SIZES)}), "
    f"s4 AS ({donor_step('s3')}), "
    "s5 AS (SELECT * REPLACE (COALESCE(product_category_name, 'Unknown') AS product_category_name) FROM s4), "
    f"cleaned AS ({median_step('s5', _DESC[1:])}) "
)
CLEAN_PRODUCTS_SQL = CLEAN_PRODUCTS_CTES + "SELECT * FROM cleaned"

COMPARE_NUMERIC_CLEANING_SQL = CLEAN_PRODUCTS_CTES + "\nUNION ALL ".join(
    f"SELECT '{v}' AS version, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std FROM {src}"
    for v, src in (("before", "products"), ("after", "cleaned")) for c in PRODUCT_NUMERIC)

COMPARE_COUNTS_CLEANING_SQL = CLEAN_PRODUCTS_CTES + """,
counts AS (SELECT 'before' AS version, product_category_name, count(*) AS n FROM products GROUP BY 2
           UNION ALL SELECT 'after', product_category_name, count(*) FROM cleaned GROUP BY 2),
vals AS (SELECT DISTINCT product_category_name FROM counts)
SELECT v.version, vals.product_category_name, CAST(COALESCE(c.n, 0) AS BIGINT) AS products
FROM vals CROSS JOIN (VALUES ('before'), ('after')) v(version)
LEFT JOIN counts c ON c.version = v.version
 AND c.product_category_name IS NOT DISTINCT FROM vals.product_category_name
"""

REPAIR_DELIVERY_DATE_SQL = """
WITH o AS (
  SELECT * REPLACE (CASE WHEN order_delivered_customer_date < order_delivered_carrier_date THEN NULL
                         ELSE order_delivered_customer_date END AS order_delivered_customer_date)
  FROM purchase_orders),
m AS (SELECT quantile_cont((epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date))
                           / 3.6e9, 0.5) AS med
      FROM o WHERE regexp_replace(order_status, '^\\s+|\\s+$', '', 'g') = 'delivered'
        AND order_delivered_customer_date > order_delivered_carrier_date)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date,
       CASE WHEN order_delivered_customer_date IS NULL
                 AND regexp_replace(order_status, '^\\s+|\\s+$', '', 'g') = 'delivered'
            THEN make_timestamp(epoch_us(order_delivered_carrier_date) + CAST(round(m.med * 3.6e9) AS BIGINT))
            ELSE order_delivered_customer_date END AS order_delivered_customer_date,
       order_estimated_delivery_date
FROM o, m
"""
