"""Reference SQL (DuckDB dialect) for summaries over the customer feature table."""

from __future__ import annotations

from martlake.plans.features_sql import FEATURE_CTES
from martlake.schemas import NUMERIC_FEATURES

KPI_SUMMARY_SQL = FEATURE_CTES + """
SELECT CAST(count(*) AS BIGINT) AS customers, avg(monetary) AS mean_monetary, avg(recency) AS mean_recency,
       avg(frequency) AS mean_frequency, avg(avg_shipping_delay) AS mean_shipping_delay
FROM customer_features
"""

FILTER_DOMAINS_SQL = FEATURE_CTES + "\nUNION ALL ".join(
    [f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(NULL AS DOUBLE) AS min_value, "
     f"CAST(NULL AS DOUBLE) AS max_value FROM customer_features WHERE {c} IS NOT NULL"
     for c in ["customer_state", "dominant_payment_type", "favorite_category"]]
    + [f"SELECT '{c}', NULL, CAST(min({c}) AS DOUBLE), CAST(max({c}) AS DOUBLE) FROM customer_features"
       for c in ["frequency", "recency", "monetary"]])

STATE_PAYMENT_CROSSTAB_SQL = FEATURE_CTES + """
SELECT customer_state, dominant_payment_type, CAST(count(*) AS BIGINT) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY customer_state) AS row_share
FROM customer_features GROUP BY customer_state, dominant_payment_type
"""

DESCRIBE_CATEGORICAL_SQL = FEATURE_CTES + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
       (SELECT CAST(count({c}) AS BIGINT) FROM customer_features) AS count,
       (SELECT CAST(count(DISTINCT {c}) AS BIGINT) FROM customer_features) AS unique,
       (SELECT {c} FROM customer_features WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT CAST(count(*) AS BIGINT) FROM customer_features WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for c in ["customer_city", "customer_state", "favorite_category", "dominant_payment_type"])

DESCRIBE_FEATURES_SQL = FEATURE_CTES + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max,
       CASE WHEN count({c}) >= 3 AND var_pop({c}) > 0 THEN skewness({c}) END AS skewness
FROM customer_features"""
    for c in NUMERIC_FEATURES)

LINEAR_FIT_DELIVERY_VS_DELAY_SQL = FEATURE_CTES + """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(avg_delivery_days) > 0 THEN regr_slope(avg_shipping_delay, avg_delivery_days) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(avg_delivery_days) > 0 THEN regr_intercept(avg_shipping_delay, avg_delivery_days) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(avg_delivery_days) > 0 THEN regr_r2(avg_shipping_delay, avg_delivery_days) END AS r2
FROM customer_features WHERE avg_delivery_days IS NOT NULL AND avg_shipping_delay IS NOT NULL
"""

TOP_SPENDERS_FILTERED_SQL = FEATURE_CTES + """,
kept AS (SELECT * FROM customer_features
         WHERE customer_state IN ('QA', 'RN') AND dominant_payment_type IN ('credit_card', 'boleto')
           AND frequency BETWEEN 1 AND 5 AND recency BETWEEN 1 AND 400 AND monetary BETWEEN 0 AND 5000)
SELECT * FROM kept WHERE monetary >= (SELECT quantile_cont(monetary, 0.75) FROM kept)
"""
