"""Declared schemas, keys and feature lists of the marketplace tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

S, L, D, T = StringType(), LongType(), DoubleType(), TimestampType()


def _schema(*cols) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "purchase_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", T), ("order_approved_at", T),
        ("order_delivered_carrier_date", T), ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T)),
    "order_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", T), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S)),
}

# Primary keys of the source tables; these columns must be present and are never null.
SOURCE_KEYS: dict[str, list[str]] = {
    "purchase_orders": ["order_id"],
    "order_customers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
}

SOURCE_TABLES = list(SOURCE_SCHEMAS)

ORDER_TIMES = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

PRODUCT_DESCRIPTIVE = [
    "product_category_name", "product_name_lenght", "product_description_lenght",
    "product_photos_qty",
]
PRODUCT_SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
PRODUCT_NUMERIC = [
    "product_name_lenght", "product_description_lenght", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]

# The twelve numeric customer features, in model-input order.
NUMERIC_FEATURES = [
    "frequency", "recency", "monetary", "total_item", "unique_category",
    "payment_type_diversity", "avg_delivery_days", "avg_shipping_delay",
    "late_delivery_ratio", "avg_freight_ratio", "avg_freight_value", "avg_estimated_gap",
]

# Nominal customer attributes used by the association tests, in table order.
NOMINAL_FEATURES = [
    "customer_zip_code_prefix", "customer_city", "customer_state", "favorite_category",
    "dominant_payment_type",
]

# Column order of the customer feature table.
CUSTOMER_FEATURE_COLUMNS = [
    "customer_zip_code_prefix", "customer_city", "customer_state", "frequency", "recency",
    "monetary", "total_item", "unique_category", "favorite_category", "payment_type_diversity",
    "dominant_payment_type", "avg_delivery_days", "avg_shipping_delay", "late_delivery_ratio",
    "avg_freight_ratio", "avg_freight_value", "avg_estimated_gap",
]

STAR_TABLES = ["dim_customer", "dim_seller", "dim_product", "dim_order_info", "dim_date", "fact_sales"]
