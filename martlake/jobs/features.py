"""Jobs that derive per-person customer features from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlake.plans import features as fx
from martlake.session import materialize, scratch_path
from martlake.sources.export import write_csv
from martlake.sources.tables import read_sources

FEATURE_SOURCES = ["purchase_orders", "order_customers", "order_payments", "order_items", "products"]


def order_rows(spark: SparkSession, source_dir: str, **parts: bool) -> DataFrame:
    return fx.order_rows(read_sources(spark, source_dir, FEATURE_SOURCES), **parts)


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer feature table of the given source tables (not written)."""
    return fx.customer_features(read_sources(spark, source_dir, FEATURE_SOURCES))


def rfm_features(spark, source_dir):
    """Recency, frequency and monetary value per person over delivered orders."""
    return fx.rfm(order_rows(spark, source_dir, lines=False))


def home_location(spark, source_dir):
    """Most frequent zip prefix, city and state per person (else the latest order's)."""
    return fx.home_location(order_rows(spark, source_dir, payments=False, lines=False))


def _line_columns(spark, source_dir, cols):
    return fx.line_features(order_rows(spark, source_dir)).select(fx.PERSON, *cols)


def basket_features(spark, source_dir):
    return _line_columns(spark, source_dir, ["total_item", "unique_category", "favorite_category"])


def payment_features(spark, source_dir):
    return _line_columns(spark, source_dir, ["payment_type_diversity", "dominant_payment_type"])


def _line_averages(spark, source_dir, cols):
    return fx.line_averages(order_rows(spark, source_dir)).select(fx.PERSON, *cols)


def delivery_features(spark, source_dir):
    return _line_averages(spark, source_dir, [
        "avg_delivery_days", "avg_shipping_delay", "avg_estimated_gap", "late_delivery_ratio"])


def freight_features(spark, source_dir):
    return _line_averages(spark, source_dir, ["avg_freight_ratio", "avg_freight_value"])


def customer_features(spark, source_dir):
    """Build the feature table, write it as CSV with a header, return it."""
    table = materialize(feature_table(spark, source_dir), "customer_features")
    write_csv(table, scratch_path(spark, "customer_features"))
    return table
