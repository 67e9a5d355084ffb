"""Jobs that profile the raw source tables and report quality problems."""

from __future__ import annotations

from pyspark.sql import functions as F

from martlake.operators import profiling
from martlake.operators.sampling import preview
from martlake.plans import quality
from martlake.schemas import PRODUCT_DESCRIPTIVE, PRODUCT_NUMERIC, SOURCE_TABLES
from martlake.sources.tables import read_source, read_sources


def null_profile(spark, source_dir):
    """Type, null count and null percentage of each column of the six source tables."""
    return quality.null_profile(read_sources(spark, source_dir, SOURCE_TABLES))


def null_profile_by_status(spark, source_dir):
    """Null counts of each order column within each exact order status."""
    return profiling.null_profile_by(read_source(spark, source_dir, "purchase_orders"), "order_status")


def duplicate_rows_report(spark, source_dir):
    """Per table: rows, exact repeats, and keys carried by more than one distinct row."""
    return quality.duplicate_rows_report(read_sources(spark, source_dir, SOURCE_TABLES))


def duplicate_line_listing(spark, source_dir):
    """Every order line occurring more than once, with its number of copies."""
    return profiling.repeated_rows(read_source(spark, source_dir, "order_items"))


def product_box_stats(spark, source_dir):
    """Box-plot statistics and 1.5 x IQR fences of the numeric product columns."""
    return profiling.box_stats(read_source(spark, source_dir, "products"), PRODUCT_NUMERIC)


def weight_outliers(spark, source_dir):
    """Products whose weight lies outside the 1.5 x IQR fences of weight."""
    return profiling.iqr_outliers(read_source(spark, source_dir, "products"), "product_id", "product_weight_g")


def _product_columns(spark, source_dir):
    products = read_source(spark, source_dir, "products")
    return products, [c for c in products.columns if c != "product_id"]


def product_nullity_correlation(spark, source_dir):
    """Correlation of null indicators between partly-null product columns."""
    products = read_source(spark, source_dir, "products")
    return profiling.nullity_correlation(products, products.columns)


def product_nullity_linkage(spark, source_dir):
    """Average-linkage merge order of product columns that go missing together."""
    products, cols = _product_columns(spark, source_dir)
    return profiling.nullity_linkage(products, cols)


def product_null_pattern(spark, source_dir):
    """Products whose four descriptive attributes are all missing."""
    return profiling.rows_with_nulls(read_source(spark, source_dir, "products"), PRODUCT_DESCRIPTIVE, "all")


def reconcile_payments(spark, source_dir):
    """Per order: payments against price plus freight of its lines."""
    t = read_sources(spark, source_dir, ["purchase_orders", "order_items", "order_payments"])
    return quality.reconcile_payments(t["purchase_orders"], t["order_items"], t["order_payments"])


def order_stage_delays(spark, source_dir):
    return quality.order_stage_delays(read_source(spark, source_dir, "purchase_orders"))


def cancellation_stage(spark, source_dir):
    return quality.cancellation_stage(read_source(spark, source_dir, "purchase_orders"))


def monthly_order_counts(spark, source_dir):
    """Orders per UTC purchase month."""
    return profiling.monthly_counts(read_source(spark, source_dir, "purchase_orders"),
                                    "order_purchase_timestamp")


def payment_type_shares(spark, source_dir):
    """Rows and percentage share of each exact payment type."""
    return profiling.value_counts(read_source(spark, source_dir, "order_payments"), "payment_type")


def source_orphan_report(spark, source_dir):
    """Raw references to rows that do not exist in the referenced table."""
    return quality.source_orphan_report(read_sources(spark, source_dir, SOURCE_TABLES))


def approx_line_value_quantiles(spark, source_dir):
    """Approximate quartiles of line price and freight, one pass, bounded memory."""
    items = read_source(spark, source_dir, "order_items")
    return quality.approx_quantiles(items, ["price", "freight_value"], [0.25, 0.5, 0.75])


def table_preview(spark, source_dir):
    """Any eight orders, for a quick look."""
    return preview(read_source(spark, source_dir, "purchase_orders"), 8)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"F", "quality", "profiling"}]
