"""Jobs that repair the product and order tables and compare before with after."""

from __future__ import annotations

from martlake.plans import cleaning
from martlake.schemas import PRODUCT_NUMERIC
from martlake.session import materialize, scratch_path
from martlake.sources.export import write_csv
from martlake.sources.tables import read_source


def _products(spark, source_dir):
    return read_source(spark, source_dir, "products")


def _orders(spark, source_dir):
    return read_source(spark, source_dir, "purchase_orders")


def replace_weight_outliers(spark, source_dir):
    """Weights above 25 kg become the median normal weight of their category."""
    return cleaning.replace_weight_outliers(_products(spark, source_dir))


def fill_empty_products(spark, source_dir):
    """Products with every attribute missing become 'Unknown' with zeros."""
    return cleaning.fill_empty_products(_products(spark, source_dir))


def impute_product_sizes(spark, source_dir):
    """Missing weight and sizes take their category's median."""
    return cleaning.impute_product_sizes(_products(spark, source_dir))


def impute_category_from_donors(spark, source_dir):
    """Missing descriptive attributes taken from products of identical weight and size."""
    return cleaning.impute_category_from_donors(_products(spark, source_dir))


def clean_products(spark, source_dir):
    """The full product repair, written as CSV with a header."""
    cleaned = materialize(cleaning.clean_products(_products(spark, source_dir)), "clean_products")
    write_csv(cleaned, scratch_path(spark, "clean_products"))
    return cleaned


def repair_delivery_date(spark, source_dir):
    return cleaning.repair_delivery_date(_orders(spark, source_dir))


def clean_orders(spark, source_dir):
    """Order timestamps repaired in four chained passes."""
    return cleaning.clean_orders(_orders(spark, source_dir))


def compare_numeric_cleaning(spark, source_dir):
    before = _products(spark, source_dir)
    return cleaning.compare_numeric(before, cleaning.clean_products(before), PRODUCT_NUMERIC)


def compare_counts_cleaning(spark, source_dir):
    before = _products(spark, source_dir)
    return cleaning.compare_counts(before, cleaning.clean_products(before), "product_category_name")
