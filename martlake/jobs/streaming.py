"""Jobs that run the streaming fact append and the streaming monthly order counts."""

from __future__ import annotations

from martlake.jobs.star import staged_sources, star_schema
from martlake.plans import star
from martlake.session import materialize, scratch_path
from martlake.streaming.fact_stream import run_fact_stream
from martlake.streaming.monthly_counts import run_monthly_counts
from martlake.streaming.sales_cells import run_sales_stream


def file_pattern(source_dir: str, name: str) -> str:
    """A glob matching the table's Parquet file, usable as a streaming source path."""
    return f"{source_dir.rstrip('/')}/{{{name}.parquet}}"


def stream_fact_sales_append(spark, source_dir):
    """Order lines read as a stream and appended to the fact table, against the static dimensions."""
    staged = staged_sources(spark, source_dir, ["purchase_orders", "order_customers", "order_payments",
                                                "products", "sellers"])
    attributes = star.order_attributes(staged["purchase_orders"], star.payment_summary(staged["order_payments"]))
    d_customer = star.dim_customer(staged["order_customers"])
    d_info = star.dim_order_info(attributes)
    keys = materialize(star.order_keys(attributes, d_customer, d_info), "order_keys")
    root = scratch_path(spark, "fact_stream")
    return run_fact_stream(spark, file_pattern(source_dir, "order_items"), keys,
                           star.dim_product(staged["products"]), star.dim_seller(staged["sellers"]),
                           f"{root}/fact_sales", f"{root}/checkpoint")


def stream_sales_cube(spark, source_dir):
    """Order lines read as a stream into the cells of the sales cube, against dimensions built once."""
    dimensions = star_schema(spark, source_dir)
    staged = staged_sources(spark, source_dir, ["purchase_orders", "order_payments"])
    attributes = star.order_attributes(staged["purchase_orders"], star.payment_summary(staged["order_payments"]))
    keys = star.order_keys(attributes, dimensions["dim_customer"], dimensions["dim_order_info"])
    root = scratch_path(spark, "sales_stream")
    return run_sales_stream(spark, file_pattern(source_dir, "order_items"), keys, dimensions, f"{root}/cells", f"{root}/checkpoint")


def stream_monthly_order_counts(spark, source_dir):
    """Orders per purchase month, kept as streaming state over the order files."""
    root = scratch_path(spark, "monthly_stream")
    return run_monthly_counts(spark, file_pattern(source_dir, "purchase_orders"), f"{root}/counts",
                              f"{root}/checkpoint")
