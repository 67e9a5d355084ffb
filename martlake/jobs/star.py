"""Jobs that stage the sources, build the star schema and its iceberg cubes.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet file per source table, and returns a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.plans import cubes, star
from martlake.schemas import SOURCE_KEYS, STAR_TABLES
from martlake.operators.staging import stage
from martlake.plans.warehouse import replace_table
from martlake.session import checkpoint_root, materialize, scratch_path
from martlake.sources.tables import read_source, read_sources


log = logging.getLogger(__name__)


def staged_sources(spark: SparkSession, source_dir: str, names=None) -> dict[str, DataFrame]:
    return {n: t.df for n, t in star.stage_sources(read_sources(spark, source_dir, names)).items()}


def _stage_one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return stage(read_source(spark, source_dir, name), SOURCE_KEYS[name], name).df


def _stage_and_report(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Writes the staged table, logs how many rows were read, kept and removed, and returns it read back."""
    staged = stage(read_source(spark, source_dir, name), SOURCE_KEYS[name], name)
    rows = materialize(staged.df, name)
    log.info("staged %s: %s", name, staged.report())
    return rows


def stage_purchase_orders(spark, source_dir):
    """Orders with trimmed strings, only complete rows, exact repeats removed."""
    return _stage_and_report(spark, source_dir, "purchase_orders")


def stage_order_items(spark, source_dir):
    """Order lines with trimmed strings, only complete rows, exact repeats removed."""
    return _stage_and_report(spark, source_dir, "order_items")


def stage_order_payments(spark, source_dir):
    """Payments with trimmed strings, only complete rows, exact repeats removed."""
    return _stage_and_report(spark, source_dir, "order_payments")


def stage_order_customers(spark, source_dir):
    """Per-order customer records with trimmed strings, only complete rows, no repeats."""
    return _stage_and_report(spark, source_dir, "order_customers")


def stage_products(spark, source_dir):
    """Products with trimmed strings, only complete rows, exact repeats removed."""
    return _stage_and_report(spark, source_dir, "products")


def stage_sellers(spark, source_dir):
    """Sellers with trimmed strings, only complete rows, exact repeats removed."""
    return _stage_and_report(spark, source_dir, "sellers")


def payment_summary(spark, source_dir):
    """Per order: first non-null payment type by payment number, max installments."""
    return star.payment_summary(_stage_one(spark, source_dir, "order_payments"))


def dim_customer_build(spark, source_dir):
    return star.dim_customer(_stage_one(spark, source_dir, "order_customers"))


def dim_seller_build(spark, source_dir):
    return star.dim_seller(_stage_one(spark, source_dir, "sellers"))


def dim_product_build(spark, source_dir):
    return star.dim_product(_stage_one(spark, source_dir, "products"))


def dim_order_info_build(spark, source_dir):
    staged = staged_sources(spark, source_dir, ["purchase_orders", "order_payments"])
    summary = star.payment_summary(staged["order_payments"])
    return star.dim_order_info(star.order_attributes(staged["purchase_orders"], summary))


def dim_date_build(spark, source_dir):
    return star.dim_date(_stage_one(spark, source_dir, "purchase_orders"))


def star_schema(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return star.build_star(staged_sources(spark, source_dir))


def fact_sales_build(spark, source_dir):
    return star_schema(spark, source_dir)["fact_sales"]


def write_star(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the six star tables as Parquet under ``root``; return them read back."""
    spark = next(iter(tables.values())).sparkSession
    out = {}
    for name in STAR_TABLES:
        path = f"{root}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def star_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for the six star tables, as one small DataFrame."""
    parts = None
    for name in STAR_TABLES:
        one = tables[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        parts = one if parts is None else parts.unionByName(one)
    return parts


def build_star_schema(spark, source_dir):
    """Stage the sources, build and write the star tables, report their sizes."""
    written = write_star(star_schema(spark, source_dir), scratch_path(spark, "star"))
    return star_counts(written)


def _save_cube(cube: DataFrame, name: str) -> DataFrame:
    """Replaces the cube saved under this name in the shared folder."""
    return replace_table(cube, f"{checkpoint_root(cube.sparkSession)}/cubes", name)


def sales_cube(spark, source_dir):
    """Sales cells at min_sup 0.2 after keeping the top 500 by average line value."""
    result = cubes.sales_cube(star_schema(spark, source_dir), 0.2, 500)
    return _save_cube(result, cubes.SALES_CUBE)


def sales_cube_no_limit(spark, source_dir):
    result = cubes.sales_cube(star_schema(spark, source_dir), 0.1, None)
    return _save_cube(result, cubes.SALES_CUBE)


def sales_cube_all_cells(spark, source_dir):
    return cubes.sales_cells(star_schema(spark, source_dir))


def sales_cube_by_state(spark, source_dir):
    return cubes.sales_by_state(cubes.sales_cube(star_schema(spark, source_dir), 0.2, 500))


def logistics_cube(spark, source_dir):
    result = cubes.logistics_cube(star_schema(spark, source_dir), 0.1, 500)
    return _save_cube(result, cubes.LOGISTICS_CUBE)


def logistics_cube_no_limit(spark, source_dir):
    result = cubes.logistics_cube(star_schema(spark, source_dir), 0.1, None)
    return _save_cube(result, cubes.LOGISTICS_CUBE)


def logistics_cube_by_seller_state(spark, source_dir):
    return cubes.late_orders_by_seller_state(
        cubes.logistics_cube(star_schema(spark, source_dir), 0.1, 500))
