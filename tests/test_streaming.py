"""Streaming jobs equal their batch counterparts, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import tempfile

from conftest import assert_same, rows_of_spark
from martlake.jobs import quality as quality_jobs
from martlake.jobs import star as star_jobs
from martlake.jobs import streaming as jobs
from martlake.plans import star
from martlake.streaming.fact_stream import run_fact_stream
from martlake.streaming.monthly_counts import run_monthly_counts
from martlake.streaming.sales_cells import STREAM_SALES_CUBE_RESULT_SQL, current_cells, run_sales_stream


def test_stream_fact_equals_batch_fact(spark, odd_dir):
    assert rows_of_spark(jobs.stream_fact_sales_append(spark, odd_dir)) == \
        rows_of_spark(star_jobs.fact_sales_build(spark, odd_dir))


def test_stream_monthly_counts_equal_batch(spark, odd_dir):
    assert rows_of_spark(jobs.stream_monthly_order_counts(spark, odd_dir)) == \
        rows_of_spark(quality_jobs.monthly_order_counts(spark, odd_dir))


def _split(spark, df, root, parts):
    """Write ``df`` as ``parts`` files under ``root`` (one per arriving chunk)."""
    from pyspark.sql import functions as F
    tagged = df.withColumn("_chunk", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        tagged.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{root}/chunk={i}")


def test_restart_after_stop_has_no_loss_or_repeats(spark, odd_dir):
    from martlake.sources.tables import read_source
    work = tempfile.mkdtemp(prefix="stream-")
    items = read_source(spark, odd_dir, "order_items")
    # Two chunks arrive first, then the rest; the stream is stopped in between.
    _split(spark, items, f"{work}/all", 4)
    staged = star_jobs.staged_sources(spark, odd_dir, ["purchase_orders", "order_customers", "order_payments",
                                                       "products", "sellers"])
    attrs = star.order_attributes(staged["purchase_orders"], star.payment_summary(staged["order_payments"]))
    keys = star.order_keys(attrs, star.dim_customer(staged["order_customers"]), star.dim_order_info(attrs))
    dims = (star.dim_product(staged["products"]), star.dim_seller(staged["sellers"]))
    import shutil
    shutil.copytree(f"{work}/all/chunk=0", f"{work}/in/chunk=0")
    shutil.copytree(f"{work}/all/chunk=1", f"{work}/in/chunk=1")
    run_fact_stream(spark, f"{work}/in/*/*.parquet", keys, *dims, f"{work}/fact", f"{work}/ckpt")
    shutil.copytree(f"{work}/all/chunk=2", f"{work}/in/chunk=2")
    shutil.copytree(f"{work}/all/chunk=3", f"{work}/in/chunk=3")
    final = run_fact_stream(spark, f"{work}/in/*/*.parquet", keys, *dims, f"{work}/fact", f"{work}/ckpt")
    assert rows_of_spark(final) == rows_of_spark(star_jobs.fact_sales_build(spark, odd_dir))


def test_monthly_restart_does_not_double_count(spark, odd_dir):
    from martlake.sources.tables import read_source
    work = tempfile.mkdtemp(prefix="stream-")
    _split(spark, read_source(spark, odd_dir, "purchase_orders"), f"{work}/in", 3)
    run_monthly_counts(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ckpt")
    again = run_monthly_counts(spark, f"{work}/in/*/*.parquet", f"{work}/out", f"{work}/ckpt")
    assert rows_of_spark(again) == rows_of_spark(quality_jobs.monthly_order_counts(spark, odd_dir))


def test_sales_cells_in_parts_with_repeats_and_a_restart(spark, odd_dir):
    from martlake.sources.tables import read_source
    work = tempfile.mkdtemp(prefix="stream-")
    items = read_source(spark, odd_dir, "order_items")
    dims = star_jobs.star_schema(spark, odd_dir)
    staged = star_jobs.staged_sources(spark, odd_dir, ["purchase_orders", "order_payments"])
    attrs = star.order_attributes(staged["purchase_orders"], star.payment_summary(staged["order_payments"]))
    keys = star.order_keys(attrs, dims["dim_customer"], dims["dim_order_info"])
    run = lambda: run_sales_stream(spark, f"{work}/in/*/*.parquet", keys, dims, f"{work}/cells", f"{work}/ckpt", 1)
    _split(spark, items, f"{work}/in", 2)
    run()
    # The whole table arrives once more, so that every line is repeated across the restart.
    items.coalesce(1).write.parquet(f"{work}/in/again")
    assert_same(run(), odd_dir, STREAM_SALES_CUBE_RESULT_SQL)
    assert rows_of_spark(run()) == rows_of_spark(current_cells(spark, f"{work}/cells"))


def test_streamed_sales_cube_equals_batch(spark, sf_small):
    assert_same(jobs.stream_sales_cube(spark, sf_small), sf_small, STREAM_SALES_CUBE_RESULT_SQL)
