"""Snapshots, incremental loads and the ETL run: laws and hand-made cases."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, rows_of_spark
from martlake.jobs import star as star_jobs
from martlake.jobs import warehouse as jobs
from martlake.plans import etl, star_sql, warehouse, warehouse_sql
from martlake.sources import snapshots


def test_extract_counts_and_snapshots(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="snap-")
    report = {r.table_name: r for r in etl.extract(spark, jobs.raw_sources(spark, odd_dir), root).collect()}
    assert set(report) == set(jobs.SOURCE_TABLES)
    for name, r in report.items():
        assert r.rows_read - r.rows_kept == r.rows_removed
        snap = spark.read.parquet(snapshots.latest_snapshot(spark, root, name))
        assert snap.count() == r.rows_kept
    again = {r.table_name: r for r in etl.extract(spark, jobs.raw_sources(spark, odd_dir), root).collect()}
    assert again == report
    assert len(snapshots.complete_runs(spark, root, "products")) == 2


def test_first_load_equals_batch_and_reload_adds_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="wh-")
    star = star_jobs.star_schema(spark, odd_dir)
    first = {r.table_name: r for r in warehouse.load_star(spark, root, star).collect()}
    for name, r in first.items():
        assert r.rows_before == 0 and r.rows_inserted == star[name].count() == r.rows_after
    second = {r.table_name: r for r in warehouse.load_star(spark, root, star).collect()}
    assert all(r.rows_inserted == 0 for r in second.values())


def test_incremental_keys_are_kept_and_extended(spark):
    root = tempfile.mkdtemp(prefix="wh-")
    schema = "customer_key long, customer_id string, customer_unique_id string, customer_city string, " \
             "customer_state string, is_current boolean"

    def batch(ids):
        rows = [(i + 1, c, "u" + c, "city", "ST", True) for i, c in enumerate(sorted(ids))]
        return spark.createDataFrame(rows, schema)

    empty = {n: spark.createDataFrame([], s) for n, s in {
        "dim_seller": "seller_key long, seller_id string, seller_city string, seller_state string, is_current boolean",
        "dim_product": "product_key long, product_id string, product_category_name string, product_weight_g double, "
                       "product_volume_cm3 double, product_photos_qty long",
        "dim_order_info": "order_info_key long, order_status string, payment_type string, "
                          "max_payment_installments long, is_late_delivery boolean",
        "dim_date": "date_key long, full_date date, day long, month long, year long, quarter long, "
                    "day_of_week long, is_weekend boolean, is_holiday boolean",
        "fact_sales": "order_id string, order_id_item long, date_key long, customer_key long, product_key long, "
                      "seller_key long, order_info_key long, price double, freight_value double, "
                      "total_item_value double"}.items()}
    warehouse.load_star(spark, root, {**empty, "dim_customer": batch(["B", "C"])}).collect()
    warehouse.load_star(spark, root, {**empty, "dim_customer": batch(["A", "B", "C"])}).collect()
    keys = {r.customer_id: r.customer_key for r in warehouse.read_table(spark, root, "dim_customer").collect()}
    assert keys == {"B": 1, "C": 2, "A": 3}
    third = {r.table_name: r.rows_inserted for r in
             warehouse.load_star(spark, root, {**empty, "dim_customer": batch(["A", "B", "C"])}).collect()}
    assert third["dim_customer"] == 0


def test_run_etl_counts_match_star_and_rerun_is_stable(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="etl-")
    first = rows_of_spark(etl.run_etl(spark, jobs.raw_sources(spark, odd_dir), root))
    assert_same(etl.run_etl(spark, jobs.raw_sources(spark, odd_dir), root), odd_dir, star_sql.STAR_COUNTS_SQL)
    assert rows_of_spark(warehouse.table_counts(spark, f"{root}/warehouse")) == first
    resumed = rows_of_spark(etl.run_etl(spark, {}, root, skip_extract=True))
    assert resumed == first


def test_resume_without_snapshots_fails(spark):
    with pytest.raises(FileNotFoundError):
        etl.run_etl(spark, {}, tempfile.mkdtemp(prefix="etl-"), skip_extract=True)


def test_foreign_keys_resolve(spark, odd_dir):
    rows = jobs.warehouse_foreign_key_check(spark, odd_dir).collect()
    assert len(rows) == 5 and all(r.dangling_rows == 0 for r in rows)
    fact = star_jobs.fact_sales_build(spark, odd_dir)
    nulls = {r.key_column: r.null_rows for r in rows}
    assert nulls["customer_key"] == fact.where(F.col("customer_key").isNull()).count()


def test_stage_inventory_lists_stages(spark, odd_dir):
    rows = jobs.stage_inventory(spark, odd_dir).collect()
    stages = {r.stage for r in rows}
    assert {"source", "snapshots", "star", "warehouse"} <= stages
    assert all(r.files > 0 and r.total_bytes > 0 for r in rows)


@pytest.mark.parametrize("job,query", [
    (jobs.extract_source_snapshots, warehouse_sql.EXTRACT_SOURCE_SNAPSHOTS_SQL),
    (jobs.load_warehouse_incremental, warehouse_sql.LOAD_WAREHOUSE_INCREMENTAL_SQL),
    (jobs.warehouse_table_counts, warehouse_sql.WAREHOUSE_TABLE_COUNTS_SQL),
    (jobs.warehouse_foreign_key_check, warehouse_sql.WAREHOUSE_FOREIGN_KEY_CHECK_SQL),
], ids=["extract", "load", "counts", "foreign_keys"])
def test_reports_match_reference_sql(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def test_tables_without_success_markers_keep_their_rows(spark, tmp_path):
    import pandas as pd
    from martlake.schemas import STAR_TABLES
    schemas = {n: "a long" for n in STAR_TABLES}
    (tmp_path / "dim_seller").mkdir()
    pd.DataFrame({"a": [1, 2]}).to_parquet(tmp_path / "dim_seller" / "part-0.parquet")
    for _ in range(2):
        warehouse.create_warehouse(spark, str(tmp_path), schemas)
    assert {n: warehouse.read_table(spark, str(tmp_path), n).count() for n in STAR_TABLES} == {n: 2 * (n == "dim_seller") for n in STAR_TABLES}


def test_refresh_twice_leaves_all_counts(spark, odd_dir, tmp_path):
    sources = jobs.raw_sources(spark, odd_dir)
    first = rows_of_spark(etl.refresh(spark, sources, str(tmp_path)))
    assert_same(etl.refresh(spark, sources, str(tmp_path)), odd_dir, warehouse_sql.REFRESH_WAREHOUSE_AND_CUBES_SQL)
    assert len(first) == 8
    saved = spark.table("iceberg_sales_growth_cube")
    assert rows_of_spark(saved) == rows_of_spark(warehouse.read_table(spark, f"{tmp_path}/warehouse", "iceberg_sales_growth_cube"))
    with pytest.raises(ValueError):
        etl.refresh(spark, sources, str(tmp_path / "other"), logistics_min_sup=0.95)
    assert not (tmp_path / "other").exists()
