"""Staging, star schema and cubes against their reference SQL and laws."""

from __future__ import annotations

import pytest

from conftest import assert_same
from martlake.jobs import star as jobs
from martlake.plans import star_sql

STAR_CASES = [
    (jobs.stage_purchase_orders, star_sql.STAGE_PURCHASE_ORDERS_SQL),
    (jobs.stage_order_items, star_sql.STAGE_ORDER_ITEMS_SQL),
    (jobs.stage_order_payments, star_sql.STAGE_ORDER_PAYMENTS_SQL),
    (jobs.stage_order_customers, star_sql.STAGE_ORDER_CUSTOMERS_SQL),
    (jobs.stage_products, star_sql.STAGE_PRODUCTS_SQL),
    (jobs.stage_sellers, star_sql.STAGE_SELLERS_SQL),
    (jobs.payment_summary, star_sql.PAYMENT_SUMMARY_SQL),
    (jobs.dim_customer_build, star_sql.DIM_CUSTOMER_SQL),
    (jobs.dim_seller_build, star_sql.DIM_SELLER_SQL),
    (jobs.dim_product_build, star_sql.DIM_PRODUCT_SQL),
    (jobs.dim_order_info_build, star_sql.DIM_ORDER_INFO_SQL),
    (jobs.dim_date_build, star_sql.DIM_DATE_SQL),
    (jobs.fact_sales_build, star_sql.FACT_SALES_SQL),
    (jobs.build_star_schema, star_sql.STAR_COUNTS_SQL),
    (jobs.sales_cube, star_sql.SALES_CUBE_SQL),
    (jobs.sales_cube_no_limit, star_sql.SALES_CUBE_NO_LIMIT_SQL),
    (jobs.sales_cube_all_cells, star_sql.SALES_CUBE_ALL_CELLS_SQL),
    (jobs.sales_cube_by_state, star_sql.SALES_CUBE_BY_STATE_SQL),
    (jobs.logistics_cube, star_sql.LOGISTICS_CUBE_SQL),
    (jobs.logistics_cube_no_limit, star_sql.LOGISTICS_CUBE_NO_LIMIT_SQL),
    (jobs.logistics_cube_by_seller_state, star_sql.LOGISTICS_CUBE_BY_SELLER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", STAR_CASES, ids=[j.__name__ for j, _ in STAR_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", STAR_CASES[-8:], ids=[j.__name__ for j, _ in STAR_CASES[-8:]])
def test_cubes_match_reference_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


def test_dense_keys_are_one_to_n(spark, odd_dir):
    dim = jobs.dim_customer_build(spark, odd_dir)
    keys = sorted(r.customer_key for r in dim.select("customer_key").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_min_sup_out_of_range_fails(spark, sf_small):
    from martlake.plans import cubes
    with pytest.raises(ValueError):
        cubes.sales_cube({}, 0.05, 10)


def test_keys_number_the_sorted_rows_whatever_the_partitions(spark, odd_dir):
    from martlake.operators.keys import dense_keys
    from martlake.jobs.star import _stage_one
    rows = _stage_one(spark, odd_dir, "order_customers").select("customer_id", "customer_city").distinct()
    want = [(i, *r) for i, r in enumerate(sorted(map(tuple, rows.collect()), key=lambda r: tuple((v is None, v and v.encode()) for v in r)), 1)]
    for parts in (None, 7):
        assert sorted(map(tuple, dense_keys(rows, rows.columns, "k", num_partitions=parts).collect())) == want


def test_replaced_source_file_gives_new_sellers(spark, odd_dir, tmp_path):
    from martlake.jobs.star import dim_seller_build
    sellers = spark.read.parquet(f"{odd_dir}/sellers.parquet").dropna()
    sellers.toPandas().to_parquet(f"{tmp_path}/sellers.parquet")
    assert dim_seller_build(spark, str(tmp_path)).count() == sellers.distinct().count() > 5
    sellers.limit(5).toPandas().to_parquet(f"{tmp_path}/sellers.parquet")
    assert dim_seller_build(spark, str(tmp_path)).count() == 5
