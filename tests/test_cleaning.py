"""Product and order repairs against reference SQL and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same
from martlake.jobs import cleaning as jobs
from martlake.plans import cleaning_sql as sql
from martlake.plans.quality import order_stage_delays

CASES = [
    (jobs.replace_weight_outliers, sql.REPLACE_WEIGHT_OUTLIERS_SQL),
    (jobs.fill_empty_products, sql.FILL_EMPTY_PRODUCTS_SQL),
    (jobs.impute_product_sizes, sql.IMPUTE_PRODUCT_SIZES_SQL),
    (jobs.impute_category_from_donors, sql.IMPUTE_CATEGORY_FROM_DONORS_SQL),
    (jobs.clean_products, sql.CLEAN_PRODUCTS_SQL),
    (jobs.compare_numeric_cleaning, sql.COMPARE_NUMERIC_CLEANING_SQL),
    (jobs.compare_counts_cleaning, sql.COMPARE_COUNTS_CLEANING_SQL),
    (jobs.repair_delivery_date, sql.REPAIR_DELIVERY_DATE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def test_clean_products_matches_sql_at_mid_scale(spark, sf_mid):
    assert_same(jobs.clean_products(spark, sf_mid), sf_mid, sql.CLEAN_PRODUCTS_SQL)


PRODUCT_SCHEMA = ("product_id string, product_category_name string, product_name_lenght double, "
                  "product_description_lenght double, product_photos_qty double, product_weight_g double, "
                  "product_length_cm double, product_height_cm double, product_width_cm double")
