"""Seller and price reports against their reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same
from martlake.jobs import reports as jobs
from martlake.plans import reports_sql as sql

CASES = [
    (jobs.seller_late_rate, sql.SELLER_LATE_RATE_SQL),
    (jobs.category_price_bands, sql.CATEGORY_PRICE_BANDS_SQL),
    (jobs.category_sales_growth, sql.CATEGORY_SALES_GROWTH_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, sf_small, job, query):
    for source_dir in (odd_dir, sf_small):
        assert_same(job(spark, source_dir), source_dir, query)


def test_growth_skips_no_month(spark):
    rows = [(2022 * 12 + 11, "a", 50.0), (2023 * 12, "a", 100.0), (2023 * 12 + 2, "a", 150.0), (2023 * 12, None, 1.0), (2023 * 12 + 1, None, 3.0)]
    found = jobs.with_growth(spark.createDataFrame(rows, "at int, product_category_name string, total_revenue double"))
    assert sorted(map(tuple, found.collect()), key=repr) == [
        ("2022-12", "a", 50.0, 0.0, None), ("2023-01", "a", 100.0, 50.0, 1.0), ("2023-01", None, 1.0, 0.0, None),
        ("2023-02", None, 3.0, 1.0, 2.0), ("2023-03", "a", 150.0, 0.0, None)]
