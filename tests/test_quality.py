"""Data-quality reports against their reference SQL, plus hand-made cases."""

from __future__ import annotations

import pytest

from conftest import assert_same
from martlake.jobs import quality as jobs
from martlake.operators import profiling
from martlake.plans import quality_sql as sql

CASES = [
    (jobs.null_profile, sql.NULL_PROFILE_SQL),
    (jobs.null_profile_by_status, sql.NULL_PROFILE_BY_STATUS_SQL),
    (jobs.duplicate_rows_report, sql.DUPLICATE_ROWS_REPORT_SQL),
    (jobs.duplicate_line_listing, sql.DUPLICATE_LINE_LISTING_SQL),
    (jobs.product_box_stats, sql.PRODUCT_BOX_STATS_SQL),
    (jobs.weight_outliers, sql.WEIGHT_OUTLIERS_SQL),
    (jobs.product_null_pattern, sql.PRODUCT_NULL_PATTERN_SQL),
    (jobs.reconcile_payments, sql.RECONCILE_PAYMENTS_SQL),
    (jobs.order_stage_delays, sql.ORDER_STAGE_DELAYS_SQL),
    (jobs.cancellation_stage, sql.CANCELLATION_STAGE_SQL),
    (jobs.monthly_order_counts, sql.MONTHLY_ORDER_COUNTS_SQL),
    (jobs.payment_type_shares, sql.PAYMENT_TYPE_SHARES_SQL),
    (jobs.source_orphan_report, sql.SOURCE_ORPHAN_REPORT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def test_box_stats_hand_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    row = profiling.box_stats(df, ["x"]).first()
    assert (row.q1, row.median, row.q3, row.upper_fence) == (1.75, 2.5, 4.75, 9.25)


def test_approx_quantiles_within_rank_bound(spark, odd_dir):
    import duckdb
    rows = jobs.approx_line_value_quantiles(spark, odd_dir).collect()
    con = duckdb.connect()
    for r in rows:
        vals = sorted(v for (v,) in con.sql(
            f"SELECT {r.column_name} FROM read_parquet('{odd_dir}/order_items.parquet') "
            f"WHERE {r.column_name} IS NOT NULL").fetchall())
        n = len(vals)
        below = sum(v < r.value for v in vals)
        at_or_below = sum(v <= r.value for v in vals)
        assert below - 0.01 * n <= r.q * n <= at_or_below + 0.01 * n


def test_nullity_correlation_and_linkage(spark):
    rows = [(None, None, 1.0), (None, None, 2.0), (1.0, 2.0, None), (1.0, None, 3.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    corr = {(r.column_a, r.column_b): r.correlation for r in profiling.nullity_correlation(df, df.columns).collect()}
    assert corr[("a", "b")] == pytest.approx(0.57735, abs=1e-5)
    link = profiling.nullity_linkage(df, df.columns).collect()
    assert link[0].left_group == "a" and link[0].right_group == "b" and link[-1].size == 3


def test_quantiles_equal_the_built_in_percentile(spark, odd_dir):
    from pyspark.sql import functions as F
    from martlake.operators.quantiles import exact_quantiles, long_values
    from martlake.schemas import PRODUCT_NUMERIC
    from martlake.sources.tables import read_source
    products = read_source(spark, odd_dir, "products")
    probs = [0.25, 0.5, 0.9]
    plain = long_values(products, PRODUCT_NUMERIC, ["product_category_name"]).groupBy("product_category_name", "_col").agg(
        F.count("_v").alias("n"), *[F.percentile("_v", p).alias(f"q_{i}") for i, p in enumerate(probs)])
    want = {(r.product_category_name, r._col): r for r in plain.collect()}
    got = {(r.product_category_name, r.column_name): r for r in exact_quantiles(
        products, PRODUCT_NUMERIC, probs, ["product_category_name"]).collect()}
    assert set(got) == set(want)
    for key, r in want.items():
        assert r.n == got[key].n
        for q in ("q_0", "q_1", "q_2"):
            assert r[q] == pytest.approx(got[key][q], abs=1e-9)


def test_rank_spans_equal_sorted_positions(spark, odd_dir):
    from bisect import bisect_left, bisect_right
    from martlake.operators.quantiles import long_values, value_spans
    from martlake.schemas import PRODUCT_NUMERIC
    from martlake.sources.tables import read_source
    long = long_values(read_source(spark, odd_dir, "products"), PRODUCT_NUMERIC)
    values = {}
    for r in long.collect():
        values.setdefault(r._col, []).append(r._v)
    want = sorted((c, v, len(vs), bisect_left(vs, v), bisect_right(vs, v)) for c, vs in ((c, sorted(vs)) for c, vs in values.items()) for v in set(vs))
    got = value_spans(long, ["_col"]).select("_col", "_v", "n", "_lo", "_hi")
    assert sorted(map(tuple, got.collect())) == want


def test_replaced_source_file_gives_new_quartiles(spark, odd_dir, tmp_path):
    from martlake.jobs.quality import product_box_stats
    products = spark.read.parquet(f"{odd_dir}/products.parquet")
    products.toPandas().to_parquet(f"{tmp_path}/products.parquet")
    before = product_box_stats(spark, str(tmp_path)).collect()
    products.limit(9).toPandas().to_parquet(f"{tmp_path}/products.parquet")
    after = product_box_stats(spark, str(tmp_path)).collect()
    (tmp_path / "fresh").mkdir()
    products.limit(9).toPandas().to_parquet(f"{tmp_path}/fresh/products.parquet")
    assert before != after and sorted(after) == sorted(product_box_stats(spark, f"{tmp_path}/fresh").collect())


def test_values_that_do_not_convert_become_null(spark):
    from martlake.sources.tables import conform
    raw = spark.createDataFrame([("o", "1", "12.5", "2021-01-02 03:04:05"), ("o", "2", "n/a", "soon")],
                                "order_id string, order_item_id string, price string, shipping_limit_date string")
    one, two = conform(raw, "order_items").orderBy("order_item_id").collect()
    assert one.price == 12.5 and one.shipping_limit_date is not None and two.price is None and two.shipping_limit_date is None


def test_preview_shows_rows_of_the_table(spark, odd_dir):
    shown = jobs.table_preview(spark, odd_dir)
    table = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/purchase_orders.parquet").select(*shown.columns).collect()]
    rows = [tuple(r) for r in shown.collect()]
    assert len(rows) == min(8, len(table)) and set(rows) <= set(table)
