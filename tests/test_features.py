"""Customer feature groups against their reference SQL, and hand-made cases."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same
from martlake.jobs import features as jobs
from martlake.operators.modes import mode_or_last, with_frequencies
from martlake.plans import features as fx
from martlake.plans import features_sql as sql
from martlake.sources.tables import read_sources

CASES = [
    (jobs.rfm_features, sql.RFM_FEATURES_SQL),
    (jobs.home_location, sql.HOME_LOCATION_SQL),
    (jobs.basket_features, sql.BASKET_FEATURES_SQL),
    (jobs.payment_features, sql.PAYMENT_FEATURES_SQL),
    (jobs.delivery_features, sql.DELIVERY_FEATURES_SQL),
    (jobs.freight_features, sql.FREIGHT_FEATURES_SQL),
    (jobs.customer_features, sql.CUSTOMER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, query):
    assert_same(job(spark, odd_dir), odd_dir, query)


def test_feature_table_matches_reference_sql(spark, sf_mid):
    assert_same(jobs.customer_features(spark, sf_mid), sf_mid, sql.CUSTOMER_FEATURES_SQL)


@pytest.mark.parametrize("values,expected", [
    (["a", "a", "b"], "a"),
    (["a", "a", "b", "b", "c"], "c"),
    (["a", "b", None], None),
])
def test_mode_or_last(spark, values, expected):
    t0 = dt.datetime(2024, 1, 1)
    rows = [("p", t0 + dt.timedelta(hours=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, v string")
    out = mode_or_last(df, "k", ["v"], ["ts"]).collect()
    assert out[0]["v"] == expected


def test_only_people_are_written_on_the_way_to_the_feature_table(spark, sf_small, monkeypatch):
    written = []
    monkeypatch.setattr(fx, "materialize", lambda df, purpose: written.append(df.select(fx.PERSON)) or df)
    jobs.feature_table(spark, sf_small)
    assert [df.count() for df in written] == [df.distinct().count() for df in written] and len(written) == 1


def test_tasks_hold_a_bounded_number_of_orders(spark, sf_small, monkeypatch):
    monkeypatch.setattr(fx, "TASK_ORDERS", 10)
    orders = read_sources(spark, sf_small, ["purchase_orders"])["purchase_orders"].count()
    assert jobs.order_rows(spark, sf_small).rdd.getNumPartitions() == -(-orders // 10)


def test_features_are_aggregated_without_tables_of_values_in_memory(spark, sf_small, capsys):
    fx.line_features(jobs.order_rows(spark, sf_small)).explain()
    assert capsys.readouterr().out.split("Exchange hashpartitioning(customer_unique_id")[0].count("ObjectHashAggregate") == 0


def test_frequencies_take_one_pass_and_one_sort_for_each_column(spark, capsys):
    df = spark.createDataFrame([("p", "a", "x", 1), ("p", "b", "x", 2), ("p", "a", None, 3)], "k string, v string, w string, other int")
    counted = with_frequencies(df, "k", ["v", "w"])
    counted.explain()
    plan = capsys.readouterr().out
    assert plan.count("- Window [") == plan.count("- Sort [") == 2
    assert {(r.other, r._n_v, r._n_w) for r in counted.collect()} == {(1, 2, 2), (2, 1, 2), (3, 2, 0)}
