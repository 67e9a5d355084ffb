"""Customers over time, against SQL and hand-made cases; late-delivery scores against the outcome."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from conftest import assert_same
from martlake.jobs import customers as jobs
from martlake.plans import customers, customers_sql, delivery_risk
from martlake.sources.tables import read_source


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_jobs_equal_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(jobs.customer_location_history(spark, source), source, customers_sql.CUSTOMER_LOCATION_HISTORY_SQL)
    assert_same(jobs.cohort_retention(spark, source), source, customers_sql.COHORT_RETENTION_SQL)


def made_up(spark, rows):
    """Orders and their customer records from (order, person, day, city, state)."""
    orders = [(o, f"c{o}", " delivered", day and dt.datetime(*day)) for o, _, day, _, _ in rows]
    people = [(f"c{o}", person, city, state) for o, person, _, city, state in rows]
    return (spark.createDataFrame(orders, "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp"),
            spark.createDataFrame(people, "customer_id string, customer_unique_id string, customer_city string, customer_state string"))


def test_return_to_an_old_place_starts_a_new_version(spark):
    rows = [("1", "p", (2023, 1, 1), "Rome ", "A"), ("2", "p", (2023, 2, 1), "rome", "A"), ("3", "p", (2023, 3, 1), "oslo", "A"), ("4", "p", (2023, 4, 1), "rome", "A"),
            ("5", "q", (2023, 1, 1), "x", "A"), ("6", "q", (2023, 1, 1), "y", "A"), ("7", "q", None, "z", "A"), ("8", "q", (2023, 9, 1), " ", "A"), ("9", None, (2023, 1, 1), "x", "A")]
    found = sorted(customers.location_history(*made_up(spark, rows)).collect())
    assert [(r[0], r[1], r.valid_from.month, r.valid_to and r.valid_to.month, r.is_current) for r in found] == [
        ("p", "oslo", 3, 4, False), ("p", "rome", 1, 3, False), ("p", "rome", 4, None, True), ("q", "y", 1, None, True)]


def test_retention_over_a_new_year(spark):
    rows = [("1", "p", (2022, 12, 31), "", ""), ("2", "p", (2023, 2, 1), "", ""), ("3", "p", (2023, 2, 2), "", ""), ("4", "q", (2022, 12, 1), "", ""), ("5", "r", (2023, 2, 1), "", "")]
    found = sorted(map(tuple, customers.cohort_retention(*made_up(spark, rows)).collect()))
    assert found == [("2022-12", 0, 2, 2, 1.0), ("2022-12", 2, 2, 1, 0.5), ("2023-02", 0, 1, 1, 1.0)]


def test_late_orders_score_higher(spark, sf_mid):
    scores = jobs.late_delivery_risk(spark, sf_mid)
    orders = read_source(spark, sf_mid, "purchase_orders")
    wanted = orders.where((F.col("order_purchase_timestamp") >= "2023-07-01") & F.col("order_delivered_carrier_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull())
    assert scores.columns == ["order_id", "late_risk"] and scores.where("late_risk between 0 and 1").count() == scores.count() == wanted.count()
    outcome = scores.join(orders.where("trim(order_status) = 'delivered' and order_delivered_customer_date is not null"), "order_id") \
        .selectExpr("late_risk", "order_delivered_customer_date > order_estimated_delivery_date AS late").toPandas()
    late, punctual = outcome.late_risk[outcome.late], outcome.late_risk[~outcome.late]
    assert len(late) >= 50
    right = sum((punctual < x).sum() + 0.5 * (punctual == x).sum() for x in late) / (len(late) * len(punctual))
    assert right >= 0.85 and abs(outcome.late_risk.mean() - outcome.late.mean()) <= 0.03


def test_risk_without_late_or_any_past_orders(spark, odd_dir):
    tables = {n: read_source(spark, odd_dir, n) for n in ("purchase_orders", "order_items", "order_customers", "products", "sellers")}
    shipped = delivery_risk.pickup_facts(**tables)
    for past in (shipped.where("late = 0"), shipped.limit(0)):
        scored = delivery_risk.fit_risk(past).score(shipped.where(delivery_risk.is_new()))
        assert scored.where("late_risk = 0").count() == scored.count()


def test_scores_are_those_of_the_regression_without_shipping_it(spark):
    rows = [("A" if i % 3 else None, "B", float(i % 7), float(i % 2), float(i % 5), 1.0 + i % 4, None if i % 9 == 0 else 2.0, 1.0, float(i % 3), float(i * i % 11 > 4)) for i in range(200)]
    past = spark.createDataFrame(rows, "seller_state string, customer_state string, time_left double, overdue double, transit double, handling double, weight double, lines double, freight double, late double")
    model = delivery_risk.fit_risk(past)
    scored = model.score(past)
    both = model.regression.transform(scored).withColumn("expected", vector_to_array("probability")[1])
    assert both.where("abs(late_risk - expected) < 1e-9").count() == 200
    assert "UDF" not in scored._jdf.queryExecution().optimizedPlan().toString()
