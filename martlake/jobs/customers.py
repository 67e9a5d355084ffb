"""Jobs that follow customers over time and rate the risk of late deliveries."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from martlake.plans import customers, delivery_risk
from martlake.session import materialize, scratch_path
from martlake.sources.tables import read_source, read_sources

log = logging.getLogger(__name__)


def customer_location_history(spark, source_dir):
    """Every city and state that a person ordered from, with the period in which it was valid."""
    return customers.location_history(read_source(spark, source_dir, "purchase_orders"), read_source(spark, source_dir, "order_customers"))


def cohort_retention(spark, source_dir):
    """Share of the people who first bought in a month that buy again in each later month."""
    return customers.cohort_retention(read_source(spark, source_dir, "purchase_orders"), read_source(spark, source_dir, "order_customers"))


def late_delivery_risk(spark, source_dir):
    """Learns from orders before July 2023, saves the model, scores the newer orders and logs how good the scores are."""
    tables = read_sources(spark, source_dir, ["purchase_orders", "order_items", "order_customers", "products", "sellers"])
    shipped = materialize(delivery_risk.pickup_facts(**tables), "shipped_orders")
    model = delivery_risk.fit_risk(shipped.where(delivery_risk.is_past() & F.col("late").isNotNull()))
    model.save(scratch_path(spark, "late_delivery_model"))
    scored = materialize(model.score(shipped.where(delivery_risk.is_new())), "late_risk")
    log.info("late deliveries: %s", delivery_risk.quality(scored))
    return scored.select("order_id", "late_risk")
