"""Marketplace data-quality reports over the raw source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.columns import hours_between, round_half_even, strip_spaces
from martlake.operators import profiling
from martlake.schemas import SOURCE_KEYS


def null_profile(sources: dict[str, DataFrame]) -> DataFrame:
    """Type, null count and null percentage of every column of every table."""
    out = None
    for name, df in sources.items():
        part = profiling.null_profile(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_rows_report(sources: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in sources.items():
        part = profiling.duplicate_summary(df, SOURCE_KEYS[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def order_stage_delays(orders: DataFrame) -> DataFrame:
    """Approval, carrier and delivery delays in hours per order, and any negative one."""
    approval = hours_between("order_approved_at", "order_purchase_timestamp")
    carrier = hours_between("order_delivered_carrier_date", "order_approved_at")
    delivery = hours_between("order_delivered_customer_date", "order_delivered_carrier_date")
    return orders.select(
        "order_id", approval.alias("approval_delay_h"), carrier.alias("carrier_delay_h"),
        delivery.alias("delivery_delay_h"),
        F.coalesce((approval < 0) | (carrier < 0) | (delivery < 0), F.lit(False)).alias("has_violation"))


def cancellation_stage(orders: DataFrame) -> DataFrame:
    """Canceled orders by how far they got: none, approved, carrier, delivered, other."""
    a = F.col("order_approved_at").isNotNull()
    c = F.col("order_delivered_carrier_date").isNotNull()
    d = F.col("order_delivered_customer_date").isNotNull()
    stage = (F.when(~a, "none").when(a & ~c & ~d, "approved").when(a & c & ~d, "carrier")
             .when(a & c & d, "delivered").otherwise("other"))
    return orders.where(strip_spaces("order_status") == "canceled") \
        .groupBy(stage.alias("stage")).agg(F.count(F.lit(1)).alias("orders"))


def reconcile_payments(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: summed payments vs summed price + freight of its distinct lines.

    Both sides are reduced to one row per order before the joins.
    """
    paid = payments.dropDuplicates().groupBy("order_id").agg(F.sum("payment_value").alias("payment_total"))
    lines = items.dropDuplicates().groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total"),
        F.count(F.lit(1)).alias("_lines"))
    joined = orders.select("order_id").join(paid, "order_id", "left").join(lines, "order_id", "left")
    diff = round_half_even(F.col("payment_total") - F.col("items_total"), 2)
    return joined.select("order_id", "payment_total", "items_total", diff.alias("difference"),
                         F.coalesce(diff == 0, F.lit(False)).alias("matches"))


def source_orphan_report(sources: dict[str, DataFrame]) -> DataFrame:
    """Rows (and distinct ids) whose reference finds no row in the referenced table."""
    checks = [
        ("item_order", "order_items", "order_id", "purchase_orders", "order_id"),
        ("item_product", "order_items", "product_id", "products", "product_id"),
        ("item_seller", "order_items", "seller_id", "sellers", "seller_id"),
        ("payment_order", "order_payments", "order_id", "purchase_orders", "order_id"),
        ("order_customer", "purchase_orders", "customer_id", "order_customers", "customer_id"),
    ]
    out = None
    for name, child, ref, parent, key in checks:
        refs = sources[child].select(F.col(ref).alias("_ref")).where(F.col("_ref").isNotNull())
        known = sources[parent].select(F.col(key).alias("_ref")).distinct()
        orphans = refs.join(known, "_ref", "left_anti")
        part = orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                           F.count_distinct("_ref").alias("orphan_ids")) \
            .select(F.lit(name).alias("check_name"), "orphan_rows", "orphan_ids")
        out = part if out is None else out.unionByName(part)
    return out


def approx_quantiles(df: DataFrame, cols, probs, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) per column, one aggregation."""
    agg = df.agg(*[F.percentile_approx(F.col(c), list(probs), accuracy).alias(f"_q{i}")
                   for i, c in enumerate(cols)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("q"),
                 F.col(f"_q{i}")[j].cast("double").alias("value"))
        for i, c in enumerate(cols) for j, p in enumerate(probs)]))
    return agg.select(rows.alias("_s")).select("_s.*")
