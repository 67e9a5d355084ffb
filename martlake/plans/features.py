"""Per-person customer features over delivered orders.

Three grains feed the features: O (delivered orders with their customer
record), OP (O left-joined to payments) and OPI (OP left-joined to order
lines and products, so a line counts once per payment row). Orders carry their
payments and lines as arrays while they are dealt to the tasks by person. There
they unfold into OPI rows, of which two flags mark those that stand for an O or
OP row, and one aggregation yields all features.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.columns import days_between, is_late, strip_spaces
from martlake.operators.modes import distinct_values, frequent_or_last, mode_or_last, with_frequencies
from martlake.schemas import CUSTOMER_FEATURE_COLUMNS
from martlake.session import materialize

PERSON = "customer_unique_id"
HOME = ["customer_zip_code_prefix", "customer_city", "customer_state"]
OPI_ORDER = ["order_purchase_timestamp", "order_id", "payment_sequential", "order_item_id"]
O_ORDER = ["order_purchase_timestamp", "order_id"]
TASK_ORDERS = 50_000


def task_count(orders: DataFrame) -> int:
    """Partitions that hold some ``TASK_ORDERS`` orders each, so that a task sorts and groups its
    rows in memory however many orders there are."""
    return max(int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(orders.count() / TASK_ORDERS))


def delivered_orders(orders: DataFrame, customers: DataFrame, tasks: int) -> DataFrame:
    """O rows: orders whose trimmed status is 'delivered', with their customer record.

    Orders and customer records carry a unique key, so they hold no exact
    repeats to remove; lines and payments may, and are de-duplicated.
    """
    o = orders.where(strip_spaces("order_status") == "delivered").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    return o.join(customers.select("customer_id", PERSON, *HOME).repartition(tasks, "customer_id"), "customer_id", "inner").drop("customer_id")


def _by_order(rows: DataFrame, name: str, cols) -> DataFrame:
    """One row per order with the array ``name`` of its rows, which lie together by order."""
    return rows.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(*cols))).alias(name))


def payments_by_order(payments: DataFrame, tasks: int) -> DataFrame:
    """The distinct payment rows of each order."""
    return _by_order(payments.where("order_id IS NOT NULL").repartition(tasks, "order_id").dropDuplicates(), "payments", ["payment_sequential", "payment_type", "payment_value"])


def lines_by_order(items: DataFrame, products: DataFrame, tasks: int) -> DataFrame:
    """The distinct lines of each order with the categories of their products."""
    cols = ["order_item_id", "price", "freight_value", "product_category_name"]
    lines = items.where("order_id IS NOT NULL").repartition(tasks, "product_id").dropDuplicates()
    lines = lines.join(products.select("product_id", "product_category_name"), "product_id", "left")
    return _by_order(lines.select("order_id", *cols).repartition(tasks, "order_id"), "lines", cols)


def order_rows(sources: dict[str, DataFrame], payments: bool = True, lines: bool = True) -> DataFrame:
    """O, OP or OPI rows, all of a person in one partition and in a fixed order, so that
    sums of fractions come out alike on every run.

    ``new_order`` marks one row of each O row, ``new_payment`` one of each OP row.
    """
    tasks = task_count(sources["purchase_orders"])
    rows = delivered_orders(sources["purchase_orders"], sources["order_customers"], tasks)
    if payments:
        rows = rows.join(payments_by_order(sources["order_payments"], tasks), "order_id", "left")
    if lines:
        rows = rows.join(lines_by_order(sources["order_items"], sources["products"], tasks), "order_id", "left")
    rows = rows.repartition(tasks, PERSON).sortWithinPartitions(PERSON, *O_ORDER).withColumns({"new_order": F.lit(True), "new_payment": F.lit(True)})
    if payments:
        rows = rows.select("*", F.posexplode_outer("payments").alias("_at", "_payment")) \
            .withColumn("new_order", F.coalesce(F.col("_at") == 0, F.lit(True))).select("*", "_payment.*").drop("payments", "_payment", "_at")
    if lines:
        rows = rows.select("*", F.posexplode_outer("lines").alias("_at", "_line")) \
            .withColumn("new_payment", F.coalesce(F.col("_at") == 0, F.lit(True))) \
            .withColumn("new_order", F.col("new_order") & F.col("new_payment")).select("*", "_line.*").drop("lines", "_line", "_at")
    return rows


def rfm_aggregates() -> list[Column]:
    """frequency (O rows), the latest purchase and monetary (OP rows)."""
    return [F.count_if("new_order").alias("frequency"), F.max("order_purchase_timestamp").alias("_latest"),
            F.coalesce(F.sum(F.when(F.col("new_payment"), F.col("payment_value"))), F.lit(0.0)).alias("monetary")]


def with_recency(people: DataFrame) -> DataFrame:
    """Adds recency: floored days from a person's latest purchase to the latest of all, + 1 day.

    The rows are written first, as both the latest of all and the result are read from them.
    """
    people = materialize(people, "people")
    latest_all = people.select(F.max("_latest")).scalar()
    return people.withColumn("recency", days_between(latest_all, "_latest") + 1).drop("_latest")


def rfm(op_rows: DataFrame) -> DataFrame:
    """frequency, recency and monetary of each person."""
    return with_recency(op_rows.groupBy(PERSON).agg(*rfm_aggregates())).select(PERSON, "frequency", "recency", "monetary")


def home_location(o_rows: DataFrame) -> DataFrame:
    """mode_or_last of zip prefix, city and state, each on its own, over O rows."""
    return mode_or_last(o_rows, PERSON, HOME, O_ORDER)


def _line_aggregates() -> list[Column]:
    delivered, purchased = "order_delivered_customer_date", "order_purchase_timestamp"
    estimated = "order_estimated_delivery_date"
    return [
        F.count("order_item_id").alias("total_item"),
        F.avg(days_between(delivered, purchased)).alias("avg_delivery_days"),
        F.avg(days_between(delivered, estimated)).alias("avg_shipping_delay"),
        F.avg(days_between(estimated, purchased)).alias("avg_estimated_gap"),
        F.avg(is_late(delivered, estimated).cast("double")).alias("late_delivery_ratio"),
        F.avg(F.try_divide(F.col("freight_value"), F.col("price") + F.col("freight_value")))
        .alias("avg_freight_ratio"),
        F.avg("freight_value").alias("avg_freight_value"),
    ]


def line_averages(opi_rows: DataFrame) -> DataFrame:
    """The OPI-grain averages, without favourites and distinct values."""
    return opi_rows.groupBy(PERSON).agg(*_line_aggregates())


def line_features(opi_rows: DataFrame, extra_aggs=()) -> DataFrame:
    """All OPI-grain features, and ``extra_aggs``, in one aggregation."""
    distinct = [distinct_values("product_category_name").alias("unique_category"), distinct_values("payment_type").alias("payment_type_diversity")]
    out = mode_or_last(opi_rows, PERSON, ["product_category_name", "payment_type"], OPI_ORDER, [*_line_aggregates(), *distinct, *extra_aggs])
    return out.withColumnRenamed("product_category_name", "favorite_category") \
        .withColumnRenamed("payment_type", "dominant_payment_type")


def per_person_features(sources: dict[str, DataFrame]) -> DataFrame:
    """All feature groups, one row per person, with the person id."""
    rows = with_frequencies(order_rows(sources), PERSON, HOME, counted="new_order")
    return with_recency(line_features(rows, [*rfm_aggregates(), *[frequent_or_last(c, O_ORDER) for c in HOME]]))


def customer_features(sources: dict[str, DataFrame]) -> DataFrame:
    """The feature table: persons with a dominant payment type, without ids, de-duplicated."""
    people = per_person_features(sources)
    return people.where(F.col("dominant_payment_type").isNotNull()) \
        .select(*CUSTOMER_FEATURE_COLUMNS).dropDuplicates()
