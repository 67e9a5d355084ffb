"""Customers over time: where they ordered from, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlake.functions.columns import clean_string, strip_spaces, utc_date


def location_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row for each stretch of a person's orders from the same city and state, with the time in which it was valid.

    Orders of one person at the same moment count as the one with the largest id. A
    return to an earlier place is a new stretch. Orders without a time, person, city or
    state are left out.
    """
    place = F.struct(F.lower(clean_string("customer_city")).alias("customer_city"), clean_string("customer_state").alias("customer_state"))
    moves = orders.join(customers, "customer_id").select("customer_unique_id", F.col("order_purchase_timestamp").alias("at"), "order_id", place.alias("place"))
    moves = moves.where("customer_unique_id is not null and at is not null and place.customer_city is not null and place.customer_state is not null")
    moves = moves.groupBy("customer_unique_id", "at").agg(F.max(F.struct("order_id", "place"))["place"].alias("place"))
    in_time = Window.partitionBy("customer_unique_id").orderBy("at")
    starts = moves.withColumn("before", F.lag("place").over(in_time)).where("before is null or before <> place")
    until = F.lead("at").over(in_time)
    return starts.select("customer_unique_id", "place.*", F.col("at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """For people by the month of their first delivered order: how many bought again in each later month."""
    day = utc_date("order_purchase_timestamp")
    bought = orders.where((strip_spaces("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull())
    months = bought.join(customers.where("customer_unique_id is not null"), "customer_id").select(
        "customer_unique_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    active = months.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).cast("long").alias("months_since")) \
        .agg(F.count("*").alias("active_customers"))
    # In month 0 everyone of the cohort is active.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    name = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return active.withColumn("cohort_size", size).select(name.alias("cohort_month"), "months_since", "cohort_size", "active_customers",
                                                         (F.col("active_customers") / F.col("cohort_size")).alias("retention"))
