"""Jobs that report on sellers and prices and how sales develop."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from martlake.functions.columns import clean_string, strip_spaces
from martlake.jobs.star import star_schema
from martlake.operators.quantiles import quantile_columns
from martlake.sources.tables import read_source


def seller_late_rate(spark, source_dir):
    """Per seller with delivered orders: their number, how many came late, and the seller's state.

    An order counts once for each of its sellers, however many lines it has. It is
    late if it arrived after the promised date; without both times it is not.
    """
    late = F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
    delivered = read_source(spark, source_dir, "purchase_orders").where(strip_spaces("order_status") == "delivered") \
        .groupBy("order_id").agg(F.max(late).alias("late"))
    sold = read_source(spark, source_dir, "order_items").where("seller_id is not null").select("order_id", "seller_id").distinct()
    counts = sold.join(delivered, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
    states = read_source(spark, source_dir, "sellers").groupBy("seller_id").agg(F.min(clean_string("seller_state")).alias("seller_state"))
    return counts.join(states, "seller_id", "left").select(
        "seller_id", "seller_state", "delivered_orders", "late_orders", (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"))


def category_price_bands(spark, source_dir):
    """Exact price quartiles of each product category over distinct order lines; no category is one of its own."""
    categories = read_source(spark, source_dir, "products").groupBy("product_id") \
        .agg(F.min(clean_string("product_category_name")).alias("product_category_name"))
    lines = read_source(spark, source_dir, "order_items").distinct().join(categories, "product_id", "left")
    bands = quantile_columns(lines, ["price"], [0.25, 0.5, 0.75], ["q1", "median", "q3"], ["product_category_name"])
    return bands.select("product_category_name", F.col("n").alias("lines"), "q1", "median", "q3")


def with_growth(sales):
    """Adds each month's growth to revenue by ``at``, months counted from year 0, and category."""
    month_before = Window.partitionBy("product_category_name").orderBy("at").rangeBetween(-1, -1)
    sales = sales.withColumn("previous_revenue", F.coalesce(F.sum("total_revenue").over(month_before), F.lit(0.0)))
    growth = F.when(F.col("previous_revenue") != 0, F.round((F.col("total_revenue") - F.col("previous_revenue")) / F.col("previous_revenue"), 6))
    month = F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1)
    return sales.select(month.alias("month"), "product_category_name", "total_revenue", "previous_revenue", growth.alias("growth"))


def category_sales_growth(spark, source_dir):
    """Revenue per month and product category, and its growth over the calendar month before.

    A month without sales counts as 0, so growth is measured only against the month
    directly before, never against an older one. No category is a category of its own.
    """
    tables = star_schema(spark, source_dir)
    dates = tables["dim_date"].select("date_key", (F.col("year") * 12 + F.col("month") - 1).alias("at"))
    categories = tables["dim_product"].select("product_key", "product_category_name")
    sales = tables["fact_sales"].join(dates, "date_key").join(categories, "product_key", "left").groupBy("at", "product_category_name") \
        .agg(F.sum("total_item_value").alias("total_revenue"))
    return with_growth(sales)
