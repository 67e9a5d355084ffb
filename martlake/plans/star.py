"""Star schema: five dimensions and the sales fact from the staged source tables.

Orders are enriched to one row per order (payment summary, late flag,
order-info key, customer key, date key) before they meet the order lines, so
the largest table takes part in a single join on ``order_id`` plus the two
product and seller lookups. Dimension joins are left joins; Spark's adaptive
execution broadcasts a dimension only when its measured size is under the
broadcast threshold and otherwise shuffles it, so nothing is broadcast on
faith. Skewed products or sellers are split by the adaptive skew-join rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.functions.columns import is_late, utc_date
from martlake.operators.keys import dense_keys
from martlake.session import materialize
from martlake.operators.staging import StagedTable, stage
from martlake.schemas import SOURCE_KEYS

ORDER_INFO_COLUMNS = ["order_status", "payment_type", "max_payment_installments", "is_late_delivery"]


def stage_sources(raw: dict[str, DataFrame]) -> dict[str, StagedTable]:
    """Stage every given source table by its own key columns."""
    return {name: stage(df, SOURCE_KEYS[name], name) for name, df in raw.items()}


def payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: first non-null payment type by payment number, and max installments.

    Two rows with the same smallest payment number resolve to the type that
    sorts first. One partial/final aggregation on ``order_id``.
    """
    first = F.min(F.when(F.col("payment_type").isNotNull(),
                         F.struct("payment_sequential", "payment_type")))
    return payments.groupBy("order_id").agg(
        first.getField("payment_type").alias("payment_type"),
        F.max("payment_installments").alias("max_payment_installments"),
    )


def order_attributes(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Per staged order: status, payment summary values and the late flag."""
    return orders.join(summary, "order_id", "left").select(
        "order_id", "customer_id", "order_status", "order_approved_at",
        "payment_type", "max_payment_installments",
        is_late("order_delivered_customer_date", "order_estimated_delivery_date").alias("is_late_delivery"),
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    cols = ["customer_id", "customer_unique_id", "customer_city", "customer_state"]
    return dense_keys(customers.select(*cols).distinct(), cols, "customer_key") \
        .withColumn("is_current", F.lit(True))


def dim_seller(sellers: DataFrame) -> DataFrame:
    cols = ["seller_id", "seller_city", "seller_state"]
    return dense_keys(sellers.select(*cols).distinct(), cols, "seller_key") \
        .withColumn("is_current", F.lit(True))


def dim_product(products: DataFrame) -> DataFrame:
    rows = products.select(
        "product_id", "product_category_name", "product_weight_g",
        (F.col("product_width_cm") * F.col("product_height_cm") * F.col("product_length_cm"))
        .alias("product_volume_cm3"),
        F.col("product_photos_qty").cast("long").alias("product_photos_qty"),
    ).distinct()
    return dense_keys(rows, rows.columns, "product_key")


def dim_order_info(attributes: DataFrame) -> DataFrame:
    rows = attributes.select(*ORDER_INFO_COLUMNS).distinct()
    return dense_keys(rows, ORDER_INFO_COLUMNS, "order_info_key")


def date_key(day) -> F.Column:
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("long")


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per observed UTC approval day; Monday is day 0."""
    days = orders.select(utc_date("order_approved_at").alias("full_date")) \
        .where(F.col("full_date").isNotNull()).distinct()
    dow = F.weekday("full_date").cast("long")
    return days.select(
        date_key(F.col("full_date")).alias("date_key"), "full_date",
        F.dayofmonth("full_date").cast("long").alias("day"),
        F.month("full_date").cast("long").alias("month"),
        F.year("full_date").cast("long").alias("year"),
        F.quarter("full_date").cast("long").alias("quarter"),
        dow.alias("day_of_week"), (dow >= 5).alias("is_weekend"), F.lit(False).alias("is_holiday"),
    )


def order_keys(attributes: DataFrame, dim_cust: DataFrame, dim_info: DataFrame) -> DataFrame:
    """Per order: customer, date and order-info keys (order-info matched null-safely)."""
    info = dim_info.select(*[F.col(c).alias(f"_i_{c}") for c in ORDER_INFO_COLUMNS], "order_info_key")
    match = None
    for c in ORDER_INFO_COLUMNS:
        cond = attributes[c].eqNullSafe(info[f"_i_{c}"])
        match = cond if match is None else match & cond
    with_info = attributes.join(info, match, "left")
    with_cust = with_info.join(dim_cust.select("customer_id", "customer_key"), "customer_id", "left")
    approved = utc_date("order_approved_at")
    return with_cust.select(
        "order_id", "customer_key", "order_info_key",
        F.when(approved.isNotNull(), date_key(approved)).alias("date_key"),
    )


def fact_sales(items: DataFrame, keys_by_order: DataFrame, dim_prod: DataFrame,
               dim_sell: DataFrame) -> DataFrame:
    """One row per distinct staged order line, keyed into the five dimensions."""
    lines = (
        items.join(keys_by_order, "order_id", "left")
        .join(dim_prod.select("product_id", "product_key"), "product_id", "left")
        .join(dim_sell.select("seller_id", "seller_key"), "seller_id", "left")
    )
    return lines.select(
        "order_id", F.col("order_item_id").alias("order_id_item"), "date_key", "customer_key",
        "product_key", "seller_key", "order_info_key", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
    ).distinct()


def build_star(staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The five dimensions and the fact from staged tables; the fact is not yet run.

    The order-level attributes feed both the junk dimension and the fact, so they
    are written once. Dense keys are fixed the same way by ``dense_keys``.
    """
    summary = payment_summary(staged["order_payments"])
    attributes = materialize(order_attributes(staged["purchase_orders"], summary), "order_attributes")
    d_customer = dim_customer(staged["order_customers"])
    d_seller = dim_seller(staged["sellers"])
    d_product = dim_product(staged["products"])
    d_info = dim_order_info(attributes)
    d_date = dim_date(staged["purchase_orders"])
    fact = fact_sales(staged["order_items"], order_keys(attributes, d_customer, d_info),
                      d_product, d_seller)
    return {"dim_customer": d_customer, "dim_seller": d_seller, "dim_product": d_product,
            "dim_order_info": d_info, "dim_date": d_date, "fact_sales": fact}
