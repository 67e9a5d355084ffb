"""Sales and logistics iceberg cubes over the star schema.

Each cube is one four-dimension group-by over the fact joined to its
dimensions (partial aggregation before the shuffle, so hot cells such as the
null-key cell cost no more than any other), a top-k by the cell average and a
threshold against the largest surviving support. The cells (one row per
combination, far fewer than facts) are written once, so the top-k and the
maximum read them instead of re-running the star joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.operators.iceberg import iceberg, rollup_axis, validate_min_sup
from martlake.session import materialize

SALES_DIMS = ["year", "payment_type", "customer_state", "product_category_name"]
SALES_CUBE = "iceberg_sales_growth_cube"  # names of the saved cubes
LOGISTICS_CUBE = "iceberg_logistics_risk_cube"
LOGISTICS_DIMS = ["year", "seller_state", "customer_state", "product_category_name"]


def _facts_with(star: dict[str, DataFrame], fact: DataFrame, *lookups) -> DataFrame:
    out = fact
    for dim, key, cols in lookups:
        out = out.join(star[dim].select(key, *cols), key, "left")
    return out


def sales_cells(star: dict[str, DataFrame]) -> DataFrame:
    """Every sales cell: revenue, line count and mean line value."""
    rows = _facts_with(
        star, star["fact_sales"],
        ("dim_date", "date_key", ["year"]),
        ("dim_order_info", "order_info_key", ["payment_type"]),
        ("dim_customer", "customer_key", ["customer_state"]),
        ("dim_product", "product_key", ["product_category_name"]),
    )
    return rows.groupBy(*SALES_DIMS).agg(
        F.sum("total_item_value").alias("total_revenue"),
        F.count("order_id_item").alias("qty_items"),
        F.avg("total_item_value").alias("avg_item_value"),
    )


def sales_cube(star: dict[str, DataFrame], min_sup: float | None = 0.2, k: int | None = 500) -> DataFrame:
    """Iceberg sales cube: top-k by average line value, threshold on revenue."""
    validate_min_sup(min_sup)
    cells = materialize(sales_cells(star), "sales_cells")
    return iceberg(cells, "total_revenue", min_sup, k, "avg_item_value", SALES_DIMS)


def logistics_cells(star: dict[str, DataFrame]) -> DataFrame:
    """Every logistics cell over late facts: late orders, freight total and mean."""
    late_info = star["dim_order_info"].where(F.col("is_late_delivery")).select("order_info_key")
    late_facts = star["fact_sales"].join(late_info, "order_info_key", "left_semi")
    rows = _facts_with(
        star, late_facts,
        ("dim_date", "date_key", ["year"]),
        ("dim_seller", "seller_key", ["seller_state"]),
        ("dim_customer", "customer_key", ["customer_state"]),
        ("dim_product", "product_key", ["product_category_name"]),
    )
    return rows.groupBy(*LOGISTICS_DIMS).agg(
        F.count_distinct("order_id").alias("late_orders"),
        F.sum("freight_value").alias("total_freight"),
        F.avg("freight_value").alias("avg_freight"),
    )


def logistics_cube(star: dict[str, DataFrame], min_sup: float | None = 0.1, k: int | None = 500) -> DataFrame:
    """Iceberg logistics-risk cube: top-k by mean freight, threshold on late orders."""
    validate_min_sup(min_sup)
    cells = materialize(logistics_cells(star), "logistics_cells")
    return iceberg(cells, "late_orders", min_sup, k, "avg_freight", LOGISTICS_DIMS)


def sales_by_state(cube: DataFrame, n: int = 12) -> DataFrame:
    return rollup_axis(cube, "customer_state", "total_revenue", n)


def late_orders_by_seller_state(cube: DataFrame, n: int = 12) -> DataFrame:
    """Summed late orders of surviving cells; an order late in several cells counts per cell."""
    return rollup_axis(cube, "seller_state", "late_orders", n)
