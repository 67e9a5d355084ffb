"""How likely an order is to arrive late, judged when the carrier takes it.

What counts most is the time left until the promised date against the time that the
route usually takes. A logistic regression over logarithms of such durations gives
probabilities that agree with the share of late orders. It is fitted by Spark over all
past orders; only its coefficients and one mean for each pair of states are kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions.columns import clean_string, hours_between, strip_spaces

FIRST_NEW = "2023-07-01T00:00:00Z"
ROUTE = ["seller_state", "customer_state"]
ROUTE_WEIGHT = 20  # orders at the mean of all routes that each route starts with
FEATURES = ["time_left", "overdue", "usual_transit", "handling", "weight", "lines", "freight"]


def is_new() -> Column:
    """Orders to be scored: bought from July 2023 on and on their way."""
    return (F.col("bought") >= F.lit(FIRST_NEW).cast("timestamp")) & F.col("picked_up").isNotNull() & F.col("promised").isNotNull()


def is_past() -> Column:
    return F.col("bought") < F.lit(FIRST_NEW).cast("timestamp")


def _log_hours(later: str, earlier: str) -> Column:
    return F.log(F.greatest(hours_between(later, earlier), F.lit(1.0)))


def pickup_facts(purchase_orders: DataFrame, order_items: DataFrame, order_customers: DataFrame, products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per order what is known at carrier pickup, and for delivered ones the outcome: ``late`` and ``transit`` (log hours).

    An order's lines are summed; its seller is that of the line with the smallest number.
    """
    lines = order_items.join(products.select("product_id", "product_weight_g"), "product_id", "left").groupBy("order_id").agg(
        F.count("*").alias("lines"), F.log1p(F.sum("freight_value")).alias("freight"), F.log1p(F.sum("product_weight_g")).alias("weight"),
        F.min(F.struct("order_item_id", "seller_id"))["seller_id"].alias("seller_id"))
    orders = purchase_orders.select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("bought"), F.col("order_delivered_carrier_date").alias("picked_up"),
        F.col("order_estimated_delivery_date").alias("promised"), F.when(strip_spaces("order_status") == "delivered", F.col("order_delivered_customer_date")).alias("arrived"))
    known = (orders.join(lines, "order_id", "left").join(order_customers.select("customer_id", clean_string("customer_state").alias("customer_state")), "customer_id", "left")
             .join(sellers.select("seller_id", clean_string("seller_state").alias("seller_state")), "seller_id", "left"))
    return known.select(
        "order_id", "bought", "picked_up", "promised", *ROUTE,
        _log_hours("promised", "picked_up").alias("time_left"), (F.col("promised") <= F.col("picked_up")).cast("double").alias("overdue"),
        _log_hours("picked_up", "bought").alias("handling"), "weight", F.col("lines").cast("double").alias("lines"), "freight",
        (F.col("arrived") > F.col("promised")).cast("double").alias("late"), _log_hours("arrived", "picked_up").alias("transit"))


@dataclass
class RiskModel:
    """Usual transit times by route, means that stand in for unknown values, and the fitted regression (none if all past orders ended alike)."""

    routes: DataFrame
    means: dict[str, float]
    late_share: float
    regression: PipelineModel | None

    def features(self, orders: DataFrame) -> DataFrame:
        routes = self.routes.select(*[F.col(c).alias(f"route_{c}") for c in ROUTE], "usual_transit")
        same = [F.col(c).eqNullSafe(F.col(f"route_{c}")) for c in ROUTE]
        return orders.join(routes, same, "left").na.fill(self.means)

    def score(self, orders: DataFrame) -> DataFrame:
        """Adds ``late_risk``, a probability.

        The coefficients go into the query as numbers. The model itself stays where it was
        fitted, with the summary of its training that it refers to.
        """
        if self.regression is None:
            return orders.withColumn("late_risk", F.lit(self.late_share))
        fitted = self.regression.stages[-1]
        logit = sum((F.col(f) * float(c) for f, c in zip(FEATURES, fitted.coefficients)), F.lit(float(fitted.intercept)))
        return self.features(orders).withColumn("late_risk", 1 / (1 + F.exp(-logit)))

    def save(self, path: str) -> None:
        self.routes.write.parquet(f"{path}/routes")
        means = [*self.means.items(), ("late_share", self.late_share)]
        self.routes.sparkSession.createDataFrame(means, "name string, value double").write.parquet(f"{path}/means")
        if self.regression is not None:
            self.regression.save(f"{path}/regression")


def fit_risk(past: DataFrame) -> RiskModel:
    """Learns from orders whose outcome is known."""
    plain = [f for f in FEATURES if f != "usual_transit"]
    found = past.agg(F.avg("late").alias("late_share"), F.avg("transit").alias("usual_transit"), *[F.avg(f).alias(f) for f in plain]).first().asDict()
    means = {f: found[f] or 0.0 for f in FEATURES}
    usual = (F.sum("transit") + ROUTE_WEIGHT * means["usual_transit"]) / (F.count("transit") + ROUTE_WEIGHT)
    model = RiskModel(past.groupBy(*ROUTE).agg(usual.alias("usual_transit")), means, found["late_share"] or 0.0, None)
    if 0 < model.late_share < 1:
        regression = LogisticRegression(labelCol="late", regParam=1e-4, maxIter=50)
        model.regression = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(model.features(past))
    return model


def quality(scored: DataFrame) -> dict[str, float]:
    """Over orders whose outcome is known: their number, the shares late and expected to be, and how often a late one scores above a punctual one."""
    known = scored.where("late is not null")
    sums = known.agg(F.count("*").alias("orders"), F.avg("late").alias("late_share"), F.avg("late_risk").alias("mean_risk")).first().asDict()
    ranked = BinaryClassificationEvaluator(rawPredictionCol="late_risk", labelCol="late", numBins=0).evaluate(known) if 0 < (sums["late_share"] or 0) < 1 else None
    return {**sums, "ranked_right": ranked}
