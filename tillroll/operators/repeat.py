"""How likely each customer is to buy again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import written

FEATURES = ("orders", "recent_orders", "days_since_last", "days_since_first")


def purchase_history(orders: DataFrame, day: dt.date, horizon_days: int) -> DataFrame:
    """Customers who bought before ``day``: what was known of them then, and whether they ``bought`` in
    the ``horizon_days`` from that day on. ``orders`` has ``customer_key, order_number, order_date``."""
    ahead = F.datediff("order_date", F.lit(day))
    before = lambda value: F.when(ahead < 0, value)
    seen = orders.groupBy("customer_key").agg(
        F.count_distinct(before(F.col("order_number"))).alias("orders_before"),
        F.count_if((ahead < 0) & (ahead >= -horizon_days)).alias("recent"),
        F.min(before(-ahead)).alias("last"),
        F.max(before(-ahead)).alias("first"),
        F.coalesce(F.max((ahead >= 0) & (ahead < horizon_days)), F.lit(False)).alias("bought"),
    )
    logs = [F.log1p(c).alias(name) for c, name in zip(("orders_before", "recent", "last", "first"), FEATURES)]
    return seen.where("last IS NOT NULL").select("customer_key", "orders_before", "bought", *logs)


def repeat_purchase_forecast(se: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """``customer_key, orders_before, buy_probability, bought`` of every customer who bought before ``cutoff``.

    A logistic regression learns from the horizon just before the cutoff, which of the customers known
    at its start bought in it, and is applied to what is known at the cutoff. So no later line has a
    part in a probability. Its penalty drops what does not help, which matters with few customers. Where nobody was known a horizon earlier, there is nothing to learn from,
    and the probability only rises with the number of orders.
    """
    orders = written(se.where("customer_key IS NOT NULL").select("customer_key", "order_number", "order_date").distinct(), "customer-orders")
    features = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    past = written(purchase_history(orders, cutoff - dt.timedelta(days=horizon_days), horizon_days), "purchase-history")
    now = purchase_history(orders, cutoff, horizon_days)
    if past.isEmpty():
        return now.select("customer_key", "orders_before", (1 - 1 / (1 + F.col("orders_before"))).alias("buy_probability"), "bought")
    learner = LogisticRegression(family="binomial", labelCol="label", regParam=0.01, elasticNetParam=1.0)
    model = learner.fit(features.transform(past.withColumn("label", F.col("bought").cast("double"))))
    judged = model.transform(features.transform(now))
    return judged.select("customer_key", "orders_before", vector_to_array("probability")[1].alias("buy_probability"), "bought")
