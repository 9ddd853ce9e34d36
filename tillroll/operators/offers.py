"""Products to offer each customer: the most widely bought ones that they do not have yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_dimension
from tillroll.operators.ranges import with_running_total
from tillroll.sources.store import written


def product_recommendations(se: DataFrame, cutoff: dt.date, horizon_days: int, k: int = 5) -> DataFrame:
    """``customer_key, rank, product_key, bought``: ``k`` products for every customer known at ``cutoff``,
    and whether they bought them in the ``horizon_days`` from then on.

    Products are placed by how many customers had bought them before the cutoff, ties by key. Someone
    with n products finds k others among the first n + k places, so nobody is compared with the whole
    catalogue. Who has nearly everything gets fewer than ``k``.
    """
    ahead = F.datediff("order_date", F.lit(cutoff))
    pairs = se.groupBy("customer_key", "product_key").agg(
        F.max(ahead < 0).alias("before"), F.max((ahead >= 0) & (ahead < horizon_days)).alias("bought")
    )
    pairs = written(pairs, "customer-products")
    known = pairs.where("before").select("customer_key", "product_key")
    buyers = known.groupBy("product_key").agg(F.count("customer_key").alias("buyers")).withColumn("one", F.lit(1))
    order = F.struct((-F.col("buyers")).alias("fewest"), "product_key")
    places = written(with_running_total(buyers, order, "one", "place").select("product_key", F.col("place").cast("int").alias("place")), "product-places")

    owned = join_dimension(known.where("customer_key IS NOT NULL"), places, "product_key").groupBy("customer_key").agg(F.collect_set("place").alias("owned"))
    reach = F.least(F.size("owned") + k, F.lit(places.count()))
    free = F.array_except(F.sequence(F.lit(1), reach), "owned")
    offers = join_dimension(owned.select("customer_key", F.posexplode(F.slice(free, 1, k)).alias("at", "place")), places, "place")
    later = pairs.where("bought AND customer_key IS NOT NULL").select("customer_key", "product_key", "bought")
    return offers.join(later, ["customer_key", "product_key"], "left").select(
        "customer_key", (F.col("at") + 1).cast("int").alias("rank"), "product_key", F.coalesce("bought", F.lit(False)).alias("bought")
    )
