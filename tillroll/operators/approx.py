"""Approximate measures for very large line volumes.

Both use mergeable sketches (HyperLogLog++ for distinct counts, a quantile summary for
percentiles) that aggregate partially on every task and merge after the shuffle, so their
memory stays fixed however many lines a month has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start

# Relative standard deviation of the distinct-count sketch: 1% keeps every month well
# inside a 5% error.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_monthly_active_customers(se: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL buying customers per order month."""
    return (
        se.groupBy(month_start(F.col("order_date")).alias("month_start"))
        .agg(F.approx_count_distinct("customer_key", rsd).alias("active_customers_est"))
        .select("month_start", F.col("active_customers_est").cast("long"))
        .orderBy("month_start")
    )


def approx_delivery_time_quantiles(
    sales: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate delivery-day percentiles per order month, plus one overall row (NULL month).

    A rollup computes the monthly and the overall sketches in one aggregation. Each reported
    value is a delivery time that occurs in its group.
    """
    rows = sales.where(F.col("delivery_time").isNotNull()).select(
        month_start(F.col("order_date")).alias("month_start"), "delivery_time"
    )
    pct = F.percentile_approx("delivery_time", list(quantiles), accuracy)
    rolled = rows.rollup("month_start").agg(F.count("*").alias("lines"), pct.alias("p"))
    names = [f"p{round(q * 100)}_days" for q in quantiles]
    return rolled.select(
        "month_start",
        F.col("lines").cast("long"),
        *[F.col("p")[i].cast("int").alias(n) for i, n in enumerate(names)],
    ).orderBy(F.col("month_start").asc_nulls_last())
