"""Distinct buyers of any span of days, from small sketches stored per day.

Distinct counts cannot be added up, but sketches can be merged. Each day's buyers are kept as one
sketch of a few kilobytes, so a question about any span reads days, not sales lines. Merging is
idempotent: lines that arrive late or twice are appended as further sketches of their day, and
counting them again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Logarithm of a sketch's number of registers; 13 gives a standard error of about 1 %.
PRECISION = 13


def daily_buyers(lines: DataFrame) -> DataFrame:
    """``order_date, buyers``: a sketch of each day's distinct customers."""
    known = lines.where("order_date IS NOT NULL AND customer_key IS NOT NULL")
    return known.groupBy("order_date").agg(F.hll_sketch_agg("customer_key", F.lit(PRECISION)).alias("buyers"))


def append_daily_buyers(lines: DataFrame, path: str) -> None:
    """Add the buyers of newly arrived ``lines`` to the sketches at ``path``. May be repeated."""
    daily_buyers(lines).write.mode("append").parquet(path)


def buyers_between(spark: SparkSession, path: str, first: dt.date | str, last: dt.date | str) -> int:
    """About how many customers bought from ``first`` to ``last``, both included."""
    days = spark.read.parquet(path).where(F.col("order_date").between(F.lit(str(first)).cast("date"), F.lit(str(last)).cast("date")))
    return int(days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0))).first()[0])


def rolling_buyers(sketches: DataFrame, days: int = 28) -> DataFrame:
    """``order_date, active_customers_est``: for every day with sales, about how many customers bought on
    it or on the ``days - 1`` days before.

    Each day's sketches are merged first and then handed to the days that count them, so the work
    depends on the calendar, not on the sales.
    """
    merged = sketches.groupBy("order_date").agg(F.hll_union_agg("buyers").alias("buyers"))
    counted_on = F.explode(F.sequence("order_date", F.date_add("order_date", days - 1)))
    spread = merged.select(counted_on.alias("day"), "order_date", "buyers").groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers_est"), F.max("order_date").alias("latest")
    )
    return spread.where("latest = day").select(F.col("day").alias("order_date"), "active_customers_est")
