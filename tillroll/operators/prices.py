"""List prices over time, as periods of one price per product, and what was sold in each."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_prices(periods: DataFrame, products: DataFrame, day: dt.date) -> DataFrame:
    """``product_key, unit_price_usd`` of products whose price on ``day`` differs from ``periods`` or is new.

    A product's price in a catalogue is the highest of its rows. Products without one are left out:
    they keep the price they had. Raises ValueError if a price differs on a day before the
    product's latest period, because catalogues must be loaded in the order of their days.
    """
    listed = products.where("product_key IS NOT NULL").groupBy("product_key").agg(F.max("unit_price_usd").alias("unit_price_usd")).where("unit_price_usd IS NOT NULL")
    on_day = periods.where((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(day))))
    changed = listed.join(on_day, ["product_key", "unit_price_usd"], "left_anti")
    if not changed.join(periods.where(F.col("valid_from") >= F.lit(day)), "product_key", "left_semi").isEmpty():
        raise ValueError(f"the catalogue of {day} changes prices before a later one that is already loaded")
    return changed


def next_periods(periods: DataFrame, changed: DataFrame, day: dt.date) -> DataFrame:
    """``periods`` after the price changes of ``day``: open periods of changed products end the day before."""
    ended = periods.join(changed.select("product_key", F.lit(True).alias("_changed")), "product_key", "left").withColumn(
        "valid_to", F.when(F.col("valid_to").isNull() & F.col("_changed"), F.date_sub(F.lit(day), 1)).otherwise(F.col("valid_to"))
    )
    begun = changed.select("product_key", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "unit_price_usd")
    return ended.select(*begun.columns).unionByName(begun)


def sales_at_list_price(periods: DataFrame, se: DataFrame) -> DataFrame:
    """``periods`` with the units that the enriched lines ``se`` sold in each, and their value at its price.

    Lines are summed per product and day before they meet the periods, so that a best seller brings
    as many rows as there are days."""
    daily = se.groupBy("product_key", "order_date").agg(F.sum("quantity").alias("units"))
    within = (F.col("order_date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("order_date") <= F.col("valid_to")))
    sold = daily.join(periods, "product_key").where(within).groupBy("product_key", "valid_from").agg(F.sum("units").alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("long")
    return periods.join(sold, ["product_key", "valid_from"], "left").select(
        "product_key", "valid_from", "valid_to", "unit_price_usd", units.alias("units"), (units * F.col("unit_price_usd")).cast("decimal(20,2)").alias("revenue_usd")
    )
