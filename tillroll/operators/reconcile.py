"""Reconciliation reports: what the enriched view and the currency conversion lose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.exact import round_money
from tillroll.operators.joins import join_dimension, sized_broadcast
from tillroll.operators.views import fx_monthly_rows

REASONS = ("null_product", "unknown_product", "null_store", "unknown_store")


def unmatched_order_lines(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales lines that drop out of the enriched view, counted by the first reason that applies.

    Products are reduced to one row per key (a match flag and the sum of the key's prices),
    and stores to their distinct keys, before the broadcast joins; a line therefore stays one
    row while its lost revenue still counts every matching product row.
    """
    per_product = products.groupBy("product_key").agg(
        F.sum("unit_price_usd").alias("_price_sum"), F.lit(True).alias("_has_product")
    )
    store_keys = stores.select("store_key").distinct().withColumn("_has_store", F.lit(True))
    lines = join_dimension(join_dimension(sales, per_product, "product_key", "left"), store_keys, "store_key", "left")
    reason = (
        F.when(F.col("product_key").isNull(), REASONS[0])
        .when(F.col("_has_product").isNull(), REASONS[1])
        .when(F.col("store_key").isNull(), REASONS[2])
        .when(F.col("_has_store").isNull(), REASONS[3])
    )
    lost = F.col("_price_sum") * F.col("quantity")
    return (
        lines.select(reason.alias("reason"), lost.alias("lost"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count("*").alias("lines"), F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"))
        .select("reason", "lines", round_money(F.col("lost")).alias("revenue_lost_usd"))
        .orderBy("reason")
    )


def fx_missing_rates(se: DataFrame, stores: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency and month combinations with sales but no exchange rate.

    Counts distinct store countries and sums the unrounded USD revenue of those rows.
    """
    rows = fx_monthly_rows(se, stores, rates).where(F.coalesce("fx_rows", F.lit(0)) == 0)
    return (
        rows.groupBy("currency_code", "month_start")
        .agg(F.countDistinct("country").alias("countries"), F.sum("revenue").alias("revenue"))
        .select(
            "currency_code",
            "month_start",
            F.col("countries").cast("long"),
            round_money(F.col("revenue")).alias("revenue_usd"),
        )
        .orderBy(F.col("currency_code").asc_nulls_first(), "month_start")
    )


def currency_code_variants(se: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency codes on enriched lines that match no rate currency exactly but do after
    trimming white space and upper-casing (``usd``, `` EUR``), with their lines and revenue.

    These lines get no exchange rate in the local-currency report. Lines are summed per code
    first, so the match runs over one row per distinct code.
    """
    known = sized_broadcast(rates.where(F.col("currency").isNotNull()).select("currency").distinct())
    per_code = se.where(F.col("currency_code").isNotNull()).groupBy("currency_code").agg(
        F.count("*").alias("lines"), F.sum(F.col("unit_price_usd") * F.col("quantity")).alias("revenue")
    )
    normalized = F.upper(F.trim(F.col("currency_code")))
    unmatched = per_code.join(known, per_code["currency_code"] == known["currency"], "left_anti")
    variants = unmatched.join(known, normalized == known["currency"], "inner")
    return variants.select(
        "currency_code",
        F.col("currency").alias("normalized_code"),
        F.col("lines").cast("long"),
        round_money(F.col("revenue")).alias("revenue_usd"),
    ).orderBy("currency_code")


def revenue_double_counting(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Per order month: reported revenue, revenue with every distinct line counted once, and the excess.

    Reported revenue counts repeated line, product and store rows each time, as the views do. Counted
    once, a line takes its product's highest price. Products and stores are first reduced to one
    row per key that says how often it repeats, so one grouping of the lines gives both amounts.
    """
    price = F.coalesce("unit_price_usd", F.lit(0))
    per_product = products.groupBy("product_key").agg(F.sum(price).alias("_all_prices"), F.max(price).alias("_price"))
    per_store = stores.groupBy("store_key").agg(F.count("*").alias("_store_rows"))
    matched = join_dimension(join_dimension(sales, per_product, "product_key"), per_store, "store_key")
    quantity = F.coalesce("quantity", F.lit(0))
    lines = matched.groupBy(*matched.columns).agg(F.count("*").alias("_copies"))
    reported = (F.col("_all_prices") * quantity).cast("decimal(28,2)") * (F.col("_copies") * F.col("_store_rows"))
    monthly = lines.groupBy(month_start(F.col("order_date")).alias("month_start")).agg(
        F.sum(reported.cast("decimal(28,2)")).alias("reported"), F.sum(F.col("_price") * quantity).alias("once")
    )
    return monthly.select(
        "month_start",
        round_money(F.col("reported")).alias("reported_usd"),
        round_money(F.col("once")).alias("counted_once_usd"),
        round_money(F.col("reported") - F.col("once")).alias("overstated_usd"),
    ).orderBy("month_start")
