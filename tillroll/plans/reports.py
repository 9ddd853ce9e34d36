"""Jobs for reconciliation and approximate reports of one source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.exact import round_money
from tillroll.operators import approx, reconcile
from tillroll.operators.drift import value_drift
from tillroll.operators.forecast import category_revenue_forecast as forecast_categories
from tillroll.operators.sketches import append_daily_buyers, rolling_buyers
from tillroll.operators.views import category_monthly_revenue
from tillroll.plans.context import RetailTables
from tillroll.sources.store import run_folder, table_location

DRIFT_COLUMNS = ("line_item", "customer_key", "store_key", "product_key", "quantity", "currency_code", "delivery_time")


def unmatched_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines that drop out of the enriched view, by reason, with the revenue they carry."""
    t = RetailTables(spark, source_dir)
    return reconcile.unmatched_order_lines(t.sales, t.products, t.stores)


def fx_missing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency and month combinations with sales but no usable exchange rate."""
    t = RetailTables(spark, source_dir)
    return reconcile.fx_missing_rates(t.enriched, t.stores, t.rates)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month."""
    return approx.approx_monthly_active_customers(RetailTables(spark, source_dir).enriched)


def approx_delivery_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per order month and overall."""
    return approx.approx_delivery_time_quantiles(RetailTables(spark, source_dir).sales)


def currency_code_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency codes that miss their exchange rate only by case or spaces, with lines and revenue."""
    t = RetailTables(spark, source_dir)
    return reconcile.currency_code_variants(t.enriched, t.rates)


def revenue_double_counting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reported revenue per month against revenue with every distinct line counted once."""
    t = RetailTables(spark, source_dir)
    return reconcile.revenue_double_counting(t.sales, t.products, t.stores)


def sales_value_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each sales column's values moved from one order month to the next, and how many are new."""
    sales = RetailTables(spark, source_dir).sales
    return value_drift(sales, month_start(F.col("order_date")), DRIFT_COLUMNS).withColumnRenamed("load", "month_start")


def category_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each product category in the past twelve months and the next, with its forecast."""
    t = RetailTables(spark, source_dir)
    monthly = category_monthly_revenue(t.enriched, t.products)
    return forecast_categories(monthly.select("category", "month_start", round_money(F.col("revenue")).alias("revenue_usd")))


def rolling_active_customers(spark: SparkSession, source_dir: str, target_dir: str | None = None, days: int = 28) -> DataFrame:
    """Store a sketch of each day's buyers, and return the estimated distinct buyers of every ``days`` days."""
    path = table_location(target_dir or run_folder(spark, "rolling_active_customers"), "daily_buyers")
    append_daily_buyers(RetailTables(spark, source_dir).enriched, path)
    return rolling_buyers(spark.read.parquet(path), days)
