"""Jobs for the KPI views: each reads the raw tables of ``source_dir``, cleans, enriches and
returns the view as a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import views as v
from tillroll.plans.context import RetailTables


def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines with product and selling-store attributes; the base of every view."""
    return RetailTables(spark, source_dir).enriched


def top_products_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling product names by revenue in each store country."""
    return v.top_products_per_country(RetailTables(spark, source_dir).enriched)


def monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with month-on-month change and a three-month moving average."""
    return v.monthly_revenue_trend(RetailTables(spark, source_dir).enriched)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest lifetime revenue and their share of matched revenue."""
    t = RetailTables(spark, source_dir)
    return v.top_customers(t.enriched, t.customers)


def category_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly category revenue against the value twelve rows back."""
    t = RetailTables(spark, source_dir)
    return v.category_yoy_growth(t.enriched, t.products)


def category_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar months ranked within each category by average monthly revenue across years."""
    t = RetailTables(spark, source_dir)
    return v.category_seasonality(t.enriched, t.products)


def customer_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buying customers with at least two distinct orders."""
    return v.customer_repeat_rate(RetailTables(spark, source_dir).enriched)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers by months since first order, per monthly cohort, with retention %."""
    return v.cohort_retention(RetailTables(spark, source_dir).enriched)


def store_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and revenue per square metre of each selling store, ranked within its country."""
    t = RetailTables(spark, source_dir)
    return v.store_performance(t.enriched, t.stores)


def channel_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly online and physical revenue with a running total per channel."""
    t = RetailTables(spark, source_dir)
    return v.channel_monthly_revenue(t.enriched, t.stores)


def delivery_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average delivery days by order month with change and moving average."""
    return v.delivery_trends(RetailTables(spark, source_dir).enriched)


def new_vs_repeat_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct new and returning buyers per month, store country and product category."""
    t = RetailTables(spark, source_dir)
    return v.new_vs_repeat_customers(t.enriched, t.stores, t.products)


def fx_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly USD revenue per store country and currency with the month's mean exchange rate."""
    t = RetailTables(spark, source_dir)
    return v.fx_revenue_monthly(t.enriched, t.stores, t.rates)


def store_channel_delivery_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and quartile delivery days per sales channel and order month."""
    return v.store_channel_delivery_times(RetailTables(spark, source_dir).enriched)
