"""Jobs for the dashboard measures of one source folder."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dashboard as d
from tillroll.operators import selling
from tillroll.operators.offers import product_recommendations as recommend
from tillroll.operators.repeat import repeat_purchase_forecast as forecast_repeats
from tillroll.plans.context import RetailTables


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline cards: repeat-customer percentage and mean delivery days."""
    return d.kpi_summary(RetailTables(spark, source_dir).enriched)


def category_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and share of total revenue per product category."""
    t = RetailTables(spark, source_dir)
    return d.category_contribution(t.enriched, t.products)


def new_vs_repeat_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, distinct new and returning buyers and their share of the month's buyers."""
    return d.new_vs_repeat_share(RetailTables(spark, source_dir).enriched)


def cohort_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention as a matrix of ages 0 to 12 months."""
    return d.cohort_matrix(RetailTables(spark, source_dir).enriched)


def sliced_revenue_trend(
    spark: SparkSession,
    source_dir: str,
    years: Iterable[int] = (2019, 2020),
    categories: Iterable[str] = ("Audio", "Phones"),
) -> DataFrame:
    """The monthly revenue trend restricted to chosen order years and product categories."""
    t = RetailTables(spark, source_dir)
    return d.sliced_revenue_trend(t.enriched, t.products, years, categories)


def sliced_cohort_retention(spark: SparkSession, source_dir: str, year: int = 2020) -> DataFrame:
    """Cohort retention for one activity year, cohorts and sizes from the full history."""
    return d.sliced_cohort_retention(RetailTables(spark, source_dir).enriched, year)


def revenue_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue with subtotals along order year, category and customer."""
    t = RetailTables(spark, source_dir)
    return d.revenue_drilldown(t.enriched, t.products)


def margin_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, cost, profit and margin percentage."""
    return d.margin_trend(RetailTables(spark, source_dir).enriched)


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct buying customers per order month."""
    return d.monthly_active_customers(RetailTables(spark, source_dir).enriched)


def category_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost, profit and margin % per product category and order year."""
    t = RetailTables(spark, source_dir)
    return d.category_margin(t.enriched, t.products)


def revenue_any_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders for every combination of order year, category and customer."""
    t = RetailTables(spark, source_dir)
    return d.revenue_any_drilldown(t.enriched, t.products)


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers scored by how recently, how often and for how much they bought."""
    return selling.customer_value_scores(RetailTables(spark, source_dir).enriched)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share orders, with how much more often than by chance."""
    return selling.products_bought_together(RetailTables(spark, source_dir).enriched)


def order_value_local(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value of each order in the currency the buyer paid, at the latest rate known that day."""
    t = RetailTables(spark, source_dir)
    return selling.order_value_local(t.enriched, t.sales, t.rates)


def product_revenue_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that bring the first 80 % of revenue, the next 15 % and the rest."""
    return selling.product_revenue_classes(RetailTables(spark, source_dir).enriched)


def delivery_promise_breaches(spark: SparkSession, source_dir: str, promised_days: int = 7) -> DataFrame:
    """Orders delivered later than promised, per sales channel and buyer's country."""
    t = RetailTables(spark, source_dir)
    return selling.delivery_promise_breaches(t.enriched, t.customers, promised_days)


def repeat_purchase_forecast(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2022, 7, 1), horizon_days: int = 184) -> DataFrame:
    """How likely each customer known at ``cutoff`` is to buy in the ``horizon_days`` after it, and who did."""
    return forecast_repeats(RetailTables(spark, source_dir).enriched, cutoff, horizon_days)


def product_recommendations(spark: SparkSession, source_dir: str, cutoff: dt.date = dt.date(2022, 7, 1), horizon_days: int = 184, k: int = 5) -> DataFrame:
    """``k`` products for every customer known at ``cutoff`` that they have not bought yet, and whether they did later."""
    return recommend(RetailTables(spark, source_dir).enriched, cutoff, horizon_days, k)
