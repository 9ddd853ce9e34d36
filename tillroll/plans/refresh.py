"""Whole-warehouse jobs: stored layouts, named views and the nightly refresh."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import views as v
from tillroll.operators.enrich import sales_enriched
from tillroll.plans.cleaning import in_parallel, load_retail_tables as load_tables
from tillroll.plans.context import RetailTables
from tillroll.schemas import CUSTOMERS, EXCHANGE_RATES, ORDER_LINES, PRODUCTS, RAW_TABLES, STORED_NAMES, STORES
from tillroll.sources.layout import files_per_lookup, write_lookup_layout as write_curve_layout
from tillroll.sources.sinks import ROWS_PER_FILE, write_clustered_rates, write_clustered_sales as write_sales_layout
from tillroll.sources.store import read_table, run_folder, table_location, write_table, written

# View names and how each is computed from (enriched lines, cleaned tables by raw name).
VIEW_DEFINITIONS: dict[str, Callable[[DataFrame, Mapping[str, DataFrame]], DataFrame]] = {
    "sales_enriched": lambda se, t: se,
    "v_top_products_per_country": lambda se, t: v.top_products_per_country(se),
    "v_month_on_month_revenue": lambda se, t: v.monthly_revenue_trend(se),
    "v_top_customers": lambda se, t: v.top_customers(se, t[CUSTOMERS]),
    "v_category_yoy_growth": lambda se, t: v.category_yoy_growth(se, t[PRODUCTS]),
    "v_category_seasonality": lambda se, t: v.category_seasonality(se, t[PRODUCTS]),
    "v_customer_repeat_rate": lambda se, t: v.customer_repeat_rate(se),
    "v_customer_cohort_retention": lambda se, t: v.cohort_retention(se),
    "v_store_performance": lambda se, t: v.store_performance(se, t[STORES]),
    "v_online_vs_physical_monthly": lambda se, t: v.channel_monthly_revenue(se, t[STORES]),
    "v_monthly_delivery_trends": lambda se, t: v.delivery_trends(se),
    "v_customer_repeat_breakdown": lambda se, t: v.new_vs_repeat_customers(se, t[STORES], t[PRODUCTS]),
    "v_fx_revenue_monthly": lambda se, t: v.fx_revenue_monthly(se, t[STORES], t[EXCHANGE_RATES]),
}

# Views that need only sums per month, and the function that forms these sums from the enriched lines.
MONTHLY_SUMS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "v_month_on_month_revenue": v.product_months,
    "v_category_yoy_growth": v.product_months,
    "v_category_seasonality": v.product_months,
    "v_store_performance": v.store_months,
    "v_online_vs_physical_monthly": v.store_months,
    "v_fx_revenue_monthly": v.store_months,
}


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Create or replace the thirteen named temporary views over cleaned tables.

    ``tables`` maps raw table names to cleaned DataFrames. Registering again replaces the
    views. Returns the view DataFrames by name.
    """
    se = sales_enriched(tables[ORDER_LINES], tables[PRODUCTS], tables[STORES])
    out = {}
    for name, define in VIEW_DEFINITIONS.items():
        df = define(se, tables)
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def _counts(spark: SparkSession, named: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Row count of each named DataFrame, counted as concurrent jobs, as ``(label, row_count)``."""
    counts = in_parallel({n: (lambda df=df: df.count()) for n, df in named.items()})
    return spark.createDataFrame([(n, int(counts[n])) for n in named], f"{label} string, row_count bigint")


def register_views_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the thirteen views over the cleaned tables of ``source_dir``; row count per view."""
    t = RetailTables(spark, source_dir)
    views = register_views(spark, {name: t.clean(name) for name in RAW_TABLES})
    return _counts(spark, {name: spark.table(name) for name in views}, "view_name")


def write_clustered_sales(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store cleaned sales by order year (sorted for date, store, product and customer
    lookups) and rates sorted by date and currency; lines per stored order year."""
    t = RetailTables(spark, source_dir)
    target = target_dir or run_folder(spark, "write_clustered_sales")
    sales_path = write_sales_layout(t.sales, target)
    write_clustered_rates(t.rates, target)
    stored = spark.read.parquet(sales_path)
    return stored.groupBy(F.col("order_year").cast("int").alias("order_year")).agg(F.count("*").alias("lines")).orderBy(
        F.col("order_year").asc_nulls_first()
    )


def write_lookup_layout(spark: SparkSession, source_dir: str, target_dir: str | None = None, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Store cleaned sales so that lookups by date, store, product and customer all skip most files;
    for each of them, the files there are and the files a lookup reads on average."""
    target = target_dir or run_folder(spark, "write_lookup_layout")
    path = write_curve_layout(RetailTables(spark, source_dir).sales, table_location(target, "sales"), rows_per_file=rows_per_file)
    return files_per_lookup(spark.read.parquet(path))


def store_views(spark: SparkSession, target_dir: str) -> dict[str, DataFrame]:
    """Compute every view from the stored tables of ``target_dir`` and store it under ``views`` there;
    the stored tables and views by name.

    The enriched view is stored first and the other views read it back, so each view plans
    from a short lineage of stored Parquet instead of re-running the cleaning and joins. Views
    that need the same sums per month share them, so the lines are added up once for all of them.
    """
    stored = {name: read_table(spark, target_dir, STORED_NAMES[name]) for name in RAW_TABLES}
    folder = f"{target_dir.rstrip('/')}/views"
    se = spark.read.parquet(write_table(sales_enriched(stored[ORDER_LINES], stored[PRODUCTS], stored[STORES]), folder, "sales_enriched"))
    sums = in_parallel({add_up: (lambda add_up=add_up: written(add_up(se), "monthly-sums")) for add_up in set(MONTHLY_SUMS.values())})
    in_parallel(
        {
            name: (lambda n=name, define=define: write_table(define(sums.get(MONTHLY_SUMS.get(n), se), stored), folder, n))
            for name, define in VIEW_DEFINITIONS.items()
            if name != "sales_enriched"
        }
    )
    return stored | {name: spark.read.parquet(table_location(folder, name)) for name in VIEW_DEFINITIONS}


def nightly_refresh(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, as_of: dt.date | str | None = None
) -> DataFrame:
    """Full refresh: clean and store all tables with their data-quality checks, then compute
    and store every view from the stored tables; rows stored per object."""
    target = target_dir or run_folder(spark, "nightly_refresh")
    load_tables(spark, source_dir, target, as_of)
    return _counts(spark, store_views(spark, target), "object_name")
