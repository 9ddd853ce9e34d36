"""Jobs for the profiling and data-quality audits of one source folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import profile
from tillroll.operators import quality as q
from tillroll.plans.context import RetailTables
from tillroll.schemas import AUDITED_KEYS, CUSTOMERS, ORDER_LINES, RAW_TABLES, STORES
from tillroll.sources.tables import read_parquet_table, table_path


def _as_stored(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A raw table exactly as stored: file column order and types, nothing cleaned."""
    return read_parquet_table(spark, table_path(source_dir, name))


def describe_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of the raw lines' numeric columns."""
    return profile.describe_numeric(_as_stored(spark, source_dir, ORDER_LINES))


def mean_delivery_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines with a delivery time and their mean delivery days, before any join."""
    sales = RetailTables(spark, source_dir).sales
    return sales.agg(
        F.count("delivery_time").cast("long").alias("lines_with_delivery"),
        F.avg(F.col("delivery_time").cast("double")).alias("mean_delivery_days"),
    )


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of each cleaned table."""
    t = RetailTables(spark, source_dir)
    return q.null_counts({name: t.clean(name) for name in RAW_TABLES})


def delivered_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered and undelivered sales lines, most frequent first."""
    return q.flag_counts(RetailTables(spark, source_dir).sales, "delivered")


def currency_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per currency code as written (case and spaces kept), most frequent first."""
    return q.value_counts(RetailTables(spark, source_dir).sales, "currency_code")


def quantity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per quantity value, in value order."""
    return q.value_counts(RetailTables(spark, source_dir).sales, "quantity", by_value=True)


def distinct_values(spark: SparkSession, source_dir: str, zip_limit: int = 20) -> DataFrame:
    """Distinct genders, store countries, store states and the smallest zip codes, for review."""
    t = RetailTables(spark, source_dir)
    picks = [
        (CUSTOMERS, t.customers, "gender", None),
        (STORES, t.stores, "country", None),
        (STORES, t.stores, "state", None),
        (CUSTOMERS, t.customers, "zip_code", zip_limit),
    ]
    parts = [
        q.distinct_values(df, col, limit).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), F.col(col).alias("value")
        )
        for table, df, col, limit in picks
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole rows that repeat an earlier row, per cleaned table."""
    t = RetailTables(spark, source_dir)
    parts = [q.duplicate_count(t.clean(name)).select(F.lit(name).alias("table_name"), "duplicate_rows") for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that repeat the key of an earlier row, for each table with an audited key."""
    t = RetailTables(spark, source_dir)
    parts = [
        q.duplicate_count(t.clean(name), keys).select(
            F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "duplicate_rows"
        )
        for name, keys in AUDITED_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_customer_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus copies of whole customer rows, one copy of each left out."""
    return q.surplus_copies(RetailTables(spark, source_dir).customers)


def duplicate_customer_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer row whose key occurs more than once, the first occurrence included."""
    return q.rows_with_repeated_key(RetailTables(spark, source_dir).customers, ["customer_key"])


def customers_missing_state_code(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer rows without a state code (a raw ``NA`` counts as missing)."""
    return q.rows_where_null(RetailTables(spark, source_dir).customers, "state_code")


def stores_missing_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store rows missing a floor area or an opening date, with flags."""
    return q.stores_missing_fields(RetailTables(spark, source_dir).stores)


def nonpositive_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose unit cost or unit price is zero or negative."""
    return q.nonpositive_prices(RetailTables(spark, source_dir).products)


def non_numeric_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose zip code is not made only of digits, with their country."""
    return q.non_numeric_zips(RetailTables(spark, source_dir).customers)


def zip_missing_and_blank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of missing zip codes and of blank (white-space only) zip codes."""
    return q.zip_missing_and_blank(RetailTables(spark, source_dir).customers)


def invalid_store_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Physical stores whose floor area is zero or negative."""
    return q.invalid_store_area(RetailTables(spark, source_dir).stores)


def future_store_openings(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Stores whose opening date lies after ``as_of`` (default: today)."""
    return q.future_store_openings(RetailTables(spark, source_dir).stores, as_of)


def nonpositive_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exchange-rate rows whose rate is zero or negative."""
    return q.nonpositive_rates(RetailTables(spark, source_dir).rates)


def preview_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first five raw order lines in key order, then every other column."""
    return q.preview(_as_stored(spark, source_dir, ORDER_LINES), 5, ["order_number", "line_item"])


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and column names of each raw table as read."""
    return q.table_profile({name: _as_stored(spark, source_dir, name) for name in RAW_TABLES})
