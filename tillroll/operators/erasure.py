"""Customers taken out of the tables that name them, with sales totals left as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_dimension


def without_customers(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """``customers`` without any row of ``keys`` (distinct ``customer_key``)."""
    return customers.join(keys, "customer_key", "left_anti").select(*customers.columns)


def without_customer_keys(sales: DataFrame, keys: DataFrame) -> DataFrame:
    """Every line of ``sales``, with ``customer_key`` NULL where it is one of ``keys``."""
    marked = join_dimension(sales, keys.withColumn("_erased", F.lit(True)), "customer_key", "left")
    return marked.withColumn("customer_key", F.when(F.col("_erased").isNull(), F.col("customer_key"))).select(*sales.columns)


def erased_rows(keys: DataFrame, customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per key of ``keys``, its rows in ``customers`` and its lines in ``sales``, 0 where there are none."""
    of_customer = customers.groupBy("customer_key").agg(F.count("*").alias("customer_rows"))
    of_sales = sales.groupBy("customer_key").agg(F.count("*").alias("sales_lines"))
    return keys.join(of_customer, "customer_key", "left").join(of_sales, "customer_key", "left").na.fill(0, ["customer_rows", "sales_lines"])
