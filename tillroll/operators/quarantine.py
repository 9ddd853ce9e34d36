"""Sales lines sorted into those that can be trusted and those with a problem."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_dimension, unknown_keys
from tillroll.schemas import CLEAN_SCHEMAS, ORDER_LINES

LINE_KEY = ("order_number", "line_item")


def _keys(df: DataFrame, column: str, key: str, flag: str) -> DataFrame:
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(key)).distinct().withColumn(flag, F.lit(True))


def line_problems(sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame, rates: DataFrame) -> DataFrame:
    """Each distinct sales line with its ``copies`` and an array of its ``problems``, empty if none.

    Lines are shuffled once, by order line; copies and conflicts are found within a partition.
    Customers grow with the business, so lines meet only the customer keys that are unknown. The
    other tables are broadcast while they are small.
    """
    columns = CLEAN_SCHEMAS[ORDER_LINES].names
    lines = sales.repartition(*LINE_KEY).groupBy(*columns).agg(F.count("*").alias("copies"))
    lines = lines.withColumn("_versions", F.count("*").over(Window.partitionBy(*LINE_KEY)))
    strangers = unknown_keys(sales, customers, "customer_key").withColumn("_stranger", F.lit(True))
    lines = join_dimension(lines, strangers, "customer_key", "left")
    lines = join_dimension(lines, _keys(products, "product_key", "product_key", "_product"), "product_key", "left")
    lines = join_dimension(lines, _keys(stores, "store_key", "store_key", "_store"), "store_key", "left")
    lines = join_dimension(lines, _keys(rates, "currency", "currency_code", "_currency"), "currency_code", "left")
    tests = {
        "key_conflict": "_versions > 1",
        "unknown_customer": "customer_key IS NULL OR _stranger",
        "unknown_product": "_product IS NULL",
        "unknown_store": "_store IS NULL",
        "unknown_currency": "_currency IS NULL",
        "bad_quantity": "quantity IS NULL OR quantity <= 0",
        "early_delivery": "delivery_date < order_date",
    }
    found = ", ".join(f"CASE WHEN {test} THEN '{name}' END" for name, test in tests.items())
    return lines.selectExpr(*columns, "copies", f"array_compact(array({found})) AS problems")
