"""The enriched sales view: every line with its product and selling-store attributes.

This is the base of every KPI view. Lines whose product or store key is NULL or unknown drop
out; a repeated product or store row repeats the line. The customer table is not joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_dimension

ENRICHED_COLUMNS = (
    "order_number",
    "line_item",
    "order_date",
    "delivery_date",
    "delivered",
    "delivery_days",
    "customer_key",
    "store_key",
    "product_key",
    "quantity",
    "currency_code",
    "product_name",
    "brand",
    "color",
    "unit_cost_usd",
    "unit_price_usd",
    "country",
    "state",
)


def sales_enriched(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales lines joined to products and stores by key, with ``delivery_days`` recomputed.

    Both dimensions are projected to the join key and the attributes the view shows first, so
    that they are broadcast, and the lines not shuffled, as long as they are small.
    """
    p = products.select("product_key", "product_name", "brand", "color", "unit_cost_usd", "unit_price_usd")
    joined = join_dimension(join_dimension(sales, p, "product_key"), stores.select("store_key", "country", "state"), "store_key")
    joined = joined.withColumn("delivery_days", F.datediff(F.col("delivery_date"), F.col("order_date")))
    return joined.select(*ENRICHED_COLUMNS)


def revenue() -> Column:
    """Line revenue at list price: ``unit_price_usd * quantity`` (exact decimal)."""
    return F.col("unit_price_usd") * F.col("quantity")
