"""Declared schemas of the raw and the cleaned retail tables.

Raw tables arrive with text dates and text money. Reading them with a declared schema (and
never inferring one) keeps zip codes such as ``00123`` as text and makes a changed source
file fail loudly instead of silently changing types.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_SIMPLE: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def schema(ddl: str) -> StructType:
    """A nullable StructType from ``"name type, name type"`` text (no session needed)."""
    fields = []
    for name, type_text in re.findall(r"(\w+)\s+(decimal\(\d+,\d+\)|\w+)", ddl):
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_text)
        dtype = DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[type_text]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)

# Raw table names, as the source files name them.
ORDER_LINES = "order_lines"
PRODUCTS = "products"
CUSTOMERS = "customers"
STORES = "stores"
EXCHANGE_RATES = "exchange_rates"
RAW_TABLES: tuple[str, ...] = (ORDER_LINES, PRODUCTS, CUSTOMERS, STORES, EXCHANGE_RATES)

# Names under which the cleaned tables are stored.
STORED_NAMES: dict[str, str] = {
    ORDER_LINES: "sales",
    PRODUCTS: "products",
    CUSTOMERS: "customers",
    STORES: "stores",
    EXCHANGE_RATES: "exchange_rates",
}

RAW_SCHEMAS: dict[str, StructType] = {
    ORDER_LINES: schema(
        "order_number bigint, line_item int, order_date string, delivery_date string, "
        "customer_key bigint, store_key bigint, product_key bigint, quantity int, currency_code string"
    ),
    PRODUCTS: schema(
        "product_key bigint, product_name string, brand string, color string, unit_cost_usd string, "
        "unit_price_usd string, subcategory_key bigint, subcategory string, category_key bigint, "
        "category string"
    ),
    CUSTOMERS: schema(
        "customer_key bigint, gender string, name string, city string, state_code string, state string, "
        "zip_code string, country string, continent string, birthday string"
    ),
    STORES: schema(
        "store_key bigint, country string, state string, square_meters int, open_date string"
    ),
    EXCHANGE_RATES: schema("date string, currency string, exchange double"),
}

CLEAN_SCHEMAS: dict[str, StructType] = {
    ORDER_LINES: schema(
        "order_number bigint, line_item int, order_date date, delivery_date date, customer_key bigint, "
        "store_key bigint, product_key bigint, quantity int, currency_code string, delivery_time int, "
        "delivered boolean"
    ),
    PRODUCTS: schema(
        "product_key bigint, product_name string, brand string, color string, "
        "unit_cost_usd decimal(12,2), unit_price_usd decimal(12,2), subcategory_key bigint, "
        "subcategory string, category_key bigint, category string"
    ),
    CUSTOMERS: schema(
        "customer_key bigint, gender string, name string, city string, state_code string, state string, "
        "zip_code string, country string, continent string, birthday date"
    ),
    STORES: schema(
        "store_key bigint, country string, state string, square_meters int, open_date date"
    ),
    EXCHANGE_RATES: schema("date date, currency string, exchange double"),
}

# Intended (never enforced) keys that the audits check.
AUDITED_KEYS: dict[str, tuple[str, ...]] = {
    ORDER_LINES: ("order_number", "line_item"),
    CUSTOMERS: ("customer_key",),
    STORES: ("store_key",),
    EXCHANGE_RATES: ("date", "currency"),
}
