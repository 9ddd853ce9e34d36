"""Cleaning transforms: raw text tables to typed tables.

Each cleaner keeps every input row (nothing is dropped, merged or repaired), maps missing
markers to NULL, parses dates and money, and passes unknown columns through after the known
ones. Each is a short chain of projections written as SQL expressions, which Catalyst fuses
into the scan's codegen stage and pushes later filters through. Required values are parsed
in one projection and checked in the next, so each value is parsed once.

Every cleaner takes the ``markers`` that mean missing, those to ``keep`` as values per column
(for example ``{"state_code": ["NA"]}``) and the ``date_formats`` to try in order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from tillroll.functions.dates import DATE_FORMATS, date_sql
from tillroll.functions.missing import MISSING_MARKERS, null_missing_markers, quote_name, sql_literal
from tillroll.functions.money import money_sql
from tillroll.schemas import CLEAN_SCHEMAS, CUSTOMERS, EXCHANGE_RATES, ORDER_LINES, PRODUCTS, STORES

Keep = Mapping[str, Iterable[str]] | None


def normalize_headers(df: DataFrame) -> DataFrame:
    """Strip, lower-case and turn each space into ``_`` in every column name (``StoreKey`` -> ``storekey``)."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by ``mapping``; names that are absent are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _required_sql(name: str, kind: str) -> str:
    """SQL text: the staged parse of ``name``, or an error where its text did not parse.

    The parse is named once, so that a filter on the column, which Spark moves below this
    projection, does not parse the text twice."""
    col, parsed = quote_name(name), quote_name(f"_parsed_{name}")
    message = sql_literal(f"unparseable {kind} in column {name}: '")
    closing = sql_literal("'")
    return f"coalesce({parsed}, CASE WHEN {col} IS NOT NULL THEN raise_error(concat({message}, {col}, {closing})) END)"


def _typed(
    df: DataFrame,
    name: str,
    parsed: Mapping[str, str] | None = None,
    required: Mapping[str, str] | None = None,
    derived: Mapping[str, str] | None = None,
) -> DataFrame:
    """Project ``df`` onto the clean schema of table ``name``.

    ``parsed`` maps a column to the SQL that parses it (NULL where it cannot); ``required``
    maps a parsed column to its kind when unparseable text must fail the job; ``derived``
    maps added columns to SQL over the typed columns. Known columns come in declared order,
    cast to their types, followed by any extra input columns.
    """
    parsed = dict(parsed or {})
    required = dict(required or {})
    derived = dict(derived or {})
    schema = CLEAN_SCHEMAS[name]
    known = {f.name for f in schema.fields}
    extras = [quote_name(c) for c in df.columns if c not in known]
    staged = df.selectExpr("*", *[f"{sql} AS {quote_name('_parsed_' + c)}" for c, sql in parsed.items()])
    typed = []
    for field in schema.fields:
        if field.name in derived:
            continue
        if field.name in required:
            value = _required_sql(field.name, required[field.name])
        elif field.name in parsed:
            value = quote_name("_parsed_" + field.name)
        else:
            value = quote_name(field.name)
        typed.append(f"CAST({value} AS {field.dataType.simpleString()}) AS {quote_name(field.name)}")
    out = staged.selectExpr(*typed, *extras)
    if not derived:
        return out
    ordered = [
        f"CAST({derived[f.name]} AS {f.dataType.simpleString()}) AS {quote_name(f.name)}"
        if f.name in derived
        else quote_name(f.name)
        for f in schema.fields
    ]
    return out.selectExpr(*ordered, *extras)


def clean_order_lines(
    raw: DataFrame, markers: Iterable[str] = MISSING_MARKERS, date_formats: Sequence[str] = DATE_FORMATS, keep: Keep = None
) -> DataFrame:
    """Typed sales lines with ``delivery_time`` (days, negative kept) and ``delivered``.

    Order and delivery dates are parsed strictly: text in none of the ``date_formats`` fails
    the job when the column is evaluated.
    """
    return _typed(
        null_missing_markers(raw, markers, keep),
        ORDER_LINES,
        parsed={"order_date": date_sql("order_date", date_formats), "delivery_date": date_sql("delivery_date", date_formats)},
        required={"order_date": "date", "delivery_date": "date"},
        derived={"delivery_time": "datediff(delivery_date, order_date)", "delivered": "delivery_date IS NOT NULL"},
    )


def clean_products(
    raw: DataFrame, markers: Iterable[str] = MISSING_MARKERS, date_formats: Sequence[str] = DATE_FORMATS, keep: Keep = None
) -> DataFrame:
    """Typed products with unit cost and price parsed from money text to ``decimal(12,2)``;
    money text that is not a number fails the job."""
    return _typed(
        null_missing_markers(raw, markers, keep),
        PRODUCTS,
        parsed={"unit_cost_usd": money_sql("unit_cost_usd"), "unit_price_usd": money_sql("unit_price_usd")},
        required={"unit_cost_usd": "money", "unit_price_usd": "money"},
    )


def clean_customers(
    raw: DataFrame, markers: Iterable[str] = MISSING_MARKERS, date_formats: Sequence[str] = DATE_FORMATS, keep: Keep = None
) -> DataFrame:
    """Typed customers; birthdays parse leniently, every other value is kept exactly."""
    return _typed(null_missing_markers(raw, markers, keep), CUSTOMERS, parsed={"birthday": date_sql("birthday", date_formats)})


def clean_stores(
    raw: DataFrame, markers: Iterable[str] = MISSING_MARKERS, date_formats: Sequence[str] = DATE_FORMATS, keep: Keep = None
) -> DataFrame:
    """Typed stores; opening dates parse leniently (``TBD`` becomes NULL), areas are kept as given."""
    return _typed(null_missing_markers(raw, markers, keep), STORES, parsed={"open_date": date_sql("open_date", date_formats)})


def clean_exchange_rates(
    raw: DataFrame, markers: Iterable[str] = MISSING_MARKERS, date_formats: Sequence[str] = DATE_FORMATS, keep: Keep = None
) -> DataFrame:
    """Typed daily rates; unparseable dates become NULL, rates are kept as given."""
    return _typed(null_missing_markers(raw, markers, keep), EXCHANGE_RATES, parsed={"date": date_sql("date", date_formats)})


CLEANERS = {
    ORDER_LINES: clean_order_lines,
    PRODUCTS: clean_products,
    CUSTOMERS: clean_customers,
    STORES: clean_stores,
    EXCHANGE_RATES: clean_exchange_rates,
}
