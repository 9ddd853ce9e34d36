"""Building blocks for DuckDB SQL that states what a report returns.

The reports are computed by Spark; these fragments let the test-suite restate a report's
definition as plain SQL over the raw tables and compare. They mirror the cleaning rules:
missing markers to NULL, the two date layouts, money text to decimals, and exact rounding
half away from zero of integer fractions.
"""

from __future__ import annotations

from tillroll.functions.missing import MISSING_MARKERS

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in MISSING_MARKERS)


def nm(col: str) -> str:
    """The text column with missing markers as NULL."""
    return f"(CASE WHEN {col} IN ({_MARKERS}) THEN NULL ELSE {col} END)"


def date(col: str) -> str:
    """Date text in ``M/d/yyyy`` or ``yyyy-MM-dd``, else NULL."""
    v = nm(col)
    return (
        f"CAST(COALESCE(try_strptime({v}, '%-m/%-d/%Y'), "
        f"CASE WHEN regexp_full_match({v}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({v}, '%Y-%m-%d') END) AS DATE)"
    )


def money(col: str) -> str:
    v = nm(col)
    return f"TRY_CAST(regexp_replace(regexp_replace({v}, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS DECIMAL(12,2))"


def ratio(num: str, den: str, places: int = 2) -> str:
    """``num / den`` (integral values) rounded half away from zero to ``places``; NULL if den is 0."""
    a = f"(CAST({num} AS HUGEINT) * {10**places})"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((2 * abs({a}) + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({a} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    unit = f"CAST('{1 / 10**places:.{places}f}' AS DECIMAL({places + 1},{places}))"
    return f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * {unit} AS DECIMAL(20,{places})) END)"


def cents(col: str) -> str:
    return f"CAST(({col}) * 100 AS HUGEINT)"


def m2(col: str) -> str:
    return f"CAST({col} AS DECIMAL(20,2))"


CLEAN_TABLES = f"""
clean_lines AS (
  SELECT order_number, line_item, {date('order_date')} AS order_date, {date('delivery_date')} AS delivery_date,
         customer_key, store_key, product_key, quantity, {nm('currency_code')} AS currency_code,
         CAST(date_diff('day', {date('order_date')}, {date('delivery_date')}) AS INTEGER) AS delivery_time,
         {date('delivery_date')} IS NOT NULL AS delivered
  FROM order_lines
),
clean_products AS (
  SELECT product_key, {nm('product_name')} AS product_name, {nm('brand')} AS brand, {nm('color')} AS color,
         {money('unit_cost_usd')} AS unit_cost_usd, {money('unit_price_usd')} AS unit_price_usd,
         subcategory_key, {nm('subcategory')} AS subcategory, category_key, {nm('category')} AS category
  FROM products
),
clean_customers AS (
  SELECT customer_key, {nm('gender')} AS gender, {nm('name')} AS name, {nm('city')} AS city,
         {nm('state_code')} AS state_code, {nm('state')} AS state, {nm('zip_code')} AS zip_code,
         {nm('country')} AS country, {nm('continent')} AS continent, {date('birthday')} AS birthday
  FROM customers
),
clean_stores AS (
  SELECT store_key, {nm('country')} AS country, {nm('state')} AS state, square_meters,
         {date('open_date')} AS open_date
  FROM stores
),
clean_rates AS (
  SELECT {date('date')} AS date, {nm('currency')} AS currency, exchange FROM exchange_rates
),
se AS (
  SELECT l.order_number, l.line_item, l.order_date, l.delivery_date, l.delivered,
         CAST(date_diff('day', l.order_date, l.delivery_date) AS INTEGER) AS delivery_days,
         l.customer_key, l.store_key, l.product_key, l.quantity, l.currency_code,
         p.product_name, p.brand, p.color, p.unit_cost_usd, p.unit_price_usd, s.country, s.state,
         p.unit_price_usd * l.quantity AS rev,
         CAST(date_trunc('month', l.order_date) AS DATE) AS month_start
  FROM clean_lines l
  JOIN clean_products p ON l.product_key = p.product_key
  JOIN clean_stores s ON l.store_key = s.store_key
)"""


def with_clean(body: str) -> str:
    """A full query: the cleaned-table CTEs followed by more CTEs and/or a final SELECT."""
    body = body.strip()
    if body.upper().startswith("SELECT"):
        return f"WITH {CLEAN_TABLES}\n{body}"
    return f"WITH {CLEAN_TABLES},\n{body}"
