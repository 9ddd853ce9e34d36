"""DuckDB SQL restating the audits and cleaning jobs over the raw tables (used by the tests)."""

from __future__ import annotations

from tillroll.operators.sql_text import ratio, with_clean

_CUSTOMER_COLS = "customer_key, gender, name, city, state_code, state, zip_code, country, continent, birthday"

CLEAN_ORDER_LINES_SQL = with_clean("SELECT * FROM clean_lines")
CLEAN_PRODUCTS_SQL = with_clean("SELECT * FROM clean_products")
CLEAN_CUSTOMERS_SQL = with_clean("SELECT * FROM clean_customers")
CLEAN_STORES_SQL = with_clean("SELECT * FROM clean_stores")
CLEAN_EXCHANGE_RATES_SQL = with_clean("SELECT * FROM clean_rates")

MEAN_DELIVERY_TIME_SQL = with_clean(
    "SELECT count(delivery_time) AS lines_with_delivery, avg(delivery_time) AS mean_delivery_days FROM clean_lines"
)

DELIVERED_COUNTS_SQL = with_clean("SELECT delivered, count(*) AS lines FROM clean_lines GROUP BY 1")

CURRENCY_COUNTS_SQL = with_clean(
    "SELECT currency_code, count(*) AS lines FROM clean_lines WHERE currency_code IS NOT NULL GROUP BY 1"
)

QUANTITY_COUNTS_SQL = with_clean("SELECT quantity, count(*) AS lines FROM clean_lines WHERE quantity IS NOT NULL GROUP BY 1")

_TABLES = {
    "order_lines": "clean_lines",
    "products": "clean_products",
    "customers": "clean_customers",
    "stores": "clean_stores",
    "exchange_rates": "clean_rates",
}

NULL_COUNTS_SQL = with_clean(
    "\nUNION ALL\n".join(
        f"SELECT '{raw}' AS table_name, column_name, null_count FROM "
        f"(UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {cte}) ON COLUMNS(*) INTO NAME column_name VALUE null_count)"
        for raw, cte in _TABLES.items()
    )
)

DUPLICATE_ROW_COUNTS_SQL = with_clean(
    "\nUNION ALL\n".join(
        f"SELECT '{raw}' AS table_name, CAST((SELECT count(*) FROM {cte}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {cte})) AS BIGINT) AS duplicate_rows"
        for raw, cte in _TABLES.items()
    )
)

_KEYS = {
    "order_lines": ("clean_lines", "order_number,line_item"),
    "customers": ("clean_customers", "customer_key"),
    "stores": ("clean_stores", "store_key"),
    "exchange_rates": ("clean_rates", "date,currency"),
}

DUPLICATE_KEY_COUNTS_SQL = with_clean(
    "\nUNION ALL\n".join(
        f"SELECT '{raw}' AS table_name, '{keys}' AS key_columns, CAST((SELECT count(*) FROM {cte}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT {keys} FROM {cte})) AS BIGINT) AS duplicate_rows"
        for raw, (cte, keys) in _KEYS.items()
    )
)

DUPLICATE_CUSTOMER_ROWS_SQL = with_clean(f"""
g AS (SELECT {_CUSTOMER_COLS}, count(*) AS n FROM clean_customers GROUP BY ALL HAVING count(*) > 1)
SELECT {_CUSTOMER_COLS} FROM g, range(n - 1)
""")

DUPLICATE_CUSTOMER_KEYS_SQL = with_clean("""
SELECT * FROM clean_customers c
WHERE (SELECT count(*) FROM clean_customers d WHERE d.customer_key IS NOT DISTINCT FROM c.customer_key) > 1
""")

CUSTOMERS_MISSING_STATE_CODE_SQL = with_clean("SELECT * FROM clean_customers WHERE state_code IS NULL")

STORES_MISSING_FIELDS_SQL = with_clean("""
SELECT *, square_meters IS NULL AS missing_area, open_date IS NULL AS missing_open_date FROM clean_stores
WHERE square_meters IS NULL OR open_date IS NULL
""")

NONPOSITIVE_PRICES_SQL = with_clean("SELECT * FROM clean_products WHERE unit_cost_usd <= 0 OR unit_price_usd <= 0")

NON_NUMERIC_ZIPS_SQL = with_clean("""
SELECT customer_key, zip_code, country FROM clean_customers
WHERE zip_code IS NOT NULL AND NOT regexp_full_match(zip_code, '\\p{Nd}+')
""")

ZIP_MISSING_AND_BLANK_SQL = with_clean("""
SELECT count(*) FILTER (WHERE zip_code IS NULL) AS missing_zips,
       count(*) FILTER (WHERE zip_code IS NOT NULL AND regexp_full_match(zip_code, '\\s*')) AS blank_zips
FROM clean_customers
""")

INVALID_STORE_AREA_SQL = with_clean(
    "SELECT * FROM clean_stores WHERE state IS DISTINCT FROM 'Online' AND square_meters <= 0"
)

FUTURE_STORE_OPENINGS_SQL = with_clean("SELECT * FROM clean_stores WHERE open_date > current_date")

NONPOSITIVE_RATES_SQL = with_clean("SELECT * FROM clean_rates WHERE exchange <= 0")

PREVIEW_ORDER_LINES_SQL = """
SELECT * FROM order_lines
ORDER BY order_number NULLS FIRST, line_item NULLS FIRST, order_date NULLS FIRST, delivery_date NULLS FIRST,
         customer_key NULLS FIRST, store_key NULLS FIRST, product_key NULLS FIRST, quantity NULLS FIRST,
         currency_code NULLS FIRST
LIMIT 5
"""

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {t}))::INTEGER AS column_count, "
    f"(SELECT string_agg(column_name, ',') FROM (DESCRIBE {t})) AS column_names"
    for t in _TABLES
)

DISTINCT_VALUES_SQL = with_clean("""
SELECT 'customers' AS table_name, 'gender' AS column_name, gender AS value FROM (SELECT DISTINCT gender FROM clean_customers)
UNION ALL SELECT 'stores', 'country', country FROM (SELECT DISTINCT country FROM clean_stores)
UNION ALL SELECT 'stores', 'state', state FROM (SELECT DISTINCT state FROM clean_stores)
UNION ALL SELECT 'customers', 'zip_code', zip_code FROM
  (SELECT DISTINCT zip_code FROM clean_customers ORDER BY zip_code ASC NULLS FIRST LIMIT 20)
""")

_DESCRIBE_COLS = ("order_number", "line_item", "customer_key", "store_key", "product_key", "quantity")

DESCRIBE_ORDER_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM order_lines"
    for c in _DESCRIBE_COLS
)

DISTINCT_CLEAN_ORDER_LINES_SQL = with_clean("SELECT DISTINCT * FROM clean_lines")

SALES_VALUE_DRIFT_SQL = with_clean("""
v AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, unnest(['line_item', 'customer_key', 'store_key', 'product_key',
             'quantity', 'currency_code', 'delivery_time']) AS column_name, unnest([line_item::VARCHAR, customer_key::VARCHAR,
             store_key::VARCHAR, product_key::VARCHAR, quantity::VARCHAR, currency_code, delivery_time::VARCHAR]) AS value
      FROM clean_lines WHERE order_date IS NOT NULL),
m AS (SELECT month_start, lag(month_start) OVER (ORDER BY month_start) AS last_month, n
      FROM (SELECT month_start, count(*) / 7 AS n FROM v GROUP BY 1)),
c AS (SELECT month_start, column_name, value, count(*) / any_value(n) AS share, count(*) AS k,
             min(month_start) OVER (PARTITION BY column_name, value) AS first_month
      FROM v JOIN m USING (month_start) GROUP BY 1, 2, 3),
d AS (SELECT month_start, column_name, value, share, 0 AS before FROM c
      UNION ALL SELECT m.month_start, column_name, value, 0, share FROM c JOIN m ON m.last_month = c.month_start),
s AS (SELECT month_start, column_name, sum(diff) / 2 AS drift
      FROM (SELECT month_start, column_name, value, abs(sum(share) - sum(before)) AS diff FROM d GROUP BY 1, 2, 3) GROUP BY 1, 2),
w AS (SELECT month_start, column_name, sum(CASE WHEN month_start = first_month THEN k ELSE 0 END) AS fresh FROM c GROUP BY 1, 2)
SELECT month_start, column_name, drift, """ + ratio("fresh * 100", "n") + """ AS new_value_pct
FROM s JOIN w USING (month_start, column_name) JOIN m USING (month_start) WHERE last_month IS NOT NULL
""")
