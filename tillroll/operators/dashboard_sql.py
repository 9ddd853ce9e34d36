"""DuckDB SQL restating each dashboard measure over the raw tables (used by the tests)."""

from __future__ import annotations

from tillroll.operators.sql_text import cents, m2, ratio, with_clean
from tillroll.operators.views_sql import COHORT_CTES, REPEAT_CTES, TREND_BODY

KPI_SUMMARY_SQL = with_clean(REPEAT_CTES + """,
dd AS (SELECT sum(delivery_days) AS s, count(*) AS n FROM se WHERE delivered)
SELECT customers_total, customers_repeat, """ + ratio("100 * customers_repeat", "customers_total") + """ AS repeat_pct,
       """ + ratio("s", "n") + """ AS avg_delivery_days
FROM rr, dd
""")

CATEGORY_CONTRIBUTION_SQL = with_clean("""
c AS (SELECT p.category, sum(s.rev) AS r FROM se s JOIN clean_products p ON p.product_key = s.product_key GROUP BY 1)
SELECT category, """ + m2("r") + """ AS revenue_usd, """ + ratio("100 * " + cents("r"), "sum(" + cents("r") + ") OVER ()") + """ AS pct_of_total
FROM c
""")

NEW_VS_REPEAT_SHARE_SQL = with_clean(COHORT_CTES + """,
g AS (SELECT active_month AS month_start, if(active_month = cohort_month, 'New Customers', 'Repeat Customers') AS status, count(*) AS customers
      FROM visits GROUP BY ALL)
SELECT month_start, status, customers,
       """ + ratio("100 * customers", "sum(customers) OVER (PARTITION BY month_start)") + """ AS share_pct
FROM g
""")

COHORT_MATRIX_SQL = with_clean(COHORT_CTES + """
SELECT cohort_month, max(CASE WHEN cohort_age_mo = 0 THEN active_customers END) AS cohort_size,
""" + ",\n".join(
    f"       max(CASE WHEN cohort_age_mo = {a} THEN retention_pct END) AS age_{a}" for a in range(13)
) + """
FROM ret GROUP BY cohort_month
""")

SLICED_REVENUE_TREND_SQL = with_clean("""
m AS (SELECT s.month_start, sum(s.rev) AS r FROM se s JOIN clean_products p ON p.product_key = s.product_key
      WHERE year(s.order_date) IN (2019, 2020) AND p.category IN ('Audio', 'Phones') GROUP BY 1)""" + TREND_BODY)

SLICED_COHORT_RETENTION_SQL = with_clean(COHORT_CTES + """
SELECT cohort_month, cohort_age_mo, active_customers, retention_pct FROM ret
WHERE year(cohort_month + to_months(cohort_age_mo)) = 2020
""")

REVENUE_DRILLDOWN_SQL = with_clean("""
l AS (SELECT year(s.order_date) AS order_year, p.category, s.customer_key, s.rev
      FROM se s JOIN clean_products p ON p.product_key = s.product_key)
SELECT 0 AS grouping_level, order_year, category, customer_key, """ + m2("sum(rev)") + """ AS revenue_usd FROM l GROUP BY 2, 3, 4
UNION ALL SELECT 1, order_year, category, NULL, """ + m2("sum(rev)") + """ FROM l GROUP BY 2, 3
UNION ALL SELECT 2, order_year, NULL, NULL, """ + m2("sum(rev)") + """ FROM l GROUP BY 2
UNION ALL SELECT 3, NULL, NULL, NULL, """ + m2("sum(rev)") + """ FROM l
""")

MARGIN_TREND_SQL = with_clean("""
m AS (SELECT month_start, sum(rev) AS r, sum(unit_cost_usd * quantity) AS c FROM se GROUP BY 1)
SELECT month_start, """ + m2("r") + """ AS revenue_usd, """ + m2("c") + """ AS cost_usd, """ + m2("r - c") + """ AS profit_usd,
       """ + ratio("100 * " + cents("r - c"), cents("r")) + """ AS margin_pct
FROM m
""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = with_clean("""
SELECT month_start, count(DISTINCT customer_key) AS active_customers FROM se WHERE customer_key IS NOT NULL GROUP BY 1
""")

CATEGORY_MARGIN_SQL = with_clean("""
m AS (SELECT p.category, year(s.order_date) AS order_year, sum(s.rev) AS r, sum(s.unit_cost_usd * s.quantity) AS c
      FROM se s JOIN clean_products p ON p.product_key = s.product_key GROUP BY 1, 2)
SELECT category, CAST(order_year AS INTEGER) AS order_year, """ + m2("r") + """ AS revenue_usd, """ + m2("c") + """ AS cost_usd,
       """ + m2("r - c") + """ AS profit_usd, """ + ratio("100 * " + cents("r - c"), cents("r")) + """ AS margin_pct
FROM m
""")

REVENUE_ANY_DRILLDOWN_SQL = with_clean("""
l AS (SELECT CAST(year(s.order_date) AS INTEGER) AS order_year, p.category, s.customer_key, s.order_number, s.rev
      FROM se s JOIN clean_products p ON p.product_key = s.product_key)
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END, CASE WHEN grouping(category) = 0 THEN 'category' END,
                 CASE WHEN grouping(customer_key) = 0 THEN 'customer_key' END) AS levels,
       order_year, category, customer_key, """ + m2("sum(rev)") + """ AS revenue_usd, count(DISTINCT order_number) AS orders
FROM l GROUP BY CUBE (order_year, category, customer_key)
""")
