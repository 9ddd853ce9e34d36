"""DuckDB SQL stating what the reports of :mod:`tillroll.operators.selling` return."""

from __future__ import annotations

from tillroll.operators.sql_text import cents, m2, ratio, with_clean

CUSTOMER_VALUE_SCORES_SQL = with_clean("""
c AS (SELECT customer_key, min(order_date) AS first_order, max(order_date) AS last_order, count(DISTINCT order_number) AS orders,
             sum(coalesce(rev, 0)) AS r
      FROM se WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT customer_key, first_order, last_order, orders, """ + m2("r") + """ AS revenue_usd,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY r) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean("""
b AS (SELECT DISTINCT order_number, product_key FROM se),
n AS (SELECT product_key, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key GROUP BY 1, 2)
SELECT product_a, product_b, orders_both, na.orders AS orders_a, nb.orders AS orders_b,
       orders_both::DOUBLE * (SELECT count(DISTINCT order_number) FROM b) / (na.orders::DOUBLE * nb.orders) AS lift
FROM p JOIN n na ON na.product_key = product_a JOIN n nb ON nb.product_key = product_b
""")

ORDER_VALUE_LOCAL_SQL = with_clean("""
o AS (SELECT order_number, order_date, currency_code, sum(rev) AS r FROM se GROUP BY 1, 2, 3),
d AS (SELECT currency, date AS rate_date, sum(CAST(CAST(exchange AS DECIMAL(20,10)) * 10000000000 AS HUGEINT)) AS fu, count(*) AS n
      FROM clean_rates WHERE exchange > 0 AND date IS NOT NULL GROUP BY 1, 2)
SELECT order_number, order_date, currency_code, """ + m2("r") + """ AS revenue_usd, rate_date,
       """ + ratio("fu", "n * 10000000000", 6) + """ AS rate,
       """ + ratio(cents("r") + " * fu", "n * 1000000000000") + """ AS revenue_local
FROM o ASOF LEFT JOIN d ON o.currency_code = d.currency AND o.order_date >= d.rate_date
""")

PRODUCT_REVENUE_CLASSES_SQL = with_clean("""
p AS (SELECT product_name, coalesce(sum(rev), 0) AS r FROM se GROUP BY 1),
c AS (SELECT product_name, r, sum(r) OVER (ORDER BY r DESC RANGE UNBOUNDED PRECEDING) AS upto,
             sum(r) OVER (ORDER BY r DESC RANGE UNBOUNDED PRECEDING) - sum(r) OVER (PARTITION BY r) AS above, sum(r) OVER () AS total
      FROM p)
SELECT product_name, """ + m2("r") + """ AS revenue_usd, """ + ratio(cents("upto") + " * 100", cents("total")) + """ AS cumulative_pct,
       CASE WHEN above * 100 < total * 80 THEN 'A' WHEN above * 100 < total * 95 THEN 'B' ELSE 'C' END AS revenue_class
FROM c
""")

DELIVERY_PROMISE_BREACHES_SQL = with_clean("""
d AS (SELECT CASE WHEN se.state = 'Online' THEN 'Online' ELSE 'Physical' END AS channel, c.country, order_number, delivery_days > 7 AS late
      FROM se LEFT JOIN clean_customers c ON c.customer_key = se.customer_key WHERE delivery_days IS NOT NULL),
n AS (SELECT channel, country, count(DISTINCT order_number) AS delivered_orders,
             count(DISTINCT CASE WHEN late THEN order_number END) AS late_orders
      FROM d GROUP BY 1, 2)
SELECT *, """ + ratio("late_orders * 100", "delivered_orders") + """ AS late_pct FROM n
""")

PRODUCT_RECOMMENDATIONS_SQL = with_clean("""
known AS (SELECT DISTINCT customer_key, product_key FROM se WHERE order_date < DATE '2022-07-01'),
later AS (SELECT DISTINCT customer_key, product_key FROM se WHERE order_date >= DATE '2022-07-01' AND order_date < DATE '2022-07-01' + 184),
places AS (SELECT product_key, row_number() OVER (ORDER BY count(customer_key) DESC, product_key) AS place FROM known GROUP BY 1),
free AS (SELECT c.customer_key, p.product_key, p.place
         FROM (SELECT DISTINCT customer_key FROM known WHERE customer_key IS NOT NULL) c CROSS JOIN places p
         ANTI JOIN known k ON k.customer_key = c.customer_key AND k.product_key = p.product_key),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_key ORDER BY place) AS INTEGER) AS rank FROM free)
SELECT r.customer_key, r.rank, r.product_key, l.product_key IS NOT NULL AS bought
FROM ranked r LEFT JOIN later l ON l.customer_key = r.customer_key AND l.product_key = r.product_key WHERE r.rank <= 5
""")
