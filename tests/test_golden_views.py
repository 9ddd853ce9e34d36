"""Views on a tiny hand-made star schema whose expected results are worked out by hand.

The rows cover an unknown product, a repeated order line, ties on revenue, a customer with
two lines in one order, an empty month, a store with zero area and a month without a rate.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.operators import dashboard, views
from tillroll.operators.enrich import sales_enriched
from tillroll.schemas import CLEAN_SCHEMAS, CUSTOMERS, EXCHANGE_RATES, ORDER_LINES, PRODUCTS, STORES


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


SALES = [
    (100, 1, "2020-01-05", "2020-01-08", 1, 0, 1, 2, "USD"),
    (100, 2, "2020-01-05", "2020-01-08", 1, 0, 3, 1, "USD"),
    (101, 1, "2020-01-20", None, 2, 1, 2, 1, "CAD"),
    (102, 1, "2020-01-25", None, 2, 1, 4, 1, "CAD"),
    (103, 1, "2020-02-10", "2020-02-16", 1, 0, 5, 3, "USD"),
    (104, 1, "2020-04-01", None, 3, 2, 1, 1, "CAD"),
    (104, 1, "2020-04-01", None, 3, 2, 5, 1, "CAD"),
    (105, 1, "2020-04-02", None, 9, 3, 3, 1, "CAD"),
    (106, 1, "2020-04-03", None, 1, 1, 99, 1, "CAD"),
]
PRODUCTS_ROWS = [
    (1, "Kettle", "Home", "4.00", "10.00"),
    (2, "Lamp", "Home", "8.00", "20.00"),
    (3, "Laptop", "Tech", "600.00", "1000.00"),
    (4, "Kettle", "Home", "0.00", "10.00"),
    (5, "Mouse", "Tech", "5.00", "20.00"),
]
STORES_ROWS = [(0, "Online", "Online", None), (1, "Canada", "Ontario", 100), (2, "Canada", "Quebec", 0), (3, "Canada", "Alberta", 50)]
RATES = [
    ("2020-01-01", "CAD", 1.30),
    ("2020-01-02", "CAD", 1.40),
    ("2020-01-01", "USD", 1.00),
    ("2020-02-01", "USD", 1.00),
    ("2020-02-01", "USD", 1.00),
    ("2020-03-01", "EUR", 0.00),
]


@pytest.fixture(scope="module")
def star(spark):
    sales = spark.createDataFrame(
        [
            (o, li, d(od), d(dd) if dd else None, c, s, p, q, cur, (d(dd) - d(od)).days if dd else None, dd is not None)
            for o, li, od, dd, c, s, p, q, cur in SALES
        ],
        CLEAN_SCHEMAS[ORDER_LINES],
    )
    products = spark.createDataFrame(
        [(k, n, None, None, D(cost), D(price), None, None, None, cat) for k, n, cat, cost, price in PRODUCTS_ROWS],
        CLEAN_SCHEMAS[PRODUCTS],
    )
    customers = spark.createDataFrame(
        # Names made up for the test.
        [(1, None, "Ana", None, None, None, None, None, None, None), (2, None, "José", None, None, None, None, None, None, None),
         (3, None, "Kim", None, None, None, None, None, None, None)],
        CLEAN_SCHEMAS[CUSTOMERS],
    )
    stores = spark.createDataFrame([(k, c, s, a, None) for k, c, s, a in STORES_ROWS], CLEAN_SCHEMAS[STORES])
    rates = spark.createDataFrame([(d(x), c, r) for x, c, r in RATES], CLEAN_SCHEMAS[EXCHANGE_RATES])
    se = sales_enriched(sales, products, stores)
    return {"se": se, "sales": sales, "products": products, "customers": customers, "stores": stores, "rates": rates}


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def test_enriched_drops_unknown_product_keeps_repeated_line(star):
    se = star["se"]
    assert se.count() == 8
    total = sum(r["unit_price_usd"] * r["quantity"] for r in se.collect())
    assert total == D("2140.00")


def test_top_products_merge_names_and_break_ties_by_name(star):
    assert rows(views.top_products_per_country(star["se"])) == [
        ("Canada", "Laptop", D("1000.00"), 1),
        ("Canada", "Kettle", D("20.00"), 2),
        ("Canada", "Lamp", D("20.00"), 3),
        ("Online", "Laptop", D("1000.00"), 1),
        ("Online", "Mouse", D("60.00"), 2),
        ("Online", "Kettle", D("20.00"), 3),
    ]


def test_monthly_trend_skips_empty_month(star):
    assert rows(views.monthly_revenue_trend(star["se"])) == [
        (d("2020-01-01"), D("1050.00"), None, D("1050.00")),
        (d("2020-02-01"), D("60.00"), D("-94.29"), D("555.00")),
        (d("2020-04-01"), D("1030.00"), D("1616.67"), D("713.33")),
    ]


def test_top_customers_share_of_matched_revenue(star):
    assert rows(views.top_customers(star["se"], star["customers"])) == [
        (1, "Ana", D("1080.00"), D("94.74")),
        (2, "José", D("30.00"), D("2.63")),
        (3, "Kim", D("30.00"), D("2.63")),
    ]


def test_category_seasonality_ranks_present_months(star):
    assert rows(views.category_seasonality(star["se"], star["products"])) == [
        ("Home", 1, D("50.00"), 1),
        ("Home", 4, D("10.00"), 2),
        ("Tech", 4, D("1020.00"), 1),
        ("Tech", 1, D("1000.00"), 2),
        ("Tech", 2, D("60.00"), 3),
    ]


def test_repeat_rate_counts_distinct_orders(star):
    assert rows(views.customer_repeat_rate(star["se"])) == [(4, 2, D("50.00"))]


def test_repeat_rate_of_no_lines(star):
    assert rows(views.customer_repeat_rate(star["se"].limit(0))) == [(0, None, None)]


def test_cohort_retention(star):
    assert rows(views.cohort_retention(star["se"])) == [
        (d("2020-01-01"), 0, 2, D("100.00")),
        (d("2020-01-01"), 1, 1, D("50.00")),
        (d("2020-04-01"), 0, 2, D("100.00")),
    ]


def test_store_performance_ties_and_null_productivity(star):
    got = sorted(rows(views.store_performance(star["se"], star["stores"])), key=lambda r: (r[0], r[4], r[5]))
    assert got == [
        ("Canada", D("1000.00"), 50, D("20.00"), 1, 1),
        ("Canada", D("30.00"), 100, D("0.30"), 2, 2),
        ("Canada", D("30.00"), 0, None, 2, 3),
        ("Online", D("1080.00"), None, None, 1, 1),
    ]


def test_channel_running_totals(star):
    assert rows(views.channel_monthly_revenue(star["se"], star["stores"])) == [
        ("Online", d("2020-01-01"), D("1020.00"), D("1020.00")),
        ("Online", d("2020-02-01"), D("60.00"), D("1080.00")),
        ("Physical", d("2020-01-01"), D("30.00"), D("30.00")),
        ("Physical", d("2020-04-01"), D("1030.00"), D("1060.00")),
    ]


def test_delivery_trend_is_mean_of_monthly_means(star):
    assert rows(views.delivery_trends(star["se"])) == [
        (d("2020-01-01"), D("3.00"), None, D("3.00")),
        (d("2020-02-01"), D("6.00"), D("3.00"), D("4.50")),
    ]


def test_new_vs_repeat_customers(star):
    assert rows(views.new_vs_repeat_customers(star["se"], star["stores"], star["products"])) == [
        (d("2020-01-01"), "Canada", "Home", "New Customers", 1),
        (d("2020-01-01"), "Online", "Home", "New Customers", 1),
        (d("2020-01-01"), "Online", "Tech", "New Customers", 1),
        (d("2020-02-01"), "Online", "Tech", "Repeat Customers", 1),
        (d("2020-04-01"), "Canada", "Home", "New Customers", 1),
        (d("2020-04-01"), "Canada", "Tech", "New Customers", 2),
    ]


def test_fx_keeps_months_without_rate(star):
    assert rows(views.fx_revenue_monthly(star["se"], star["stores"], star["rates"])) == [
        ("Canada", "CAD", d("2020-01-01"), D("30.00"), D("1.350000"), D("40.50")),
        ("Canada", "CAD", d("2020-04-01"), D("1030.00"), None, None),
        ("Online", "USD", d("2020-01-01"), D("1020.00"), D("1.000000"), D("1020.00")),
        ("Online", "USD", d("2020-02-01"), D("60.00"), D("1.000000"), D("60.00")),
    ]


def test_kpi_summary_weights_lines_equally(star):
    assert rows(dashboard.kpi_summary(star["se"])) == [(4, 2, D("50.00"), D("4.00"))]


def test_yoy_growth_counts_rows_not_months(spark):
    """Revenue 10, 20, ... for 2020-01 to 2021-02 without 2020-06: the offset counts rows."""
    months = [d(f"{2020 + (i // 12)}-{i % 12 + 1:02d}-01") for i in range(14)]
    data = [(m, D(10 * (i + 1))) for i, m in enumerate(months) if m != d("2020-06-01")]
    se = spark.createDataFrame(
        [(i, 1, m, None, False, None, 1, 0, 1, 1, "USD", "P", None, None, D("0"), price, "X", "Y") for i, (m, price) in enumerate(data)],
        "order_number bigint, line_item int, order_date date, delivery_date date, delivered boolean, delivery_days int, "
        "customer_key bigint, store_key bigint, product_key bigint, quantity int, currency_code string, product_name string, "
        "brand string, color string, unit_cost_usd decimal(12,2), unit_price_usd decimal(12,2), country string, state string",
    )
    products = spark.createDataFrame([(1, "P", None, None, D("0"), D("0"), None, None, None, "Home")], CLEAN_SCHEMAS[PRODUCTS])
    got = {r["month_start"]: r for r in views.category_yoy_growth(se, products).collect()}
    assert got[d("2021-01-01")]["revenue_last_year"] is None
    assert got[d("2021-02-01")]["revenue_last_year"] == D("10.00")
    assert got[d("2021-02-01")]["yoy_growth_pct"] == D("1300.00")
    seasonal = {r["month_num"]: r["avg_revenue_usd"] for r in views.category_seasonality(se, products).collect()}
    assert seasonal[1] == D("70.00") and seasonal[2] == D("80.00") and 6 not in seasonal
