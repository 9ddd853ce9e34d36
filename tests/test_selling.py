"""Reports on customers, baskets, orders and double counting equal their SQL; load changes by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from tillroll.operators.changes import load_changes
from tillroll.operators.dashboard import revenue_any_drilldown
from tillroll.operators.offers import product_recommendations
from tillroll.operators.selling import customer_value_scores, product_revenue_classes


def test_equal_customers_share_a_score(spark):
    rows = [(c, c, 1, "2020-01-0%d" % day, price) for c, day, price in [(1, 1, 5), (2, 1, 5), (3, 2, 5), (4, 3, 9)]]
    se = spark.createDataFrame(rows, "customer_key long, order_number long, quantity int, day string, price int").selectExpr(
        "*", "CAST(day AS DATE) AS order_date", "CAST(price AS DECIMAL(12,2)) AS unit_price_usd"
    )
    scores = {r["customer_key"]: (r["recency_score"], r["frequency_score"], r["monetary_score"]) for r in customer_value_scores(se).collect()}
    assert scores == {1: (1, 1, 1), 2: (1, 1, 1), 3: (3, 1, 1), 4: (4, 1, 4)}
    assert customer_value_scores(se.limit(0)).count() == 0


def test_offers_skip_what_a_customer_has(spark):
    """Buyers before July: product 1 has three, 2 has two, 3 and 4 one each; 5 is sold later only."""
    lines = [(1, 1, "01"), (2, 1, "01"), (3, 1, "01"), (1, 2, "02"), (2, 2, "02"), (1, 3, "03"), (1, 4, "06"), (3, 3, "07"), (3, 5, "08"), (4, 1, "09"), (None, 3, "01")]
    se = spark.createDataFrame(lines, "customer_key long, product_key long, month string").selectExpr("*", "CAST('2022-' || month || '-01' AS DATE) AS order_date")
    offers = {(r["customer_key"], r["rank"]): (r["product_key"], r["bought"]) for r in product_recommendations(se, dt.date(2022, 7, 1), 184, 2).collect()}
    assert offers == {(2, 1): (3, False), (2, 2): (4, False), (3, 1): (2, False), (3, 2): (3, True)}


def test_load_changes(spark):
    schema = "id long, a string, b int"
    earlier = spark.createDataFrame([(1, "x", 1), (1, "x", 1), (2, "x", 1), (3, None, 1), (4, "x", 1), (4, "y", 2)], schema)
    later = spark.createDataFrame([(1, "x", 1), (3, "x", 1), (4, "x", 2), (4, "y", 1), (5, "x", 1)], schema)

    def changes(a, b):
        return {r["id"]: (r["change"], r["changed_columns"]) for r in load_changes(a, b, ["id"]).collect()}

    assert changes(earlier, later) == {2: ("removed", []), 3: ("changed", ["a"]), 4: ("changed", []), 5: ("added", [])}
    assert changes(later, earlier)[2] == ("added", [])
    assert changes(later, later) == {}


def test_revenue_classes_cross_their_limits_and_tie(spark):
    """Of 100 in all: the product that crosses 80 is still in A, and equal revenues share a class."""
    rows = [("a", 50, 1), ("b", 25, 1), ("c", 5, 2), ("d", 5, 1), ("e", 5, 1), ("f", 5, 1), ("g", None, 3), (None, 0, 1)]
    se = spark.createDataFrame(rows, "product_name string, price int, quantity int").selectExpr("*", "CAST(price AS DECIMAL(12,2)) AS unit_price_usd")
    got = {r["product_name"]: (int(r["revenue_usd"]), int(r["cumulative_pct"]), r["revenue_class"]) for r in product_revenue_classes(se).collect()}
    assert got == {
        "a": (50, 50, "A"), "b": (25, 75, "A"), "c": (10, 85, "A"), "d": (5, 100, "B"), "e": (5, 100, "B"), "f": (5, 100, "B"), "g": (0, 100, "C"), None: (0, 100, "C"),
    }
    nothing = product_revenue_classes(se.where("price = 0 OR price IS NULL")).collect()
    assert {r["cumulative_pct"] for r in nothing} == {None} and len(nothing) == 2


def test_orders_meet_before_their_combinations_are_formed(spark):
    lines = spark.sql("SELECT 1L AS order_number, DATE '2020-01-02' AS order_date, 5L AS customer_key, id AS product_key, 2 AS quantity, CAST(1.5 AS decimal(12,2)) AS unit_price_usd FROM range(2)")
    products = spark.sql("SELECT id AS product_key, concat('category ', id) AS category FROM range(2)")
    found = revenue_any_drilldown(lines, products)
    assert {(r["levels"], r["category"]): (float(r["revenue_usd"]), r["orders"]) for r in found.collect() if "customer_key" not in r["levels"] and "order_year" not in r["levels"]} == {
        ("", None): (6.0, 1), ("category", "category 0"): (3.0, 1), ("category", "category 1"): (3.0, 1)
    }
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
