"""The star schema, price periods, erasure of customers and repeat purchases, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillroll.operators.prices import sales_at_list_price
from tillroll.operators.repeat import repeat_purchase_forecast
from tillroll.operators.star import UNKNOWN, check_star, dimension, fact_lines
from tillroll.plans.refresh import nightly_refresh
from tillroll.plans.warehouse import build_star_schema, erase_customers, load_catalogue, price_periods
from tillroll.sources.store import read_table, written


def test_lines_without_a_match_join_the_unknown_member(spark):
    products = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, None), (None, "x")], "product_key long, name string")
    members = written(dimension(products, "product_key", "product_id"), "members")
    assert sorted(map(tuple, members.collect())) == [(UNKNOWN, None, None), (1, 1, "a"), (2, 2, None)]
    lines = spark.createDataFrame([(key, dt.date(2020, 2, 3)) for key in (1, 3, None)], "product_key long, order_date date")
    fact = fact_lines(lines, {"product_key": members})
    assert {(r["product_key"], r["product_id"], r["date_id"]) for r in fact.collect()} == {(1, 1, 20200203), (3, UNKNOWN, 20200203), (None, UNKNOWN, 20200203)}
    check_star(fact, {"dim_product": members})
    with pytest.raises(ValueError, match="more than once"):
        check_star(fact, {"dim_product": members.union(members)})
    with pytest.raises(ValueError, match="lacks"):
        check_star(fact, {"dim_product": members.where("product_id > 0")})


def test_price_periods_follow_the_catalogues(spark, scratch):
    def load(year, *prices):
        rows = spark.createDataFrame(prices, "product_key long, price int").selectExpr("product_key", "CAST(price AS DECIMAL(12,2)) AS unit_price_usd")
        load_catalogue(spark, rows, dt.date(year, 1, 1), f"{scratch}/prices")

    def periods():
        return sorted((r["product_key"], r["valid_from"].year, r["valid_to"] and str(r["valid_to"]), int(r["unit_price_usd"])) for r in price_periods(spark, f"{scratch}/prices").collect())

    load(2020, (1, 5), (1, 4), (1, None), (2, 7), (None, 9))
    load(2021, (1, 6), (2, None))
    load(2022, (1, 5), (2, 7), (3, 1))
    expected = [(1, 2020, "2020-12-31", 5), (1, 2021, "2021-12-31", 6), (1, 2022, None, 5), (2, 2020, None, 7), (3, 2022, None, 1)]
    assert periods() == expected
    load(2022, (1, 5), (2, 7), (3, 1))
    load(2021, (1, 6), (2, None))
    assert periods() == expected
    with pytest.raises(ValueError, match="before a later one"):
        load(2021, (1, 8))
    lines = [(1, "2020-12-31", 2), (1, "2021-01-01", 3), (1, "2021-01-01", None), (1, "2019-12-31", 9), (3, "2022-05-05", None), (4, "2022-05-05", 1)]
    se = spark.createDataFrame(lines, "product_key long, day string, quantity int").selectExpr("*", "CAST(day AS DATE) AS order_date")
    sold = {(r["product_key"], r["valid_from"].year): (r["units"], int(r["revenue_usd"])) for r in sales_at_list_price(price_periods(spark, f"{scratch}/prices"), se).collect()}
    assert sold == {(1, 2020): (2, 10), (1, 2021): (3, 18), (1, 2022): (0, 0), (2, 2020): (0, 0), (3, 2022): (0, 0)}


def test_erased_customers_are_gone_from_tables_views_and_copies(spark, sf0001, scratch):
    target = f"{scratch}/warehouse"
    for _ in range(2):  # the second refresh keeps the tables of the first beside the target
        nightly_refresh(spark, sf0001, target)
    before = sorted(map(tuple, spark.read.parquet(f"{target}/views/v_month_on_month_revenue").collect()))
    requests = read_table(spark, target, "customers").where("customer_key % 20 = 0").select("customer_key").union(spark.sql("SELECT -5L UNION ALL SELECT NULL"))
    asked = {r[0] for r in requests.collect()} - {None}
    first = {r["customer_key"]: (r["customer_rows"], r["sales_lines"]) for r in erase_customers(spark, target, written(requests, "requests")).collect()}
    assert first.keys() == asked and first[-5] == (0, 0) and all(n > 0 for k, (n, _) in first.items() if k != -5)
    assert any(lines for _, lines in first.values())
    copies = spark.read.option("recursiveFileLookup", True)
    named = ["customers", "sales"]
    folders = [f"{target}/{n}" for n in named] + [f"{target}.previous/*/{n}" for n in named] + [f"{target}/views/sales_enriched", f"{target}/views/v_top_customers"]
    for folder in folders:
        assert copies.parquet(folder).where(F.col("customer_key").isin(asked)).isEmpty()
    assert sorted(map(tuple, spark.read.parquet(f"{target}/views/v_month_on_month_revenue").collect())) == before
    again = erase_customers(spark, target, spark.createDataFrame([(k,) for k in asked], "customer_key long")).collect()
    assert {tuple(r)[1:] for r in again} == {(0, 0)} and len(again) == len(asked)


def test_later_lines_never_change_a_forecast(spark):
    """Made-up customers: c buys every ``c`` months, so small keys buy often."""
    lines = [(c, c * 1000 + m, dt.date(2020 + m // 12, m % 12 + 1, 5), 1) for c in range(1, 25) for m in range(c % 3, 36, c)]
    se = spark.createDataFrame(lines, "customer_key long, order_number long, order_date date, quantity int")
    cutoff = dt.date(2022, 7, 1)
    whole = {r["customer_key"]: r for r in repeat_purchase_forecast(se, cutoff, 184).collect()}
    cut = {r["customer_key"]: r for r in repeat_purchase_forecast(se.where("order_date < DATE '2022-07-01'"), cutoff, 184).collect()}
    assert {k: r["buy_probability"] for k, r in whole.items()} == pytest.approx({k: r["buy_probability"] for k, r in cut.items()})
    assert whole[1]["orders_before"] == 29 and whole[1]["bought"] and not cut[1]["bought"]
    assert whole[1]["buy_probability"] > whole[20]["buy_probability"]
    new = repeat_purchase_forecast(se.where("order_date >= DATE '2022-03-01'"), cutoff, 184).collect()
    assert new and all(0 <= r["buy_probability"] <= 1 for r in new)
