"""Forecasts and value drift: by hand on small inputs, and against SQL and last year's values on tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_columns, duck_rows
from tillroll.operators.drift import value_drift
from tillroll.operators.forecast import category_revenue_forecast, next_year
from tillroll.operators.quality_sql import SALES_VALUE_DRIFT_SQL
from tillroll.operators.sketches import append_daily_buyers, buyers_between, rolling_buyers
from tillroll.operators.sql_text import with_clean
from tillroll.plans import reports, views


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_value_drift_equals_sql(spark, request, which):
    source = request.getfixturevalue(which)
    got = reports.sales_value_drift(spark, source)
    assert got.columns == duck_columns(source, SALES_VALUE_DRIFT_SQL)
    assert_same_rows(got, duck_rows(source, SALES_VALUE_DRIFT_SQL))


def test_value_drift_by_hand(spark):
    """Second load: half of the a's became NULL. Fourth: the same shares from twice the rows. The third has no rows."""
    rows = [(1, "a"), (1, "a"), (1, "b"), (1, "b"), (2, "a"), (2, None), (2, "b"), (2, "b"), (None, "z")] + [(4, v) for v in ("a", None, "b", "b")] * 2 + [(5, "a"), (5, "c")]
    got = value_drift(spark.createDataFrame(rows, "n int, v string"), F.col("n"), ["v"]).collect()
    assert {r["load"]: (r["drift"], float(r["new_value_pct"])) for r in got} == {2: (0.25, 25.0), 4: (0.0, 0.0), 5: (0.75, 50.0)}


def test_next_year_follows_the_year_and_half_of_the_trend():
    year = np.array([1.0] * 11 + [13.0])
    assert np.allclose(next_year(np.concatenate([year, year])), year)
    assert np.allclose(next_year(np.concatenate([year, 2 * year])), 2.5 * year)
    assert np.allclose(next_year(np.concatenate([[99.0] * 5, year])), year)
    assert next_year(np.array([2.0, 4.0])).tolist() == [3.0] * 12 and next_year(np.zeros(0)).tolist() == [0.0] * 12


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd"])
def test_forecast_beats_last_year_and_ignores_what_it_forecasts(spark, request, which):
    source = request.getfixturevalue(which)
    growth = views.category_yoy_growth(spark, source).select("category", "month_start", "revenue_usd").collect()
    history = {(r["category"], r["month_start"]): float(r["revenue_usd"] or 0) for r in growth}
    rows = reports.category_revenue_forecast(spark, source).collect()
    last = max(m for _, m in history)
    assert len(rows) == 24 * len({c for c, _ in history}) == len({(r["category"], r["month_start"]) for r in rows})
    assert all(r["forecast_usd"] is not None and (r["revenue_usd"] is None) == (r["month_start"] > last) for r in rows)
    past = [r for r in rows if r["month_start"] <= last]
    assert all(float(r["revenue_usd"]) == history.get((r["category"], r["month_start"]), 0) for r in past)
    year_before = lambda r: history.get((r["category"], r["month_start"].replace(year=r["month_start"].year - 1)), 0)
    error = sum(abs(float(r["forecast_usd"] - r["revenue_usd"])) for r in past)
    assert error <= 0.95 * sum(abs(year_before(r) - float(r["revenue_usd"])) for r in past)


def test_forecast_of_short_and_empty_histories(spark):
    monthly = spark.createDataFrame([("a", dt.date(2020, 3, 1), 12.0), (None, dt.date(2020, 2, 1), None), ("a", None, 5.0)], "category string, month_start date, revenue_usd double")
    rows = category_revenue_forecast(monthly).collect()
    after = {r["category"]: float(r["forecast_usd"]) for r in rows if r["month_start"] == dt.date(2021, 1, 1)}
    assert len(rows) == 48 and after == {"a": 6.0, None: 0.0}
    assert category_revenue_forecast(monthly.limit(0)).count() == 0


def test_buyers_of_any_span_from_daily_sketches(spark, scratch):
    """Days 1, 2 and 10: one customer buys on all of them. Sketches of few customers are exact."""
    rows = [(1, 7), (1, 8), (2, 7), (10, 7), (10, 9), (10, None), (None, 5)]
    lines = spark.createDataFrame(rows, "day int, customer_key long").withColumn("order_date", F.make_date(F.lit(2020), F.lit(3), "day"))
    path = f"{scratch}/daily"
    append_daily_buyers(lines, path)
    append_daily_buyers(lines.where("day < 3"), path)  # the same lines again
    assert [buyers_between(spark, path, f"2020-03-{a}", f"2020-03-{b}") for a, b in (("01", "02"), ("02", "09"), ("02", "10"), ("03", "09"))] == [2, 1, 2, 0]
    got = {r["order_date"].day: r["active_customers_est"] for r in rolling_buyers(spark.read.parquet(path), days=9).collect()}
    assert got == {1: 2, 2: 2, 10: 2}


def test_rolling_active_customers_are_near_the_exact_count(spark, sf001):
    exact = dict(duck_rows(sf001, with_clean("""
        d AS (SELECT DISTINCT order_date, customer_key FROM se WHERE customer_key IS NOT NULL)
        SELECT a.order_date, count(DISTINCT b.customer_key) FROM (SELECT DISTINCT order_date FROM d) a
        JOIN d b ON b.order_date BETWEEN a.order_date - 27 AND a.order_date GROUP BY 1""")))
    got = {r["order_date"]: r["active_customers_est"] for r in reports.rolling_active_customers(spark, sf001).collect()}
    assert set(got) == set(exact) and all(abs(got[d] - n) <= 1 + 0.05 * n for d, n in exact.items())
