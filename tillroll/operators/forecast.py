"""Revenue forecasts from yearly levels and the shape of the year."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.store import written

# Latest years through which the trend is laid.
TREND_YEARS = 4
YEAR = 12


def next_year(past: np.ndarray) -> np.ndarray:
    """The twelve months after ``past`` (monthly values, oldest first).

    The year's total is halfway between that of the last year and the straight line through the
    latest years, because trends flatten out. It is dealt over the months as in all whole years
    together. Less than a year of history gives its mean for every month, none gives 0.
    """
    years = len(past) // YEAR
    if not years:
        return np.full(YEAR, past.mean() if len(past) else 0.0)
    whole = past[len(past) - years * YEAR :].reshape(years, YEAR)
    totals = whole.sum(axis=1)[-TREND_YEARS:]
    line = np.polyval(np.polyfit(np.arange(len(totals)), totals, 1), len(totals)) if len(totals) > 1 else totals[-1]
    return max(0.0, (totals[-1] + line) / 2) * whole.sum(axis=0) / (whole.sum() or 1.0)


def category_revenue_forecast(monthly: DataFrame) -> DataFrame:
    """``category, month_start, revenue_usd, forecast_usd`` for the last twelve months and the next twelve.

    ``monthly`` has one row per category and month with sales (``category, month_start,
    revenue_usd``); other months up to the last one count as 0. The past twelve months are
    forecast from the months before them only, in the same way as the next twelve, so their two
    columns show how well the forecast does. Future months have no revenue yet.
    """
    month = F.year("month_start") * YEAR + F.month("month_start") - 1
    sales = monthly.where("month_start IS NOT NULL").select("category", month.alias("month"), F.col("revenue_usd").cast("double").alias("revenue"))
    sales = written(sales, "category-months")
    first, last = sales.agg(F.min("month"), F.max("month")).first()

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """One category: its rows are as many as months have sales."""
        past = np.zeros(last - first + 1)
        np.add.at(past, rows["month"].to_numpy() - first, rows["revenue"].fillna(0).to_numpy())
        known = max(0, len(past) - YEAR)
        values = np.concatenate([next_year(past[:known]), next_year(past)])
        months = np.arange(last + 1 - YEAR, last + 1 + YEAR)
        sold = [past[m - first] if m >= first else 0.0 for m in months[:YEAR]] + [None] * YEAR
        money = lambda v: None if v is None else Decimal(f"{v:.2f}")
        return pd.DataFrame({"category": rows["category"].iloc[0], "month": months, "revenue_usd": map(money, sold), "forecast_usd": map(money, values)})

    out = sales.groupBy("category").applyInPandas(run, "category string, month int, revenue_usd decimal(20,2), forecast_usd decimal(20,2)")
    return out.select("category", F.expr(f"make_date(month div {YEAR}, month % {YEAR} + 1, 1)").alias("month_start"), "revenue_usd", "forecast_usd")
