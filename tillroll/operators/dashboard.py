"""Dashboard measures: headline cards, contribution, customer mix, cohort matrix, filters,
drill-down and margin.

Like the views, each takes the enriched lines (and a cleaned dimension where it joins one
again) and returns a lazy DataFrame with exactly rounded measures.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import money_units, round_money, round_ratio
from tillroll.operators.enrich import revenue
from tillroll.operators.views import (
    NEW,
    REPEAT,
    cohort_grid,
    cohort_retention,
    customer_months,
    month_column,
    revenue_trend,
    with_category,
)


def kpi_summary(se: DataFrame, min_orders: int = 2) -> DataFrame:
    """Headline cards in one row: buyers, repeat buyers, repeat % and mean delivery days.

    One pipeline of aggregations computes both cards: per (customer, order), then per
    customer, then globally, so no result is joined to another.
    """
    delivered = F.col("delivered")
    per_order = se.groupBy("customer_key", "order_number").agg(
        F.sum(F.when(delivered, F.col("delivery_days"))).alias("days"),
        F.count(F.when(delivered, F.lit(1))).alias("delivered_lines"),
    )
    per_customer = per_order.groupBy("customer_key").agg(
        F.count("order_number").alias("orders"),
        F.sum("days").alias("days"),
        F.sum("delivered_lines").alias("delivered_lines"),
    )
    totals = per_customer.agg(
        F.count("*").alias("customers_total"),
        F.sum(F.when(F.col("orders") >= min_orders, 1).otherwise(0)).cast("long").alias("customers_repeat"),
        F.sum("days").alias("days"),
        F.sum("delivered_lines").alias("delivered_lines"),
    )
    return totals.select(
        F.col("customers_total").cast("long"),
        "customers_repeat",
        round_ratio(F.col("customers_repeat") * 100, F.col("customers_total")).alias("repeat_pct"),
        round_ratio(F.col("days"), F.col("delivered_lines")).alias("avg_delivery_days"),
    )


def category_contribution(se: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and share of total revenue per product category (second product join)."""
    per_category = with_category(se, products).groupBy("category").agg(F.sum(revenue()).alias("revenue"))
    cents = money_units(F.col("revenue"))
    # One row per category: the total over this small aggregate is cheap in one partition.
    total = F.sum(cents).over(Window.partitionBy())
    return per_category.select(
        "category",
        round_money(F.col("revenue")).alias("revenue_usd"),
        round_ratio(cents * 100, total).alias("pct_of_total"),
    ).orderBy(F.col("category").asc_nulls_first())


def new_vs_repeat_share(se: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Per month, distinct new and returning buyers and their share of the month's buyers.

    Computed from the distinct (customer, month) pairs: each active buyer has exactly one
    status per month, new in the month of their first order (taken from ``history`` when
    ``se`` is a filtered slice of it).
    """
    cm = customer_months(se, history)
    status = F.when(F.col("month_start") == F.col("first_month"), NEW).otherwise(REPEAT).alias("status")
    counts = cm.groupBy("month_start", status).agg(F.count("*").alias("customers"))
    month_total = F.sum("customers").over(Window.partitionBy("month_start"))
    return counts.select(
        "month_start",
        "status",
        F.col("customers").cast("long"),
        round_ratio(F.col("customers") * 100, month_total).alias("share_pct"),
    ).orderBy("month_start", "status")


def cohort_matrix(se: DataFrame, max_age: int = 12, history: DataFrame | None = None) -> DataFrame:
    """Cohort retention as a matrix: one row per cohort, columns ``age_0`` to ``age_<max_age>``.

    A cell is NULL when no customer of the cohort is active at that age. One conditional
    aggregation over the (small) cohort-age grid gives the size and every column, so the
    cohort pipeline runs once. ``history`` is as in :func:`cohort_retention`.
    """
    grid = cohort_grid(se, history).withColumn("pct", round_ratio(F.col("active_customers") * 100, F.col("cohort_size")))
    cells = [F.max(F.when(F.col("cohort_age_mo") == a, F.col("pct"))).alias(f"age_{a}") for a in range(max_age + 1)]
    wide = grid.groupBy("cohort_month").agg(F.max("cohort_size").cast("long").alias("cohort_size"), *cells)
    return wide.orderBy("cohort_month")


def slice_sales(
    se: DataFrame,
    products: DataFrame | None = None,
    years: Iterable[int] | None = None,
    categories: Iterable[str] | None = None,
    customers: Iterable[int] | None = None,
) -> DataFrame:
    """Filter enriched lines the way the dashboard's slicers do.

    ``years`` keeps order years; ``categories`` joins the lines again to products and keeps
    the given categories (every matching product row counts); ``customers`` keeps keys.
    A filter left as None is not applied; an empty set keeps nothing.
    """
    out = se
    if years is not None:
        out = out.where(F.year("order_date").isin([int(y) for y in years]))
    if customers is not None:
        out = out.where(F.col("customer_key").isin([int(c) for c in customers]))
    if categories is not None:
        if products is None:
            raise ValueError("filtering by category needs the products table")
        cats = list(categories)
        out = with_category(out, products.where(F.col("category").isin(cats))).drop("category")
    return out


def sliced_revenue_trend(
    se: DataFrame,
    products: DataFrame,
    years: Iterable[int] = (2019, 2020),
    categories: Iterable[str] = ("Audio", "Phones"),
) -> DataFrame:
    """The monthly revenue trend over lines of the chosen order years and product categories.

    Change and moving average run over the kept months only.
    """
    kept = slice_sales(se, products, years=years, categories=categories)
    return revenue_trend(kept.groupBy(month_column()).agg(F.sum(revenue()).alias("revenue")))


def sliced_cohort_retention(se: DataFrame, year: int = 2020) -> DataFrame:
    """Cohort retention restricted to activity in ``year``.

    Cohorts, ages and cohort sizes come from the whole history, so a cohort that began
    earlier keeps its true age and denominator.
    """
    ret = cohort_retention(se)
    activity = F.add_months(F.col("cohort_month"), F.col("cohort_age_mo"))
    return ret.where(F.year(activity) == int(year))


def revenue_drilldown(se: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue with subtotals along order year, category and customer.

    ``grouping_level`` 0 is per (year, category, customer), 1 per (year, category), 2 per
    year and 3 the grand total. Lines are summed to the finest level first (partially on
    every task), and a rollup over those sums computes all four levels. The result grows
    with the customer base, so it is left unsorted.
    """
    lines = with_category(se, products).select(
        F.year("order_date").alias("order_year"), "category", "customer_key", revenue().alias("line_revenue")
    )
    # Sum to the finest level first; the rollup then expands these groups, not every line.
    finest = lines.groupBy("order_year", "category", "customer_key").agg(F.sum("line_revenue").alias("line_revenue"))
    rolled = finest.rollup("order_year", "category", "customer_key").agg(
        F.sum("line_revenue").alias("revenue"), F.grouping_id().alias("gid")
    )
    return rolled.select(
        F.bit_count(F.col("gid")).cast("int").alias("grouping_level"),
        F.col("order_year").cast("int"),
        "category",
        "customer_key",
        round_money(F.col("revenue")).alias("revenue_usd"),
    )


def revenue_any_drilldown(se: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and distinct orders for every combination of order year, category and customer.

    ``levels`` names the columns that a row is broken down by; the others are NULL. Lines meet by
    order first. There each order is summed within each of the eight combinations, so that orders
    are counted like rows and only sums are shuffled again.
    """
    by = ("order_year", "category", "customer_key")
    lines = with_category(se, products).select(F.year("order_date").alias("order_year"), *by[1:], "order_number", revenue().alias("revenue"))
    kept = [[c for i, c in enumerate(by) if n >> i & 1] for n in range(1 << len(by))]
    sets = F.array(*[F.struct(F.lit(n).alias("kept"), *[F.when(F.lit(c in k), F.col(c)).alias(c) for c in by]) for n, k in enumerate(kept)])
    per_order = lines.repartition("order_number").groupBy(*by, "order_number").agg(F.sum("revenue").alias("revenue"))
    combined = per_order.select("order_number", "revenue", F.inline(sets)).groupBy("kept", *by, "order_number").agg(F.sum("revenue").alias("revenue"))
    sums = combined.groupBy("kept", *by).agg(F.sum("revenue").alias("revenue"), F.count("order_number").alias("orders"))
    levels = F.element_at(F.array(*[F.lit(",".join(k)) for k in kept]), F.col("kept") + 1)
    return sums.select(levels.alias("levels"), *by, round_money(F.col("revenue")).alias("revenue_usd"), "orders")


def margin_trend(se: DataFrame) -> DataFrame:
    """Monthly revenue, cost, profit and margin % at list price and unit cost."""
    monthly = se.groupBy(month_column()).agg(
        F.sum(revenue()).alias("revenue"),
        F.sum(F.col("unit_cost_usd") * F.col("quantity")).alias("cost"),
    )
    profit = F.col("revenue") - F.col("cost")
    return monthly.select(
        "month_start",
        round_money(F.col("revenue")).alias("revenue_usd"),
        round_money(F.col("cost")).alias("cost_usd"),
        round_money(profit).alias("profit_usd"),
        round_ratio(money_units(profit) * 100, money_units(F.col("revenue"))).alias("margin_pct"),
    ).orderBy("month_start")


def monthly_active_customers(se: DataFrame) -> DataFrame:
    """Exact number of distinct buying customers (non-NULL keys) per order month.

    Distinct (customer, month) pairs are formed with map-side deduplication and then counted
    per month, so no task holds a whole month's customer set.
    """
    pairs = se.where(F.col("customer_key").isNotNull()).select(month_column(), "customer_key").distinct()
    return pairs.groupBy("month_start").agg(F.count("*").alias("active_customers")).orderBy("month_start")


def category_margin(se: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin % per product category and order year.

    The category comes from a second product join (every matching row counts), as in the
    other category reports; cost is unit cost times quantity.
    """
    lines = with_category(se, products)
    per = lines.groupBy("category", F.year("order_date").alias("order_year")).agg(
        F.sum(revenue()).alias("revenue"),
        F.sum(F.col("unit_cost_usd") * F.col("quantity")).alias("cost"),
    )
    profit = F.col("revenue") - F.col("cost")
    return per.select(
        "category",
        F.col("order_year").cast("int"),
        round_money(F.col("revenue")).alias("revenue_usd"),
        round_money(F.col("cost")).alias("cost_usd"),
        round_money(profit).alias("profit_usd"),
        round_ratio(money_units(profit) * 100, money_units(F.col("revenue"))).alias("margin_pct"),
    ).orderBy(F.col("category").asc_nulls_first(), "order_year")
