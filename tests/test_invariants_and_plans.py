"""Cross-report invariants, partition independence and the shape of the physical plans."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import dashboard, views
from tillroll.operators.enrich import sales_enriched
from tillroll.plans.context import RetailTables


@pytest.fixture(scope="module")
def tables(spark, odd):
    return RetailTables(spark, odd)


def _total(df, col) -> Decimal:
    return df.agg(F.sum(col)).first()[0]


def test_views_reconcile_to_enriched_revenue(tables):
    se = tables.enriched
    total = _total(se, F.col("unit_price_usd") * F.col("quantity"))
    assert _total(views.monthly_revenue_trend(se), "revenue_usd") == total
    assert _total(dashboard.margin_trend(se), "revenue_usd") == total
    drill = dashboard.revenue_drilldown(se, tables.products)
    levels = {r[0]: r[1] for r in drill.groupBy("grouping_level").agg(F.sum("revenue_usd")).collect()}
    assert levels[3] == _total(dashboard.category_contribution(se, tables.products), "revenue_usd")


def test_unique_dimensions_make_second_joins_neutral(spark, tables):
    """With one row per store key, the store views add up to the enriched revenue."""
    stores = tables.stores.dropDuplicates(["store_key"])
    products = tables.products.dropDuplicates(["product_key"])
    se = sales_enriched(tables.sales, products, stores)
    total = _total(se, F.col("unit_price_usd") * F.col("quantity"))
    assert _total(views.channel_monthly_revenue(se, stores), "revenue_usd") == total
    assert _total(views.store_performance(se, stores), "revenue_usd") == total
    assert _total(views.fx_revenue_monthly(se, stores, tables.rates), "revenue_usd") == total


def test_retention_is_100_at_age_0(tables):
    ret = views.cohort_retention(tables.enriched)
    assert {r[0] for r in ret.where("cohort_age_mo = 0").select("retention_pct").distinct().collect()} == {Decimal("100.00")}


def test_results_do_not_depend_on_partitioning(tables):
    se = tables.enriched
    shuffled = se.repartition(13, "order_number")
    for build in (views.monthly_revenue_trend, views.delivery_trends, views.cohort_retention, views.customer_repeat_rate):
        assert sorted(build(se).collect()) == sorted(build(shuffled).collect())


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda t: views.monthly_revenue_trend(t.enriched),
        lambda t: views.top_customers(t.enriched, t.customers),
        lambda t: views.cohort_retention(t.enriched),
        lambda t: views.new_vs_repeat_customers(t.enriched, t.stores, t.products),
        lambda t: views.fx_revenue_monthly(t.enriched, t.stores, t.rates),
        lambda t: dashboard.kpi_summary(t.enriched),
        lambda t: dashboard.revenue_drilldown(t.enriched, t.products),
    ],
)
def test_plans_stay_in_the_jvm_and_broadcast_dimensions(tables, build):
    plan = _plan(build(tables))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(tables):
    plan = _plan(views.monthly_revenue_trend(tables.enriched))
    lines_scan = [line for line in plan.splitlines() if "order_lines.parquet" in line][0]
    assert "currency_code" not in lines_scan and "delivery_date" not in lines_scan


def test_history_keeps_cohorts_through_a_year_filter(tables):
    se = tables.enriched
    year_2020 = dashboard.slice_sales(se, years=[2020])
    with_history = views.cohort_retention(year_2020, history=se)
    assert sorted(with_history.collect()) == sorted(dashboard.sliced_cohort_retention(se, 2020).collect())
    share = dashboard.new_vs_repeat_share(year_2020, history=se)
    full = dashboard.new_vs_repeat_share(se).where(F.year("month_start") == 2020)
    assert sorted(share.collect()) == sorted(full.collect())


def test_history_keeps_first_months_for_the_breakdown(tables):
    se = tables.enriched
    year_2020 = dashboard.slice_sales(se, years=[2020])
    sliced = views.new_vs_repeat_customers(year_2020, tables.stores, tables.products, history=se)
    full = views.new_vs_repeat_customers(se, tables.stores, tables.products).where(F.year("month_start") == 2020)
    assert sorted(sliced.collect(), key=str) == sorted(full.collect(), key=str)
