"""Jobs over whole sales tables move each line as seldom as they can."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.operators.changes import load_changes
from tillroll.operators.quality import duplicate_count
from tillroll.operators.quarantine import line_problems
from tillroll.operators.star import UNKNOWN, dimension, fact_lines
from tillroll.plans import maintenance, refresh, warehouse
from tillroll.plans.context import RetailTables
from tillroll.schemas import RAW_TABLES, STORED_NAMES
from tillroll.sources.store import read_table, written


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_compared_loads_are_shuffled_once(spark):
    load = spark.range(20).select("id", (F.col("id") % 3).alias("a"), F.lit("x").alias("b"))
    assert _plan(load_changes(load, load.where("id > 5"), ["id"])).count("Exchange hashpartitioning") == 1


def test_judged_lines_are_shuffled_once(spark, odd):
    t = RetailTables(spark, odd)
    assert _plan(line_problems(t.sales, t.customers, t.products, t.stores, t.rates)).count("Exchange hashpartitioning(order_number") == 1


def test_repeated_rows_are_counted_after_the_shuffle(spark):
    rows = spark.range(20).select("id", (F.col("id") % 3).alias("a"))
    assert "Aggregate" not in _plan(duplicate_count(rows)).rpartition("Exchange hashpartitioning(")[2]


def test_large_dimensions_do_not_shuffle_the_lines(spark):
    members = written(dimension(spark.range(1, 500).select(F.col("id").alias("store_key"), F.lit("x").alias("name")), "store_key", "store_id"), "members")
    lines = spark.range(501).select(F.when(F.col("id") > 0, F.col("id")).alias("store_key"), F.lit(dt.date(2020, 2, 3)).alias("order_date"))
    limits = {"spark.tillroll.broadcastMaxBytes": "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, limit in limits.items():
        spark.conf.set(name, limit)
    try:
        fact = fact_lines(lines, {"store_key": members})
        plan = _plan(fact)
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert "SortMergeJoin" not in plan.partition("BroadcastExchange")[0]
    assert {r["store_key"] for r in fact.where(F.col("store_id") == UNKNOWN).collect()} == {None, 500}
    assert fact.where("store_id = store_key").count() == 499


def test_merged_lines_are_shuffled_once_to_their_range(spark, scratch, monkeypatch):
    rows = spark.range(1000).select(F.col("id").alias("order_number"), F.lit(1).alias("line_item"), F.lit(5).alias("quantity"))
    rows = written(rows, "rows")  # read from files, so that no order or spread of the rows is known
    maintenance.create_keyed_table(spark, rows.where("order_number < 600"), f"{scratch}/sales", span=100)
    plans, overwrite = [], maintenance._overwrite_partitions
    monkeypatch.setattr(maintenance, "_overwrite_partitions", lambda s, content, *rest: (plans.append(_plan(content)), overwrite(s, content, *rest)))
    merged = maintenance.upsert(spark, f"{scratch}/sales", rows.where("order_number >= 500").withColumn("quantity", F.lit(4)), span=100)
    assert plans[0].count("Exchange") == 1
    assert {tuple(r) for r in merged.groupBy("quantity").count().collect()} == {(5, 500), (4, 500)}


def test_views_share_the_monthly_sums_of_the_lines(spark, odd, scratch, monkeypatch):
    readers, write = set(), refresh.write_table

    def watched(df, folder, name):
        if any("/views/sales_enriched/" in file for file in df.inputFiles()):
            readers.add(name)
        return write(df, folder, name)

    monkeypatch.setattr(refresh, "write_table", watched)
    refresh.nightly_refresh(spark, odd, f"{scratch}/warehouse")
    shared = {"v_month_on_month_revenue", "v_category_yoy_growth", "v_category_seasonality", "v_store_performance", "v_online_vs_physical_monthly", "v_fx_revenue_monthly"}
    assert readers == refresh.VIEW_DEFINITIONS.keys() - shared - {"sales_enriched"}
    stored = {name: read_table(spark, f"{scratch}/warehouse", STORED_NAMES[name]) for name in RAW_TABLES}
    lines = read_table(spark, f"{scratch}/warehouse/views", "sales_enriched")
    for name in shared:
        assert_same_rows(read_table(spark, f"{scratch}/warehouse/views", name), refresh.VIEW_DEFINITIONS[name](lines, stored).collect())


def test_an_erasure_writes_each_replaced_table_once(spark, sf0001, scratch, monkeypatch):
    refresh.nightly_refresh(spark, sf0001, f"{scratch}/warehouse")
    jobs, write = [], warehouse.written
    monkeypatch.setattr(warehouse, "written", lambda df, job: (jobs.append(job), write(df, job))[1])
    requests = read_table(spark, f"{scratch}/warehouse", "customers").select("customer_key").limit(3)
    warehouse.erase_customers(spark, f"{scratch}/warehouse", written(requests, "requests"))
    assert jobs == ["erasure-requests", "erased-rows"]
    for name in ("customers", "sales"):
        assert_same_rows(spark.read.parquet(f"{scratch}/warehouse.previous/*/{name}"), read_table(spark, f"{scratch}/warehouse", name).collect())
