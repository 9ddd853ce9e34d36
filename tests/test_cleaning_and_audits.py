"""Parsing rules of the cleaners and the audits, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal as D

import pytest

from tillroll.operators import profile
from tillroll.operators import quality as q
from tillroll.operators.cleaning import clean_customers, clean_order_lines, clean_products, clean_stores, normalize_headers
from tillroll.schemas import ORDER_LINES, RAW_SCHEMAS


def lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_lines"])


def test_dates_parse_both_layouts_and_missing_markers(spark):
    raw = lines(
        spark,
        [
            (1, 1, "1/5/2016", "", 1, 1, 1, 1, "USD"),
            (1, 2, "2016-01-05", "NA", 1, 1, 1, 1, " EUR"),
            (1, 3, "12/31/2022", "12/30/2022", 1, 1, 1, 0, "usd"),
        ],
    )
    got = [tuple(r) for r in clean_order_lines(raw).orderBy("line_item").collect()]
    assert got[0][2:4] == (dt.date(2016, 1, 5), None) and got[0][-2:] == (None, False)
    assert got[1][2] == dt.date(2016, 1, 5) and got[1][8] == " EUR"
    assert got[2][-2:] == (-1, True)


@pytest.mark.parametrize("bad", ["2/30/2016", "13/1/2018", "2016-1-5", "1/5/2016 10:00", "unknown"])
def test_strict_dates_fail_the_job(spark, bad):
    raw = lines(spark, [(1, 1, "1/5/2016", bad, 1, 1, 1, 1, "USD")])
    with pytest.raises(Exception, match="unparseable date"):
        clean_order_lines(raw).collect()


def test_lenient_dates_become_null(spark):
    raw = spark.createDataFrame(
        [(1, "Online", "Online", None, "TBD"), (2, "X", None, 0, "2/30/2016"), (3, "Y", "Z", -5, "3/1/2031")],
        RAW_SCHEMAS["stores"],
    )
    got = [r["open_date"] for r in clean_stores(raw).orderBy("store_key").collect()]
    assert got == [None, None, dt.date(2031, 3, 1)]


def test_money_parsing(spark):
    raw = spark.createDataFrame(
        [(1, "A", None, None, "$1,234.50 ", "$0.00", 1, "s", 1, "c"), (2, "B", None, None, "", "NA", 1, "s", 1, "c")],
        RAW_SCHEMAS["products"],
    )
    got = [(r["unit_cost_usd"], r["unit_price_usd"]) for r in clean_products(raw).orderBy("product_key").collect()]
    assert got == [(D("1234.50"), D("0.00")), (None, None)]
    bad = spark.createDataFrame([(1, "A", None, None, "abc", "$1.00", 1, "s", 1, "c")], RAW_SCHEMAS["products"])
    with pytest.raises(Exception, match="unparseable money"):
        clean_products(bad).collect()


def customers(spark, rows):
    full = [(k, "Male", n, "c", sc, "s", z, country, "cont", b) for k, n, sc, z, country, b in rows]
    return clean_customers(spark.createDataFrame(full, RAW_SCHEMAS["customers"]))


def test_customer_values_are_kept_exactly(spark):
    # Names, codes and zips made up for the test.
    df = customers(
        spark,
        [
            (1, "  José  ", "NA", "00123", "X", "unknown"),
            (2, "Kim", "ON", "K1A 0B1", "Y", "2/30/1977"),
            (3, "Lee", None, "\t", "Z", "7/4/1990"),
            (4, "Max", "", None, "W", None),
        ],
    )
    got = {r["customer_key"]: r for r in df.collect()}
    assert got[1]["name"] == "  José  " and got[1]["state_code"] is None and got[1]["zip_code"] == "00123"
    assert got[1]["birthday"] is None and got[2]["birthday"] is None and got[3]["birthday"] == dt.date(1990, 7, 4)
    assert got[3]["zip_code"] == "\t" and got[4]["state_code"] is None
    zips = sorted(tuple(r) for r in q.non_numeric_zips(df).collect())
    assert zips == [(2, "K1A 0B1", "Y"), (3, "\t", "Z")]
    assert tuple(q.zip_missing_and_blank(df).first()) == (1, 1)
    assert q.rows_where_null(df, "state_code").count() == 3


def test_normalize_headers(spark):
    df = spark.createDataFrame([(1, 2)], "` Zip Code ` int, StoreKey int")
    assert normalize_headers(df).columns == ["zip_code", "storekey"]


def test_duplicate_checks_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    assert q.duplicate_count(df, ["a", "b"]).first()[0] == 1
    assert q.duplicate_count(df).first()[0] == 1
    assert q.rows_with_repeated_key(df, ["a", "b"]).count() == 2
    assert q.rows_with_repeated_key(df, ["a"]).count() == 2


def test_surplus_copies_is_rows_minus_one_copy_each(spark):
    rows = [(1, "x")] * 5 + [(2, None)] * 2 + [(3, "y")] + [(4, "z")] * 3
    df = spark.createDataFrame(rows, "k int, v string").repartition(7)
    got = sorted((r["k"], r["v"] or "") for r in q.surplus_copies(df, chunk=3).collect())
    assert got == sorted([(1, "x")] * 4 + [(2, "")] + [(4, "z")] * 2)


def test_a_hot_repeated_row_is_emitted_by_many_tasks(spark):
    from pyspark.sql import functions as F

    hot = spark.range(0, 50_000, numPartitions=8).select(F.lit(7).alias("k"), F.lit("same").alias("v"))
    other = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k int, v string")
    df = hot.unionByName(other.select(F.col("k").cast("int"), "v"))
    out = q.surplus_copies(df, chunk=1_000)
    by_task = out.where("k = 7").groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in by_task) == 49_999
    assert len(by_task) > 1
    assert out.where("k = 1").count() == 1 and out.where("k = 2").count() == 0


def test_store_area_and_future_checks(spark):
    stores = spark.createDataFrame(
        [(1, "C", None, 0, dt.date(2025, 1, 1)), (2, "Online", "Online", 0, dt.date(2025, 1, 2)), (3, "C", "S", -1, None)],
        "store_key bigint, country string, state string, square_meters int, open_date date",
    )
    assert sorted(r["store_key"] for r in q.invalid_store_area(stores).collect()) == [1, 3]
    assert [r["store_key"] for r in q.future_store_openings(stores, "2025-01-01").collect()] == [2]
    flags = {r["store_key"]: (r["missing_area"], r["missing_open_date"]) for r in q.stores_missing_fields(stores).collect()}
    assert flags == {3: (False, True)}


def test_describe_matches_brute_force(spark):
    import random
    import statistics

    random.seed(7)
    values = [random.choice([random.randint(-50, 50), random.randint(0, 10**12), None]) for _ in range(2000)]
    small = [1, 2, 3, 10]
    df = spark.createDataFrame(
        [(v, small[i % 4] if i < 4 else None, float(i) / 3) for i, v in enumerate(values)], "a bigint, b int, c double"
    )
    got = {r["column_name"]: r for r in profile.describe_numeric(df).collect()}

    def quart(xs, p):
        xs = sorted(xs)
        pos = p * (len(xs) - 1)
        k = int(pos)
        hi = xs[min(k + 1, len(xs) - 1)]
        return xs[k] + (hi - xs[k]) * (pos - k)

    a = [float(v) for v in values if v is not None]
    assert got["a"]["count"] == len(a)
    for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert got["a"][col] == pytest.approx(quart(a, p), rel=1e-12)
    assert got["a"]["std"] == pytest.approx(statistics.stdev(a), rel=1e-9)
    assert (got["b"]["p25"], got["b"]["p50"], got["b"]["p75"]) == (1.75, 2.5, 4.75)
    c = [float(i) / 3 for i in range(2000)]
    assert got["c"]["p75"] == pytest.approx(quart(c, 0.75), rel=1e-12)


def test_describe_single_value_has_no_std(spark):
    df = spark.createDataFrame([(5,)], "x int")
    r = profile.describe_numeric(df).first()
    assert r["std"] is None and r["p50"] == 5.0


def test_value_counts_orders(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("a",), ("c",)], "x string")
    assert [tuple(r) for r in q.value_counts(df, "x").collect()] == [("a", 2), ("b", 2), ("c", 1)]
    assert [r["x"] for r in q.distinct_values(df, "x").collect()] == [None, "a", "b", "c"]


def test_columns_bind_by_name_and_extras_pass_through(spark, scratch):
    from tillroll.operators.cleaning import clean_stores
    from tillroll.sources.tables import read_raw_table

    folder = scratch
    spark.createDataFrame(
        [("note a", "1/2/2020", 7, "C", "S", 10), ("NA", "TBD", 8, "D", None, None)],
        "remark string, open_date string, store_key bigint, country string, state string, square_meters int",
    ).write.parquet(f"{folder}/stores.parquet")
    raw = read_raw_table(spark, folder, "stores")
    assert raw.columns == ["store_key", "country", "state", "square_meters", "open_date", "remark"]
    got = [tuple(r) for r in clean_stores(raw).orderBy("store_key").collect()]
    assert got == [(7, "C", "S", 10, dt.date(2020, 1, 2), "note a"), (8, "D", None, None, None, None)]


def test_quarantine_names_every_problem(spark, odd, scratch):
    from tillroll.plans.cleaning import quarantine_order_lines
    from tillroll.plans.context import RetailTables

    t = RetailTables(spark, odd)
    known = {
        "unknown_customer": ("customer_key", {r[0] for r in t.customers.select("customer_key").collect()}),
        "unknown_product": ("product_key", {r[0] for r in t.products.select("product_key").collect()}),
        "unknown_store": ("store_key", {r[0] for r in t.stores.select("store_key").collect()}),
        "unknown_currency": ("currency_code", {r[0] for r in t.rates.select("currency").collect()}),
    }
    copies = Counter(t.sales.collect())
    keys = Counter((r.order_number, r.line_item) for r in copies)
    expected = {}
    for r, n in copies.items():
        found = ["key_conflict"] if keys[(r.order_number, r.line_item)] > 1 else []
        found += [name for name, (column, values) in known.items() if r[column] is None or r[column] not in values]
        found += ["bad_quantity"] if r.quantity is None or r.quantity <= 0 else []
        found += ["early_delivery"] if r.delivery_date and r.delivery_date < r.order_date else []
        expected[tuple(r)] = (n, found)
    rows = quarantine_order_lines(spark, odd, scratch).collect()
    assert {tuple(r)[:-2]: (r.copies, r.problems) for r in rows} == expected and len(rows) == len(expected)
    trusted = spark.read.parquet(f"{scratch}/trusted_sales")
    assert trusted.count() == trusted.select("order_number", "line_item").distinct().count() == sum(not p for _, p in expected.values())


def test_a_filter_on_a_required_date_parses_its_text_once(spark):
    raw = spark.createDataFrame([(1, 1, "1/31/2020"), (2, 1, "2020-02-01"), (3, 1, None)], "order_number long, line_item int, order_date string")
    columns = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in RAW_SCHEMAS[ORDER_LINES].fields if f.name not in raw.columns]
    late = clean_order_lines(raw.selectExpr("*", *columns)).where("order_date >= DATE '2020-02-01'")
    condition = late._jdf.queryExecution().optimizedPlan().toString().split("Filter", 1)[1].split("\n", 1)[0]
    assert condition.count("M/d/yyyy") == 1
    assert [r["order_number"] for r in late.collect()] == [2]
