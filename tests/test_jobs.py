"""Jobs that store data: reruns, restarts and round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.operators.enrich import sales_enriched
from tillroll.operators.cleaning import CLEANERS, clean_order_lines
from tillroll.operators.joins import BROADCAST_BYTES_KEY
from tillroll.plans import cleaning, maintenance, refresh, views
from tillroll.plans.context import RetailTables
from tillroll.schemas import RAW_SCHEMAS, STORED_NAMES
from tillroll.sources import publish
from tillroll.sources.csv import read_csv, read_customers_csv, read_sales_csv
from tillroll.sources.files import move
from tillroll.sources.store import load_tables
from tillroll.sources.tables import read_raw_table
from tillroll.streaming import dedup, monthly_revenue


def _split_lines(spark, source, folder, parts=3):
    """Write raw order lines as ``parts`` files whose later files hold earlier months too."""
    raw = read_raw_table(spark, source, "order_lines").withColumn("_part", F.abs(F.xxhash64("order_number", "line_item")) % parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        raw.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("largest_broadcast", [None, "1"])
def test_monthly_stream_resumes_without_loss_or_double_count(spark, sf0001, scratch, largest_broadcast):
    """Also when products and stores are too large to be broadcast."""
    if largest_broadcast:
        spark.conf.set(BROADCAST_BYTES_KEY, largest_broadcast)
    t = RetailTables(spark, sf0001)
    incoming = os.path.join(scratch, "incoming")
    staged = _split_lines(spark, sf0001, os.path.join(scratch, "staged"))
    os.makedirs(incoming)
    table, ckpt = os.path.join(scratch, "monthly"), os.path.join(scratch, "ckpt")
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(incoming, f"{i}-{f}"))
        # A new query on the same checkpoint each time: a restart after every arrival.
        lines = monthly_revenue.read_line_stream(spark, incoming)
        monthly_revenue.start_monthly_revenue(lines, t.products, t.stores, table, ckpt).awaitTermination()
    spark.conf.unset(BROADCAST_BYTES_KEY)
    got = monthly_revenue.read_monthly_revenue(spark, table)
    expected = views.monthly_revenue_trend(spark, sf0001).select("month_start", "revenue_usd")
    counts = t.enriched.groupBy(F.trunc("order_date", "month").alias("month_start")).count()
    assert_same_rows(got, [tuple(r) for r in expected.join(counts, "month_start").collect()])


def test_dedup_stream_stores_each_distinct_line_once(spark, odd, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    staged = _split_lines(spark, odd, os.path.join(scratch, "staged"), parts=2)
    table, ckpt = os.path.join(scratch, "lines"), os.path.join(scratch, "ckpt")
    for i, path in enumerate(staged + staged[:1]):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(incoming, f"{i}-{f}"))
        dedup.start_dedup_lines(monthly_revenue.read_line_stream(spark, incoming), table, ckpt).awaitTermination()
    got = dedup.read_distinct_lines(spark, table)
    expected = RetailTables(spark, odd).sales.distinct()
    assert_same_rows(got, [tuple(r) for r in expected.collect()])


def test_upsert_is_idempotent_and_keeps_one_row_per_key(spark, odd, scratch):
    sales = RetailTables(spark, odd).sales
    path = os.path.join(scratch, "sales")
    start = maintenance.one_row_per_key(sales.where(F.col("order_date") < F.lit("2019-01-01").cast("date")), maintenance.SALES_KEY)
    maintenance.create_keyed_table(spark, start, path, span=5000)
    first = maintenance.upsert(spark, path, sales, span=5000)
    rows1 = sorted(tuple(r) for r in first.collect())
    keys = {(r[0], r[1]) for r in rows1}
    assert len(keys) == len(rows1) == sales.select("order_number", "line_item").distinct().count()
    assert first.exceptAll(sales).count() == 0
    second = maintenance.upsert(spark, path, sales, span=5000)
    assert sorted(tuple(r) for r in second.collect()) == rows1


def test_upsert_touches_few_partitions_and_recovers(spark, sf0001, scratch, monkeypatch):
    sales = maintenance.one_row_per_key(RetailTables(spark, sf0001).sales, maintenance.SALES_KEY)
    path, span = os.path.join(scratch, "sales"), max(1, sales.agg(F.max("order_number") - F.min("order_number")).first()[0] // 40)
    maintenance.create_keyed_table(spark, sales, path, span=span)
    files = lambda: set(spark.read.parquet(path).inputFiles())
    before, batch = files(), sales.where("order_date >= '2018-03-01' AND order_date < '2018-04-01'").withColumn("quantity", F.lit(77))
    expected = sorted(map(tuple, sales.join(batch, list(maintenance.SALES_KEY), "left_anti").select(*sales.columns).union(batch).collect()), key=str)

    def dies_halfway(spark, prepared, path, partition):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(maintenance, "_replace_partitions", dies_halfway)
        with pytest.raises(KeyboardInterrupt):
            maintenance.upsert(spark, path, batch, span=span)
    maintenance.finish_interrupted(spark, path, maintenance.RANGE)
    assert sorted(map(tuple, spark.read.parquet(path).select(*sales.columns).collect()), key=str) == expected
    assert len(files() & before) > 0.7 * len(before) and len(files()) <= len(before) + 1
    maintenance.upsert(spark, path, batch, span=span)
    assert sorted(map(tuple, spark.read.parquet(path).select(*sales.columns).collect()), key=str) == expected


def test_incremental_months_equal_full_recompute(spark, sf0001, scratch):
    t = RetailTables(spark, sf0001)
    raw = read_raw_table(spark, sf0001, "order_lines")
    # Split mid-month, so June 2018 has lines on both sides; every line is used once.
    ordered = F.to_date("order_date", "M/d/yyyy")
    old = raw.where(ordered < F.lit("2018-06-15").cast("date"))
    new = raw.where(ordered >= F.lit("2018-06-15").cast("date"))

    def enrich(df):
        return sales_enriched(clean_order_lines(df), t.products, t.stores)

    path = os.path.join(scratch, "monthly")
    maintenance.create_monthly_table(spark, enrich(old), path)
    once = maintenance.refresh_months(spark, path, t.enriched, enrich(new))
    expected = maintenance.monthly_revenue_rows(t.enriched)
    assert_same_rows(once, [tuple(r) for r in expected.collect()])
    twice = maintenance.refresh_months(spark, path, t.enriched, enrich(new))
    assert_same_rows(twice, [tuple(r) for r in expected.collect()])


def test_sales_csv_round_trip(spark, odd, scratch):
    raw = read_raw_table(spark, odd, "order_lines")
    path = os.path.join(scratch, "sales_csv")
    titles = ["Order Number", "Line Item", "Order Date", "Delivery Date", "CustomerKey", "StoreKey", "ProductKey", "Quantity", "Currency Code"]
    titled, web = raw.toDF(*titles), F.coalesce(F.col("StoreKey") == 0, F.lit(False))
    # Two files with their columns in different orders: each is bound by its own titles.
    for part in (titled.where(web), titled.where(~web).select(*reversed(titles))):
        part.write.mode("append").options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
    got = read_sales_csv(spark, path)
    assert_same_rows(got, [tuple(r) for r in RetailTables(spark, odd).sales.collect()])


def test_customers_latin1_csv_round_trip(spark, odd, scratch):
    raw = read_raw_table(spark, odd, "customers")
    path = os.path.join(scratch, "customers_csv")
    titles = ["CustomerKey", "Gender", "Name", "City", "State Code", "State", "Zip Code", "Country", "Continent", "Birthday"]
    raw.toDF(*titles).write.options(
        header="true", escape='"', quoteAll="true", encoding="ISO-8859-1", emptyValue='""',
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    ).csv(path)
    got = read_customers_csv(spark, path)
    assert_same_rows(got, [tuple(r) for r in RetailTables(spark, odd).customers.collect()])


def test_clustered_layout_round_trip(spark, odd, scratch):
    per_year = refresh.write_clustered_sales(spark, odd, scratch)
    sales = RetailTables(spark, odd).sales
    expected = sales.groupBy(F.year("order_date").alias("order_year")).count()
    assert_same_rows(per_year, [tuple(r) for r in expected.collect()])
    stored = spark.read.parquet(os.path.join(scratch, "sales")).drop("order_year")
    for file in stored.inputFiles():
        dates = [r[0] for r in spark.read.parquet(file).select("order_date").collect()]
        assert dates == sorted(dates)
    assert len(spark.read.parquet(os.path.join(scratch, "exchange_rates")).inputFiles()) == 1
    assert stored.exceptAll(sales).count() == 0 and sales.exceptAll(stored).count() == 0


def test_load_rerun_gives_same_tables_and_checks(spark, odd, scratch):
    first = sorted(tuple(r) for r in cleaning.load_retail_tables(spark, odd, scratch, "2025-01-01").collect())
    second = sorted(tuple(r) for r in cleaning.load_retail_tables(spark, odd, scratch, "2025-01-01").collect())
    assert first == second
    raw_rows = {name: read_raw_table(spark, odd, name).count() for name in ("order_lines", "customers")}
    assert spark.read.parquet(os.path.join(scratch, "sales")).count() == raw_rows["order_lines"]
    assert spark.read.parquet(os.path.join(scratch, "customers")).count() == raw_rows["customers"]
    checks = {(t, c): v for t, c, v in first}
    assert checks[("order_lines", "duplicate_keys")] > 0 and checks[("stores", "duplicate_rows")] >= 1


@pytest.mark.parametrize("moves", [0, 1, 4, 9])
def test_a_load_stopped_while_publishing_leaves_one_set_of_tables(spark, odd, sf0001, scratch, monkeypatch, moves):
    """Stopped after some renames, readers see only new tables, and the next load finishes the rest."""
    target, done = os.path.join(scratch, "tables"), []
    cleaning.load_retail_tables(spark, odd, target)

    def stop(*args):
        done.append(args)
        if len(done) > moves:
            raise KeyboardInterrupt
        move(*args)

    with monkeypatch.context() as patched:
        patched.setattr(publish, "move", stop)
        with pytest.raises(KeyboardInterrupt):
            cleaning.load_retail_tables(spark, sf0001, target)
    seen = {name: df.count() for name, df in load_tables(spark, target).items()}
    assert seen == {name: read_raw_table(spark, sf0001, name).count() for name in seen}
    publish.finish_publishing(spark, target)
    assert seen == {name: spark.read.parquet(os.path.join(target, STORED_NAMES[name])).count() for name in seen}


def test_load_fails_before_writing_on_bad_dates(spark, scratch):
    bad = os.path.join(scratch, "bad")
    good = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    for name in ("products", "customers", "stores", "exchange_rates"):
        spark.read.parquet(f"{good}/{name}.parquet").write.parquet(f"{bad}/{name}.parquet")
    lines = spark.read.parquet(f"{good}/order_lines.parquet")
    # A deliberately corrupted date, made up for the test.
    lines.withColumn("order_date", F.when(F.col("line_item") == 1, F.lit("31/12/2020")).otherwise(F.col("order_date"))).write.parquet(
        f"{bad}/order_lines.parquet"
    )
    target = os.path.join(scratch, "target")
    with pytest.raises(Exception, match="unparseable date"):
        cleaning.load_retail_tables(spark, bad, target)
    assert not os.path.exists(target)


def test_nightly_refresh_counts_match_views(spark, sf0001, scratch):
    got = {r["object_name"]: r["row_count"] for r in refresh.nightly_refresh(spark, sf0001, scratch).collect()}
    assert got["order_lines"] == read_raw_table(spark, sf0001, "order_lines").count()
    assert got["v_month_on_month_revenue"] == views.monthly_revenue_trend(spark, sf0001).count()
    again = {r["view_name"]: r["row_count"] for r in refresh.register_views_job(spark, sf0001).collect()}
    again2 = {r["view_name"]: r["row_count"] for r in refresh.register_views_job(spark, sf0001).collect()}
    assert again == again2 and all(got[k] == v for k, v in again.items())


def test_load_checks_equal_the_audit_listings(spark, odd, scratch):
    from tillroll.operators import quality as q
    from tillroll.plans import audits

    checks = {(t, c): v for t, c, v in cleaning.load_retail_tables(spark, odd, scratch, "2025-01-01").collect()}
    t = RetailTables(spark, odd)
    dup_rows = {r["table_name"]: r["duplicate_rows"] for r in audits.duplicate_row_counts(spark, odd).collect()}
    dup_keys = {r["table_name"]: r["duplicate_rows"] for r in audits.duplicate_key_counts(spark, odd).collect()}
    zips = audits.zip_missing_and_blank(spark, odd).first()
    missing = q.stores_missing_fields(t.stores)
    expected = {
        ("order_lines", "duplicate_keys"): dup_keys["order_lines"],
        ("products", "duplicate_rows"): dup_rows["products"],
        ("products", "nonpositive_price"): q.nonpositive_prices(t.products).count(),
        ("customers", "duplicate_rows"): dup_rows["customers"],
        ("customers", "duplicate_key_rows"): q.rows_with_repeated_key(t.customers, ["customer_key"]).count(),
        ("customers", "missing_state_code"): q.rows_where_null(t.customers, "state_code").count(),
        ("customers", "non_numeric_zip"): q.non_numeric_zips(t.customers).count(),
        ("customers", "missing_zip"): zips["missing_zips"],
        ("customers", "blank_zip"): zips["blank_zips"],
        ("stores", "duplicate_rows"): dup_rows["stores"],
        ("stores", "duplicate_keys"): dup_keys["stores"],
        ("stores", "missing_area"): missing.where("missing_area").count(),
        ("stores", "missing_open_date"): missing.where("missing_open_date").count(),
        ("stores", "invalid_area"): q.invalid_store_area(t.stores).count(),
        ("stores", "future_open_date"): q.future_store_openings(t.stores, "2025-01-01").count(),
        ("exchange_rates", "duplicate_rows"): dup_rows["exchange_rates"],
        ("exchange_rates", "duplicate_keys"): dup_keys["exchange_rates"],
        ("exchange_rates", "nonpositive_rate"): q.nonpositive_rates(t.rates).count(),
    }
    assert checks == expected


def test_read_csv_keeps_quotes_zeros_and_overridden_markers(spark, scratch):
    path = os.path.join(scratch, "f.csv")
    # Text made up for the test: a quoted field with doubled quotes, a zip with a leading
    # zero, and the state code NA, which is a real code in this column.
    with open(path, "w", encoding="utf-8") as f:
        f.write('name,zip,state_code\n"a ""b"", c",00123,NA\n,N/A,null\n')
    rows = [tuple(r) for r in read_csv(spark, path, keep={"state_code": ["NA"]}).collect()]
    assert rows == [('a "b", c', "00123", "NA"), (None, None, None)]


def _file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_files_are_matched_by_title_or_refused(spark, scratch):
    _file(scratch, "a 1.csv", "country,state\nFrance,Lorraine\n")
    _file(scratch, "b.csv", "state,country\nBavaria,Germany\n")
    assert sorted(tuple(r) for r in read_csv(spark, scratch).collect()) == [("France", "Lorraine"), ("Germany", "Bavaria")]
    _file(scratch, "c.csv", "state,land\nTyrol,Austria\n")
    with pytest.raises(ValueError, match="other titles"):
        read_csv(spark, scratch)
    with pytest.raises(ValueError, match="missing columns"):
        read_sales_csv(spark, scratch)


def test_titles_of_many_files_are_read_in_one_job(spark, scratch):
    """Two orders of titles in 40 files: as many jobs as for 4 of them. An empty file has no titles."""
    tracker, jobs = spark.sparkContext.statusTracker(), []
    for n in (4, 40):
        folder = os.path.join(scratch, str(n))
        os.makedirs(folder)
        for i in range(n):
            _file(folder, f"{i}.csv", "\nname,zip\nx,1\n" if i % 2 else "zip,name\n1,x\n")
        _file(folder, "none.csv", "")
        spark.sparkContext.setJobGroup(f"titles-{n}", "")
        rows = read_csv(spark, folder)
        jobs.append(len(tracker.getJobIdsForGroup(f"titles-{n}")))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert {tuple(r) for r in rows.select("name", "zip").collect()} == {("x", "1")} and rows.count() == n
    assert 0 < jobs[0] == jobs[1]


def test_quoted_line_breaks(spark, scratch):
    _file(scratch, "a.csv", 'name,zip\n"first\nsecond",01\n')
    assert [tuple(r) for r in read_csv(spark, scratch, line_breaks=True).collect()] == [("first\nsecond", "01")]


def test_csv_extracts_load_like_the_raw_tables(spark, odd, scratch):
    source, plain, target = (os.path.join(scratch, n) for n in ("csv", "plain", "target"))
    for name in RAW_SCHEMAS:
        raw = read_raw_table(spark, odd, name)
        options = {"header": "true", "escape": '"', "quoteAll": "true", "encoding": cleaning.CSV_ENCODINGS.get(name, "UTF-8")}
        raw.write.options(**options, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(f"{source}/{name}.csv")
    expected = {(t, c): n for t, c, n in cleaning.load_retail_tables(spark, odd, plain, "2025-01-01").collect()}
    keep = {"customers": {"state_code": ["NA"]}}
    got = {(t, c): n for t, c, n in cleaning.load_retail_csv(spark, source, target, "2025-01-01", keep=keep).collect()}
    codes = read_raw_table(spark, odd, "customers").where("state_code = 'NA'").count()
    expected[("customers", "missing_state_code")] -= codes
    for name, table in STORED_NAMES.items():
        stored, other = (spark.read.parquet(f"{d}/{table}") for d in (target, plain))
        assert got.pop((name, "rows_stored")) == other.count()
        if name == "customers":
            assert stored.where("state_code = 'NA'").count() == codes
            stored, other = stored.drop("state_code"), other.drop("state_code")
        assert stored.exceptAll(other).isEmpty() and other.exceptAll(stored).isEmpty()
    assert got == expected
    # A deliberately corrupted date, made up for the test: the tables stored before must stay.
    _file(f"{source}/order_lines.csv", "late.csv", ",".join(read_raw_table(spark, odd, "order_lines").columns) + "\n1,1,31/31/2020,,1,1,1,1,USD\n")
    with pytest.raises(Exception, match="unparseable date"):
        cleaning.load_retail_csv(spark, source, target)
    assert spark.read.parquet(f"{target}/sales").count() == spark.read.parquet(f"{plain}/sales").count()


def test_latin1_bytes_decode(spark, scratch):
    path = os.path.join(scratch, "c.csv")
    with open(path, "wb") as f:
        f.write(b"name\n" + bytes([0x4A, 0x6F, 0x73, 0xE9]) + b"\n")
    assert read_csv(spark, path, encoding="ISO-8859-1").first()[0] == "José"


def test_command_line_runs_a_report(spark, sf0001, scratch, capsys):
    from tillroll.__main__ import jobs, main

    assert "monthly_revenue_trend" in jobs() and "_as_stored" not in jobs()
    out = os.path.join(scratch, "trend")
    assert main(["monthly_revenue_trend", sf0001, "--output", out]) == 0
    assert spark.read.parquet(out).count() == views.monthly_revenue_trend(spark, sf0001).count()


def test_reports_run_over_stored_tables(spark, odd, scratch):
    cleaning.load_retail_tables(spark, odd, scratch)
    assert RetailTables(spark, scratch).stored and not RetailTables(spark, odd).stored
    for report in (views.monthly_revenue_trend, views.cohort_retention, views.store_performance):
        assert sorted(report(spark, scratch).collect(), key=str) == sorted(report(spark, odd).collect(), key=str)


@pytest.mark.parametrize("job,table", [(cleaning.clean_products, "products"), (cleaning.clean_customers, "customers"), (cleaning.clean_stores, "stores"), (cleaning.clean_exchange_rates, "exchange_rates")])
def test_cleaning_jobs_store_their_audits(spark, odd, scratch, job, table):
    stored = job(spark, odd, scratch)
    checks = {r["check_name"]: r["violations"] for r in spark.read.parquet(f"{scratch}/{table}_checks").collect()}
    assert checks["rows"] == stored.count()
    assert checks["duplicate_rows"] == stored.count() - stored.distinct().count()
    whole = cleaning.quality_checks({n: spark.read.parquet(f"{scratch}/{table}") if n == table else c(read_raw_table(spark, odd, n)) for n, c in CLEANERS.items()})
    expected = {r["check_name"]: r["violations"] for r in whole.where(f"table_name = '{table}'").collect()}
    assert expected and expected.items() <= checks.items()
