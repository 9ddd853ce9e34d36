"""The sales layout along a curve: all rows stay, and every lookup column skips files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tillroll.plans import refresh
from tillroll.plans.context import RetailTables
from tillroll.sources.layout import curve_place, files_per_lookup, write_lookup_layout


def test_places_interleave_the_steps_of_all_columns(spark):
    """Four values of two columns in four steps each: the first column holds the higher bit."""
    rows = spark.createDataFrame([(a, b) for a in range(4) for b in range(4)] + [(None, b) for b in range(4)], "a long, b long")
    got = {(r["a"], r["b"]): r["place"] for r in rows.select("a", "b", curve_place(rows, ["a", "b"], bits=2).alias("place")).collect()}
    spread = [0, 1, 4, 5]
    assert got == {(a, b): 2 * spread[a or 0] + spread[b] for a, b in got}


def test_places_are_computed_by_compiled_code(spark, odd):
    """The JVM only interprets methods of more than 8,000 bytes, which takes many times as long."""
    lines = RetailTables(spark, odd).sales
    placed = lines.withColumn("place", curve_place(lines, ["order_date", "store_key", "product_key", "customer_key"]))
    stages = placed._jdf.queryExecution().debug().codegenToSeq()
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) < 8000


def test_every_column_skips_files_even_with_a_busy_key(spark, scratch):
    """Half of the lines are one store's; 64 files would all be read in any order but the date's."""
    lines = spark.range(64_000).select(
        F.date_add(F.lit(dt.date(2020, 1, 1)), F.pmod(F.xxhash64("id"), F.lit(1000)).cast("int")).alias("order_date"),
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(500))).alias("store_key"),
        F.pmod(F.xxhash64("id", F.lit(2)), F.lit(2000)).alias("product_key"),
        F.pmod(F.xxhash64("id", F.lit(3)), F.lit(10_000)).alias("customer_key"),
    )
    stored = spark.read.parquet(write_lookup_layout(lines, f"{scratch}/sales", rows_per_file=1016))
    read = {r["column_name"]: (r["files"], r["files_read"]) for r in files_per_lookup(stored).collect()}
    assert set(read) == {"order_date", "store_key", "product_key", "customer_key"}
    assert all(files >= 60 and part <= 0.75 * files for files, part in read.values()), read


def test_no_line_is_lost_or_changed(spark, odd, scratch):
    report = refresh.write_lookup_layout(spark, odd, scratch, rows_per_file=500)
    assert report.count() == 4
    assert_same_rows(spark.read.parquet(f"{scratch}/sales"), [tuple(r) for r in RetailTables(spark, odd).sales.collect()])
    nothing = RetailTables(spark, odd).sales.where("false")
    assert spark.read.parquet(write_lookup_layout(nothing, f"{scratch}/none")).count() == 0
