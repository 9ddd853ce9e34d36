"""Cleaning jobs: read a raw table, check and audit it, store the typed table, return it.

Each job parses its raw tables once, into a new folder, so unparseable required dates or money
fail it while the earlier tables still stand. Audits run over what was written, and their results
are stored beside it. Then all of it replaces the tables in the target folder together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import DATE_FORMATS
from tillroll.functions.missing import quote_name
from tillroll.operators import quality as q
from tillroll.operators.cleaning import CLEANERS
from tillroll.operators.quarantine import line_problems
from tillroll.schemas import AUDITED_KEYS, CUSTOMERS, EXCHANGE_RATES, ORDER_LINES, PRODUCTS, RAW_TABLES, STORED_NAMES, STORES
from tillroll.sources.csv import read_raw_csv
from tillroll.sources.publish import publishing
from tillroll.sources.store import load_tables, read_table, run_folder, write_table, write_tables
from tillroll.sources.tables import read_raw_table

# Encodings of source files that are not UTF-8.
CSV_ENCODINGS: dict[str, str] = {CUSTOMERS: "ISO-8859-1"}

T = TypeVar("T")


def in_parallel(tasks: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from concurrent threads; results by name.

    Spark schedules jobs submitted from several threads side by side, so a small table's
    job does not wait for a large one's. The first failure is raised after all finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def store_clean(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write cleaned ``tables`` to ``folder``, side by side."""
    in_parallel({name: (lambda n=name, df=df: write_tables({n: df}, folder)) for name, df in tables.items()})


def table_report(df: DataFrame) -> dict[str, int]:
    """Rows and NULLs per column, in one aggregation."""
    nulls = [f"count_if({quote_name(c)} IS NULL) AS {quote_name('null:' + c)}" for c in df.columns]
    return {k: int(v) for k, v in df.selectExpr("count(*) AS rows", *nulls).first().asDict().items()}


def _clean_and_store(spark: SparkSession, source_dir: str, name: str, target_dir: str | None, as_of: dt.date | str | None = None) -> DataFrame:
    """Clean table ``name``, store it, and store its audits beside it as ``<name>_checks``.

    The checks hold the row count, the NULLs of each column and every audit of the table."""
    clean = CLEANERS[name](read_raw_table(spark, source_dir, name))
    with publishing(spark, target_dir, f"clean_{name}") as folder:
        store_clean({name: clean}, folder)
        stored = read_table(spark, folder, STORED_NAMES[name])
        facts = spark.createDataFrame(list(table_report(stored).items()), "check_name string, violations bigint")
        audits = _table_audits(name, stored, as_of).select("check_name", F.col("violations").cast("long").alias("violations"))
        write_table(facts.unionByName(audits), folder, f"{STORED_NAMES[name]}_checks")
    return read_table(spark, target_dir or folder, STORED_NAMES[name])


def clean_order_lines(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Typed sales lines with delivery days and a delivered flag; fails on unparseable dates."""
    return _clean_and_store(spark, source_dir, ORDER_LINES, target_dir)


def clean_products(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Typed products with money parsed to decimals; fails on money text that is not a number."""
    return _clean_and_store(spark, source_dir, PRODUCTS, target_dir)


def clean_customers(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Typed customers with birthdays parsed leniently."""
    return _clean_and_store(spark, source_dir, CUSTOMERS, target_dir)


def clean_stores(spark: SparkSession, source_dir: str, target_dir: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """Typed stores with opening dates parsed leniently; ``as_of`` (today if absent) is the day
    after which an opening counts as in the future."""
    return _clean_and_store(spark, source_dir, STORES, target_dir, as_of)


def clean_exchange_rates(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Typed daily exchange rates with dates parsed leniently."""
    return _clean_and_store(spark, source_dir, EXCHANGE_RATES, target_dir)


def _table_audits(name: str, df: DataFrame, as_of) -> DataFrame:
    """(check_name, violations) rows of the audits run on table ``name``."""
    if name == ORDER_LINES:
        return q.check_counts(df, key=AUDITED_KEYS[name], key_checks=["duplicate_keys"])
    if name == PRODUCTS:
        return q.check_counts(df, {"nonpositive_price": q.nonpositive_price()}, whole_row_check="duplicate_rows")
    if name == CUSTOMERS:
        return q.check_counts(
            df,
            {
                "missing_state_code": F.col("state_code").isNull(),
                "non_numeric_zip": q.non_numeric_zip(),
                "missing_zip": q.missing_zip(),
                "blank_zip": q.blank_zip(),
            },
            key=AUDITED_KEYS[name],
            key_checks=["duplicate_key_rows"],
            whole_row_check="duplicate_rows",
        )
    if name == STORES:
        return q.check_counts(
            df,
            {
                "missing_area": q.missing_area(),
                "missing_open_date": q.missing_open_date(),
                "invalid_area": q.invalid_area(),
                "future_open_date": q.opens_after(as_of),
            },
            key=AUDITED_KEYS[name],
            key_checks=["duplicate_keys"],
            whole_row_check="duplicate_rows",
        )
    return q.check_counts(
        df,
        {"nonpositive_rate": q.nonpositive_rate()},
        key=AUDITED_KEYS[name],
        key_checks=["duplicate_keys"],
        whole_row_check="duplicate_rows",
    )


def quality_checks(tables: dict[str, DataFrame], as_of: dt.date | str | None = None) -> DataFrame:
    """One row per (table_name, check_name) with the violation count of that audit.

    Each table is read at most three times: once for all row-level checks, once grouped by
    its key and once grouped by whole rows.
    """
    parts = [_table_audits(name, tables[name], as_of).select(F.lit(name).alias("table_name"), "check_name", "violations") for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_check_rows(tables: dict[str, DataFrame], as_of: dt.date | str | None = None) -> list[tuple[str, str, int]]:
    """The rows of :func:`quality_checks`, with each table's audits run as a concurrent job."""
    results = in_parallel({name: (lambda n=name: _table_audits(n, tables[n], as_of).collect()) for name in RAW_TABLES})
    return [(name, r["check_name"], int(r["violations"])) for name in RAW_TABLES for r in results[name]]


def load_retail_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Whole cleaning run: read, clean, audit and store all five tables.

    The data-quality rows are computed from the stored tables and stored next to them, so the
    returned DataFrame does not re-read the raw files.
    """
    clean = {name: CLEANERS[name](read_raw_table(spark, source_dir, name)) for name in RAW_TABLES}
    with publishing(spark, target_dir, "load_retail_tables") as folder:
        store_clean(clean, folder)
        rows = quality_check_rows(load_tables(spark, folder), as_of)
        write_table(spark.createDataFrame(rows, "table_name string, check_name string, violations bigint"), folder, "quality_checks")
    return read_table(spark, target_dir or folder, "quality_checks")


def load_retail_csv(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    as_of: dt.date | str | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
    keep: Mapping[str, Mapping[str, Iterable[str]]] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """As :func:`load_retail_tables`, from CSV extracts: one file or folder ``<table>.csv`` each.

    Every file is bound by its own column titles. ``keep`` names, per table and column, missing
    markers that are real values there. With ``line_breaks`` quoted fields may hold line breaks
    and each file is read by one task; turn it off to split large files. Besides the audits, the
    returned rows (``table_name, check_name, result``) count each table's ``rows_stored``.
    """
    clean = {
        name: CLEANERS[name](
            read_raw_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv", name, CSV_ENCODINGS.get(name, "UTF-8"), line_breaks),
            date_formats=date_formats,
            keep=(keep or {}).get(name),
        )
        for name in RAW_TABLES
    }
    with publishing(spark, target_dir, "load_retail_csv") as folder:
        store_clean(clean, folder)
        stored = load_tables(spark, folder)
        rows = [*quality_check_rows(stored, as_of), *[(name, "rows_stored", df.count()) for name, df in stored.items()]]
        write_table(spark.createDataFrame(rows, "table_name string, check_name string, result bigint"), folder, "quality_checks")
    return read_table(spark, target_dir or folder, "quality_checks")


def quarantine_order_lines(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store sales lines without a problem as ``trusted_sales``, one row per order line, and the
    others with their problems as ``quarantined_sales``; returns both."""
    names = (ORDER_LINES, CUSTOMERS, PRODUCTS, STORES, EXCHANGE_RATES)
    judged = line_problems(*[CLEANERS[name](read_raw_table(spark, source_dir, name)) for name in names])
    fresh = run_folder(spark, "quarantine_order_lines")
    write_table(judged, fresh, "judged")
    lines, target = read_table(spark, fresh, "judged"), target_dir or fresh
    write_table(lines.where("size(problems) = 0").drop("problems"), target, "trusted_sales")
    write_table(lines.where("size(problems) > 0"), target, "quarantined_sales")
    trusted = read_table(spark, target, "trusted_sales").withColumn("problems", F.expr("CAST(array() AS array<string>)"))
    return trusted.unionByName(read_table(spark, target, "quarantined_sales"))
