"""Jobs that keep warehouse tables beyond the cleaned ones: a star schema, price periods, and the
erasure of customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.erasure import erased_rows, without_customers, without_customer_keys
from tillroll.operators.prices import changed_prices, next_periods
from tillroll.operators.quarantine import LINE_KEY
from tillroll.operators.star import UNKNOWN, UNKNOWN_DAY, check_star, date_dimension, dimension, fact_lines
from tillroll.plans.context import RetailTables
from tillroll.plans.refresh import store_views
from tillroll.schemas import CUSTOMERS, ORDER_LINES, STORED_NAMES
from tillroll.sources.files import children, exists
from tillroll.sources.publish import finish_publishing, previous, publishing, replaced
from tillroll.sources.store import read_table, table_location, write_table, written

PRICE_PERIODS = "price_periods"
_PERIODS = "product_key long, valid_from date, valid_to date, unit_price_usd decimal(12,2)"


def build_star_schema(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store sales with product, store, customer and date tables whose ids are unique.

    Returns ``table_name, row_count, unknown_lines`` per stored table: its rows, the unknown member
    included, and the sales lines that join that member. Each distinct line is stored once. All
    five tables replace earlier ones together, after the check that every line joins each
    dimension exactly once.
    """
    t = RetailTables(spark, source_dir)
    with publishing(spark, target_dir, "build_star_schema") as folder:

        def stored(name: str, df: DataFrame) -> DataFrame:
            write_table(df, folder, name)
            return read_table(spark, folder, name)

        lines = written(t.sales.repartition(*LINE_KEY).distinct(), "distinct-lines")
        by_key = {
            "product_key": stored("dim_product", dimension(t.products, "product_key", "product_id")),
            "store_key": stored("dim_store", dimension(t.stores, "store_key", "store_id")),
            "customer_key": stored("dim_customer", dimension(t.customers, "customer_key", "customer_id")),
        }
        dimensions = dict(zip(("dim_product", "dim_store", "dim_customer"), by_key.values())) | {"dim_date": stored("dim_date", date_dimension(lines))}
        fact = stored("fact_sales", fact_lines(lines, by_key))
        check_star(fact, dimensions)
        missing = {name: F.count_if(F.col(d.columns[0]) == (UNKNOWN_DAY if name == "dim_date" else UNKNOWN)).alias(name) for name, d in dimensions.items()}
        counts = fact.agg(F.count("*").alias("fact_sales"), *missing.values()).first()
        rows = [("fact_sales", counts["fact_sales"], 0), *[(name, d.count(), counts[name]) for name, d in dimensions.items()]]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, unknown_lines bigint")


def price_periods(spark: SparkSession, target_dir: str) -> DataFrame:
    """The stored price periods of ``target_dir``; none before the first catalogue load."""
    finish_publishing(spark, target_dir)
    if not exists(spark, table_location(target_dir, PRICE_PERIODS)):
        return spark.createDataFrame([], _PERIODS)
    return read_table(spark, target_dir, PRICE_PERIODS)


def load_catalogue(spark: SparkSession, products: DataFrame, day: dt.date, target_dir: str) -> None:
    """Bring the stored price periods of ``target_dir`` up to date with the cleaned catalogue of ``day``.

    A load that changes no price writes nothing, so loading a catalogue again is harmless."""
    periods = price_periods(spark, target_dir)
    changed = written(changed_prices(periods, products, day), "changed-prices")
    if changed.isEmpty():
        return
    with publishing(spark, target_dir, "load_catalogue") as folder:
        write_table(next_periods(periods, changed, day), folder, PRICE_PERIODS)


def erase_customers(spark: SparkSession, target_dir: str, requests: DataFrame) -> DataFrame:
    """Erase the customers of ``requests`` (``customer_key``) from the warehouse in ``target_dir``.

    Their rows leave the stored customers, their keys are cleared in the stored sales, and the stored
    views are computed again. Copies that earlier loads replaced and kept are cleaned in the same way.
    Returns ``customer_key, customer_rows, sales_lines``: per request, what this run erased.

    Every step looks at what is stored, so a run after a failed one does what is left, and one more
    run finds nothing to erase.
    """
    keys = written(requests.where("customer_key IS NOT NULL").select(F.col("customer_key").cast("long")).distinct(), "erasure-requests")
    clean = {STORED_NAMES[CUSTOMERS]: without_customers, STORED_NAMES[ORDER_LINES]: without_customer_keys}
    finish_publishing(spark, target_dir)
    report = written(erased_rows(keys, *[read_table(spark, target_dir, name) for name in clean]), "erased-rows")
    if not report.where("customer_rows + sales_lines > 0").isEmpty():
        with publishing(spark, target_dir, "erase_customers") as folder:
            for name, erase in clean.items():
                write_table(erase(read_table(spark, target_dir, name), keys), folder, name)
        # what was just replaced, once cleaned, equals the new tables
        for name in clean:
            write_table(read_table(spark, target_dir, name), replaced(target_dir, folder), name)
    for copy in children(spark, previous(target_dir)):
        for name, erase in clean.items():
            if exists(spark, table_location(copy, name)):
                kept = read_table(spark, copy, name)
                if not kept.join(keys, "customer_key", "left_semi").isEmpty():
                    write_table(written(erase(kept, keys), "erased-copy"), copy, name)
    store_views(spark, target_dir)
    return report
