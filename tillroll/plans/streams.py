"""Jobs that run the streaming pipelines over a source folder's order lines to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.context import RetailTables
from tillroll.sources.store import run_folder
from tillroll.sources.tables import table_path
from tillroll.streaming import dedup, monthly_revenue
from tillroll.schemas import ORDER_LINES


def streaming_monthly_revenue(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Monthly revenue and line counts kept by the streaming job once every line has arrived."""
    t = RetailTables(spark, source_dir)
    work = work_dir or run_folder(spark, "streaming_monthly_revenue")
    lines = monthly_revenue.read_line_stream(spark, table_path(source_dir, ORDER_LINES))
    query = monthly_revenue.start_monthly_revenue(lines, t.products, t.stores, f"{work}/monthly", f"{work}/checkpoint")
    query.awaitTermination()
    return monthly_revenue.read_monthly_revenue(spark, f"{work}/monthly").orderBy("month_start")


def streaming_dedup_order_lines(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """The distinct cleaned order lines stored by the streaming dedup job."""
    work = work_dir or run_folder(spark, "streaming_dedup_order_lines")
    lines = monthly_revenue.read_line_stream(spark, table_path(source_dir, ORDER_LINES))
    query = dedup.start_dedup_lines(lines, f"{work}/lines", f"{work}/checkpoint")
    query.awaitTermination()
    return dedup.read_distinct_lines(spark, f"{work}/lines")
