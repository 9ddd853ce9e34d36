"""Monthly revenue kept current while order lines arrive as a stream.

Each arriving line is cleaned and enriched (a stream-static join against broadcast product
and store tables), then summed per order month in Spark's state store. The state holds one
row per calendar month, so it stays small without a watermark, and no line is dropped for
arriving late: a late line updates its own month. After each micro-batch the months it
changed are written over their partitions of the stored table, which makes a replayed batch
(after a failure between writing and committing) rewrite the same values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import month_start
from tillroll.functions.exact import round_money
from tillroll.operators.cleaning import clean_order_lines
from tillroll.operators.enrich import revenue, sales_enriched
from tillroll.schemas import ORDER_LINES, RAW_SCHEMAS
from tillroll.sources.files import is_directory


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines arriving as Parquet files, oldest file first, with the declared schema.

    ``path`` is a folder that receives files, or a single file (then its folder is watched
    for files of that name only).
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[ORDER_LINES])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def monthly_totals(raw_lines: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Streaming aggregate: per order month, exact revenue and enriched line count."""
    se = sales_enriched(clean_order_lines(raw_lines), products, stores)
    return se.groupBy(month_start(F.col("order_date")).alias("month_start")).agg(
        F.sum(revenue()).alias("revenue"), F.count("*").alias("lines")
    )


def _merge_months(table_path: str):
    def merge(batch: DataFrame, epoch_id: int) -> None:
        out = batch.select(
            "month_start", round_money(F.col("revenue")).alias("revenue_usd"), F.col("lines").cast("long")
        )
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month_start")
            .parquet(table_path)
        )

    return merge


def start_monthly_revenue(
    raw_lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; progress and state live under ``checkpoint_path``.

    Restarting with the same checkpoint resumes after the last committed batch, so lines are
    neither lost nor counted twice.
    """
    writer = (
        monthly_totals(raw_lines, products, stores)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_merge_months(table_path))
    )
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_monthly_revenue(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored monthly table: month_start, revenue_usd, lines."""
    return spark.read.parquet(table_path).select(
        F.col("month_start").cast("date"), "revenue_usd", "lines"
    )
