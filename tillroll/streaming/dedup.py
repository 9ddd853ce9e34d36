"""Cleaned order lines stored once each, as they arrive.

Each micro-batch is cleaned (failing on unparseable dates), reduced to its distinct rows and
anti-joined, with NULL-safe equality on every column, against the rows already stored. Equal
rows share their order month, and the stored table is partitioned by it, so only the months
the batch touches are read (a literal partition filter, bounded by the calendar). What
remains is appended. The stored table itself is the record of what has been seen, so no
per-row state accumulates in the state store however long the stream runs, and replaying a
batch after a failure appends nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tillroll.operators.cleaning import clean_order_lines
from tillroll.schemas import CLEAN_SCHEMAS, ORDER_LINES

PARTITION = "order_month"


def _stored(spark: SparkSession, table_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path)
    except AnalysisException:
        return None


def _append_new(table_path: str):
    cols = [f.name for f in CLEAN_SCHEMAS[ORDER_LINES].fields]

    def append(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*cols).dropDuplicates().withColumn(PARTITION, F.trunc("order_date", "month"))
        stored = _stored(spark, table_path)
        if stored is not None:
            months = [r[0] for r in rows.select(PARTITION).distinct().collect()]
            present = [m for m in months if m is not None]
            touched = F.col(PARTITION).isin(present) if present else F.lit(False)
            if len(present) < len(months):
                touched = touched | F.col(PARTITION).isNull()
            seen = stored.where(touched)
            cond = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(seen[c]) for c in cols])
            rows = rows.join(seen, cond, "left_anti")
        rows.write.mode("append").partitionBy(PARTITION).parquet(table_path)

    return append


def start_dedup_lines(raw_lines: DataFrame, table_path: str, checkpoint_path: str) -> StreamingQuery:
    """Start storing distinct cleaned lines; progress lives under ``checkpoint_path``."""
    return (
        clean_order_lines(raw_lines)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(_append_new(table_path))
        .trigger(availableNow=True)
        .start()
    )


def read_distinct_lines(spark: SparkSession, table_path: str) -> DataFrame:
    cols = [f.name for f in CLEAN_SCHEMAS[ORDER_LINES].fields]
    return spark.read.parquet(table_path).select(*cols)
