"""In-place maintenance of stored tables: key upserts and incremental month refreshes.

Both rewrite only the partitions a batch touches (Spark's dynamic partition overwrite) and
compute each rewritten partition from the stored data plus the batch, so a rerun with the
same batch leaves the same table. The new partitions are complete in a folder beside the
table before any old one is replaced; if a run dies in between, the next one finishes it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from calendar import monthrange
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillroll.functions.dates import month_start
from tillroll.functions.exact import round_money
from tillroll.operators.enrich import revenue
from tillroll.sources.files import children, exists, remove_own_folder, touch

SALES_KEY = ("order_number", "line_item")
RANGE = "order_range"
# Order numbers per partition. They rise with the order date, so a batch touches few partitions.
DEFAULT_SPAN = 100_000


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def key_range(keys: Sequence[str], span: int) -> Column:
    """Partition of a row: which run of ``span`` values its first key lies in."""
    return F.floor(F.col(keys[0]) / span).cast("long")


def one_row_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key: among rows sharing a key, the greatest by the remaining columns.

    The choice is deterministic, so rerunning gives the same rows. It is a grouped ``max``
    of a struct, which aggregates partially on each task, so a hot key is reduced before the
    shuffle.
    """
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(f"`{c}`") for c in rest])).alias("_best"))
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in rest]).select(*df.columns)


def _replace_partitions(spark: SparkSession, prepared: str, path: str, partition: str) -> None:
    (
        spark.read.parquet(prepared)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )


def finish_interrupted(spark: SparkSession, path: str, partition: str) -> None:
    """Complete a replacement that an earlier run prepared for the table at ``path`` but did not
    finish. Preparations that were never complete changed nothing and are left alone."""
    for prepared in children(spark, f"{path}.pending"):
        if exists(spark, f"{prepared}/_SUCCESS") and not exists(spark, f"{prepared}/_APPLIED"):
            _replace_partitions(spark, prepared, path, partition)
            touch(spark, f"{prepared}/_APPLIED")


def _overwrite_partitions(spark: SparkSession, content: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions of ``path`` present in ``content``, which may be computed from them."""
    prepared = f"{path}.pending/{uuid.uuid4().hex}"
    content.write.partitionBy(partition).parquet(prepared)
    _replace_partitions(spark, prepared, path, partition)
    remove_own_folder(spark, prepared)


def _one_per_key_by_range(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`one_row_per_key` of rows that know their range. They are shuffled once, to where their
    range is written."""
    return one_row_per_key(rows.repartition(RANGE), [RANGE, *keys])


def create_keyed_table(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str] = SALES_KEY, span: int = DEFAULT_SPAN) -> None:
    """Store ``rows``, one per key, partitioned by ranges of the first key, ready for :func:`upsert`."""
    _one_per_key_by_range(rows.withColumn(RANGE, key_range(keys, span)), keys).write.mode("overwrite").partitionBy(RANGE).parquet(path)


def upsert(spark: SparkSession, path: str, incoming: DataFrame, keys: Sequence[str] = SALES_KEY, span: int = DEFAULT_SPAN) -> DataFrame:
    """Merge ``incoming`` into the keyed table at ``path``: replace rows of present keys, insert
    new keys, delete nothing. Rows of the incoming batch that share a key are first reduced to
    one. Only the key ranges the batch touches are rewritten. ``span`` must be the one the table
    was created with. Returns the stored table.
    """
    cols = incoming.columns
    finish_interrupted(spark, path, RANGE)
    # "_new" leads the other columns, so an incoming row wins over the stored one of its key.
    rows = incoming.select(F.lit(True).alias("_new"), *cols, key_range(keys, span).alias(RANGE))
    stored = _read_or_none(spark, path)
    if stored is not None:
        # One value per touched partition: a literal filter that prunes the stored ones.
        touched = [r[0] for r in incoming.select(key_range(keys, span)).distinct().collect()]
        rows = rows.unionByName(stored.where(F.col(RANGE).isin(touched)).select(F.lit(False).alias("_new"), *cols, RANGE))
    content = _one_per_key_by_range(rows, keys).drop("_new")
    _overwrite_partitions(spark, content, path, RANGE)
    return spark.read.parquet(path).select(*cols)


def monthly_revenue_rows(se: DataFrame) -> DataFrame:
    """Per order month: revenue rounded to cents and the number of enriched lines."""
    return se.groupBy(month_start(F.col("order_date")).alias("month_start")).agg(
        round_money(F.sum(revenue())).alias("revenue_usd"), F.count("*").alias("lines")
    )


def create_monthly_table(spark: SparkSession, se: DataFrame, path: str) -> None:
    monthly_revenue_rows(se).write.mode("overwrite").partitionBy("month_start").parquet(path)


def refresh_months(spark: SparkSession, path: str, all_lines: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Recompute the months that ``batch_lines`` touches from ``all_lines`` (old and new enriched
    lines) and replace just those months in the stored monthly table. Returns the table."""
    finish_interrupted(spark, path, "month_start")
    months = sorted(r[0] for r in batch_lines.select(month_start(F.col("order_date"))).distinct().collect() if r[0] is not None)
    # As a list of days the condition names the order date once, so Spark parses its text once to test
    # it, and a scan of stored lines can skip what lies outside the list.
    days = [month + dt.timedelta(days=d) for month in months for d in range(monthrange(month.year, month.month)[1])]
    affected = all_lines.where(F.col("order_date").isin(days))
    _overwrite_partitions(spark, monthly_revenue_rows(affected), path, "month_start")
    return read_monthly_table(spark, path)


def read_monthly_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("month_start").cast("date"), "revenue_usd", F.col("lines").cast("long"))
