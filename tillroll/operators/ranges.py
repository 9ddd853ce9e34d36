"""Running totals over a whole table in order, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.sources.store import written


def with_running_total(rows: DataFrame, order: Column, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all rows up to and including each in ``order``, which
    no two rows share.

    Rows are dealt to tasks by ranges of ``order``. Each task sums its own range, and what the
    ranges before it hold is added, which is one number per task.
    """
    dealt = written(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranges")
    within = F.sum(amount).over(W.partitionBy("_range").orderBy(order))
    before = F.coalesce(F.sum("_held").over(W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    held = dealt.groupBy("_range").agg(F.sum(amount).alias("_held")).select("_range", before.alias("_before"))
    return dealt.withColumn(name, within).join(F.broadcast(held), "_range").withColumn(name, F.col(name) + F.col("_before")).drop("_range", "_before")
