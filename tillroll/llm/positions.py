"""Gapless row positions within groups of any size, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Rows of one group that a task numbers together, on average.
ROWS_PER_PART = 20_000


def with_positions(df: DataFrame, group: list[str], order: str, rows: int, name: str, amount: str | None = None, part_rows: int = ROWS_PER_PART) -> DataFrame:
    """Add ``name``: the rows before each row in its group, from 0, or the sum of their ``amount``.

    ``order`` is a column unique within a group. Groups are dealt into parts by its hash and
    numbered part by part, so the numbering is the same on every run. ``df`` is read twice
    and should be a stored table; ``rows`` is its size, from which and ``part_rows`` the number
    of parts follows.
    """
    value = F.col(amount) if amount else F.lit(1)
    parts = 1 + rows // part_rows
    dealt = df.withColumn("_part", F.expr(f"pmod(xxhash64({order}), {parts})"))
    within = W.partitionBy(*group, "_part").orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    local = F.coalesce(F.sum(value).over(within), F.lit(0)).cast("long")
    if parts == 1:
        return dealt.withColumn(name, local).drop("_part")
    before = W.partitionBy(*group).orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    offsets = dealt.groupBy(*group, "_part").agg(F.sum(value).alias("_n")).select(*group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return dealt.withColumn(name, local).join(offsets, [*group, "_part"]).withColumn(name, (F.col(name) + F.col("_before")).cast("long")).drop("_part", "_before")
