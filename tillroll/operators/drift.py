"""How far the values of a table's columns have moved since the load before."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tillroll.functions.exact import round_ratio


def value_drift(rows: DataFrame, load: Column, columns: Sequence[str]) -> DataFrame:
    """``load, column_name, drift, new_value_pct`` for every ``load`` of ``rows`` but the first.

    ``drift`` is the part of the rows that would have to take another value to match the shares of
    the load before: 0 if all shares agree, 1 if no value is in both. ``new_value_pct`` is the part
    whose value no earlier load had. NULL is a value like any other.

    Values are counted per load before they are shuffled. From then on a value has at most one row
    per load, however frequent it is.
    """
    named = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]))
    counts = rows.select(load.alias("load"), named.alias("at")).where("load IS NOT NULL").groupBy("load", "at.column_name", "at.value").agg(F.count("*").alias("n"))
    sizes = rows.select(load.alias("load")).where("load IS NOT NULL").groupBy("load").agg(F.count("*").alias("size"))
    # one row per load
    loads = sizes.withColumn("place", F.row_number().over(W.orderBy("load")))
    history = W.partitionBy("column_name", "value").orderBy("place")
    placed = counts.join(F.broadcast(loads), "load").withColumn("share", F.col("n") / F.col("size"))
    compared = placed.select(
        "column_name",
        "place",
        F.when(F.lag("place").over(history) == F.col("place") - 1, F.lag("share").over(history)).otherwise(0.0).alias("before"),
        F.coalesce(F.lead("place").over(history) == F.col("place") + 1, F.lit(False)).alias("stays"),
        F.when(F.lag("place").over(history).isNull(), F.col("n")).otherwise(0).alias("new"),
        "share",
    )
    # a value missing from the next load counts there with its whole share
    moved = F.array(
        F.struct("place", F.abs(F.col("share") - F.col("before")).alias("moved"), "new"),
        F.struct((F.col("place") + 1).alias("place"), F.when(F.col("stays"), 0.0).otherwise(F.col("share")).alias("moved"), F.lit(0).cast("long").alias("new")),
    )
    summed = compared.select("column_name", F.inline(moved)).groupBy("column_name", "place").agg(F.sum("moved").alias("moved"), F.sum("new").alias("new"))
    return summed.join(F.broadcast(loads), "place").where("place > 1").select(
        "load", "column_name", (F.col("moved") / 2).alias("drift"), round_ratio(F.col("new") * 100, F.col("size")).alias("new_value_pct")
    )
