"""Intermediate tables that cut lineage, written where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.sources.store import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the session's shared checkpoint location and
    read it back, so later steps neither repeat its work nor depend on a lost executor."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
