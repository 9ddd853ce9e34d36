"""A star schema that neither loses nor repeats a sales line.

Source tables repeat rows and keys, and lines carry keys that those tables lack. Here every
dimension has a unique id and one unknown member, whose other columns are NULL. A line without a
match joins that member, so joining all dimensions keeps the number of lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_dimension, unknown_keys

# Id of the unknown member; a real key equal to it fails the check for unique ids.
UNKNOWN = -(1 << 63)
UNKNOWN_DAY = 0


def _with_unknown(members: DataFrame, id_name: str, unknown: int) -> DataFrame:
    kind = members.schema[id_name].dataType
    nobody = members.sparkSession.range(1).select(F.lit(unknown).cast(kind).alias(id_name))
    return members.unionByName(nobody, allowMissingColumns=True)


def dimension(rows: DataFrame, key: str, id_name: str) -> DataFrame:
    """One whole row per distinct ``key`` of ``rows``, and the unknown member. Of a key's different
    rows the least is taken, so repeated or reordered input changes nothing."""
    others = [c for c in rows.columns if c != key]
    one = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return _with_unknown(one.select(F.col(key).alias(id_name), key, "_row.*"), id_name, UNKNOWN)


def day_id(day: Column) -> Column:
    """A day as a number such as 20220131."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("int")


def date_dimension(lines: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last order date, and the unknown member."""
    ends = lines.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    days = ends.select(F.explode(F.sequence("first", "last")).alias("date"))
    parts = days.select(
        day_id(F.col("date")).alias("date_id"), "date", F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"), F.dayofweek("date").alias("weekday")
    )
    return _with_unknown(parts, "date_id", UNKNOWN_DAY)


def fact_lines(lines: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """``lines`` with the ids of their day and of the members of ``dimensions``, which maps a key
    column to its stored dimension; the id is the dimension's first column.

    A member's id is its key, so lines only have to meet the keys that a dimension lacks. ``lines``
    are read once more per dimension to find those."""
    columns, ids, marked = lines.columns, [], lines
    for key, members in dimensions.items():
        own = members.columns[0]
        missing = unknown_keys(lines, members.where(F.col(key).isNotNull()), key).withColumn(f"_no_{own}", F.lit(True))
        marked = join_dimension(marked, missing, key, "left")
        ids.append(F.when(F.col(key).isNull() | F.col(f"_no_{own}"), UNKNOWN).otherwise(F.col(key)).alias(own))
    return marked.select(F.coalesce(day_id(F.col("order_date")), F.lit(UNKNOWN_DAY)).alias("date_id"), *ids, *columns)


def check_star(fact: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ValueError unless every row of ``fact`` joins exactly one row of each of ``dimensions``
    (by name) on that dimension's first column."""
    for name, members in dimensions.items():
        own = members.columns[0]
        if not members.groupBy(own).count().where("count > 1").isEmpty():
            raise ValueError(f"{name} holds an id more than once")
        if not fact.select(own).distinct().join(members, own, "left_anti").isEmpty():
            raise ValueError(f"fact_sales holds ids that {name} lacks")
