"""What differs between two loads of the same table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def load_changes(earlier: DataFrame, later: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key whose rows differ: ``keys``, ``change`` and ``changed_columns``.

    A key's content is its set of distinct whole rows, NULLs equal, so repeated rows and row order
    do not matter. ``change`` is ``added``, ``removed`` or ``changed``. For changed keys,
    ``changed_columns`` names, in table order, the columns whose set of values differs; it is empty
    if the same values are only combined differently. Keys must not be NULL.

    Both loads are shuffled once, by key. Everything after that happens within a partition: its rows
    are sorted, compared as wholes, and only those of changed keys column by column.
    """
    keys = list(keys)
    others = [c for c in earlier.columns if c not in keys]
    before, after = F.bool_or(F.col("_before")), F.bool_or(F.col("_after"))
    one_sided = F.col("_before") != F.col("_after")
    same_row, same_key = Window.partitionBy(*keys, *others), Window.partitionBy(*keys)

    loads = earlier.withColumns({"_before": F.lit(True), "_after": F.lit(False)}).unionByName(
        later.withColumns({"_before": F.lit(False), "_after": F.lit(True)})
    )
    rows = loads.repartition(*keys).select(*keys, *others, before.over(same_row).alias("_before"), after.over(same_row).alias("_after"))
    differing = rows.select(
        "*", before.over(same_key).alias("_first"), after.over(same_key).alias("_last"), F.bool_or(one_sided).over(same_key).alias("_differs")
    ).where("_differs")

    cells = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(others)])
    no_cells = F.array(F.struct(F.lit(-1).alias("column"), F.lit(None).cast("string").alias("value")))
    cell = F.explode(F.when(F.col("_first") & F.col("_last"), cells).otherwise(no_cells)).alias("cell")
    values = differing.select(*keys, "_first", "_last", "_before", "_after", cell).groupBy(*keys, "_first", "_last", "cell.column", "cell.value").agg(
        before.alias("_before"), after.alias("_after")
    )
    found = [F.bool_or(one_sided & (F.col("column") == i)).alias(f"_differs_{i}") for i in range(len(others))]
    change = F.when(~F.col("_first"), "added").when(~F.col("_last"), "removed").otherwise("changed")
    names = F.array(F.lit(None).cast("string"), *[F.when(F.col(f"_differs_{i}"), c) for i, c in enumerate(others)])
    return values.groupBy(*keys, "_first", "_last").agg(F.count("*").alias("_values"), *found).select(
        *keys, change.alias("change"), F.array_compact(names).alias("changed_columns")
    )
